"""Tables that a stream brings up to date from new rows alone.

Each micro-batch stores what it adds as a part of the table, and readers merge
the parts: counts add up, and the latest version of an event wins. A part that is
run again after a failure takes the place of its first run, so nothing counts
twice. Now and then the parts so far are merged into one, so that readers never
meet many.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from seismark.sources.publishing import current_parts, publish

#: Micro-batches between two mergers of all parts.
MERGE_EVERY = 50
MERGED = "merged through "

Merge = Callable[[DataFrame], DataFrame]


def keep_merged(
    rows: DataFrame, merge: Merge, checkpoint: str, path: str, processing_time: str | None = None
) -> StreamingQuery:
    """Start adding a stream of rows to the table at ``path``.

    ``merge`` takes any of the rows, merged before or not, to one for each key.
    A table belongs to one ``checkpoint``, from which a restart goes on.
    """

    def add(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        publish(spark, path, merge(batch).write.parquet, part=str(number))
        if number % MERGE_EVERY == MERGE_EVERY - 1:
            publish(spark, path, read_merged(spark, path, merge, rows.schema).write.parquet, part=f"{MERGED}{number}")

    writer = rows.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def read_merged(spark: SparkSession, path: str, merge: Merge, schema) -> DataFrame:
    """The table as it is now; empty, with ``schema``, before the first micro-batch."""
    parts = current_parts(spark, path)
    through = max((int(name.removeprefix(MERGED)) for name in parts if name.startswith(MERGED)), default=-1)
    folders = [folder for name, folder in parts.items() if name == f"{MERGED}{through}" or name.isdigit() and int(name) > through]
    return merge(spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema))
