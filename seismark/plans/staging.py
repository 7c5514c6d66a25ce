"""A typed catalog that takes in each delivered file once and rewrites only the months it touches.

The catalog is a publication (see :mod:`seismark.sources.publishing`) whose parts are
calendar months. A load reads the files that are not yet recorded, merges their rows
into the months they fall in, and makes these months, the record of the files and their
rejected lines current in one step. So readers see all of a load or nothing, and a load
that failed is simply run again. Loads of one catalog must not overlap.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismark.plans.feed_jobs import QUARANTINE_COLUMNS, STAGED_COLUMNS, STAGED_SCHEMA
from seismark.plans.workspace import settle
from seismark.sources import feed
from seismark.sources.catalog import with_year_month
from seismark.sources.publishing import current_parts, publish

QUARANTINE_SCHEMA = "line_id long, file_name string, line_no int, reject_reason string, line string"
MONTH, FILES, REJECTED = "year=", "files/load=", "rejected/load="


def load_new_files(lines: DataFrame, path: str) -> list[str]:
    """Add the files of ``lines`` that the catalog at ``path`` does not hold; returns the months rewritten.

    ``lines`` are delivered lines with ``file_name``, ``line_no``, ``line_id`` and
    ``line``, each file whole. A file counts as loaded by its name, even if none of its
    lines was valid. Without new files nothing is written. Load many small files at
    once: a month is rewritten once for each load, however many files touch it.
    """
    spark = lines.sparkSession
    parts = current_parts(spark, path)
    new = lines.join(loaded_files(spark, path), "file_name", "left_anti")
    rejected = F.col("reject_reason").isNotNull()
    decoded = feed.decode_lines(new).withColumn("line", F.when(rejected, F.col("line")))
    decoded = settle(with_year_month(decoded.select(*QUARANTINE_COLUMNS, "event_time", "magnitude", "location")))
    if decoded.isEmpty():
        return []
    valid = feed.valid_lines(decoded).select(*STAGED_COLUMNS)
    touched = valid.select("year", "month").distinct().orderBy("year", "month").collect()
    months = [f"{MONTH}{row['year']}/month={row['month']}" for row in touched]
    rows = valid.union(_read_months(spark, path, {name: parts[name] for name in months if name in parts}))
    load = sum(name.startswith(FILES) for name in parts)
    files, quarantine = f"{FILES}{load}", f"{REJECTED}{load}"

    def write(folder: str) -> None:
        ordered = rows.hint("rebalance", "year", "month").sortWithinPartitions("year", "month", "event_time")
        ordered.write.partitionBy("year", "month").parquet(folder)
        decoded.select("file_name").distinct().write.parquet(posixpath.join(folder, files))
        feed.rejected_lines(decoded).select(*QUARANTINE_COLUMNS).write.parquet(posixpath.join(folder, quarantine))

    publish(spark, path, write, [*months, files, quarantine])
    return months


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """The catalog as the last complete load left it; filters on year and month skip the other months."""
    parts = current_parts(spark, path)
    return _read_months(spark, path, {name: folder for name, folder in parts.items() if name.startswith(MONTH)})


def loaded_files(spark: SparkSession, path: str) -> DataFrame:
    """Names of the files that the catalog holds."""
    return _read_kept(spark, path, FILES, "file_name string")


def staged_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The lines of loaded files that were not valid, with the reason."""
    return _read_kept(spark, path, REJECTED, QUARANTINE_SCHEMA)


def _read_months(spark: SparkSession, path: str, months: dict[str, str]) -> DataFrame:
    folders = [posixpath.join(folder, name) for name, folder in months.items()]
    if not folders:
        return spark.createDataFrame([], STAGED_SCHEMA).select(*STAGED_COLUMNS)
    # The base path lets Spark take year and month from the folders' names.
    return spark.read.schema(STAGED_SCHEMA).option("basePath", path).parquet(*folders).select(*STAGED_COLUMNS)


def _read_kept(spark: SparkSession, path: str, kind: str, schema: str) -> DataFrame:
    folders = [posixpath.join(folder, name) for name, folder in current_parts(spark, path).items() if name.startswith(kind)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
