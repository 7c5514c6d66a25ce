"""Row positions within groups, without putting a whole group in one task.

``row_number() over (partition by g order by k)`` moves every row of a
group to one task, so a report or day holding a third of the data would be
numbered by a single core. Here rows are range-partitioned on
``(group, order)`` instead, so a hot group spreads over many partitions in
order. Each partition counts its rows per group; a running sum over those
small counts gives every (group, partition) its starting offset; rows then
take ``offset + rank within the partition``. The ranged rows are
checkpointed once, so partition boundaries and ids cannot change between
the counting pass and the numbering pass, and a lost executor recomputes
from the checkpoint rather than from a fresh, differently sampled shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismark.operators.joins import join_bounded


def with_positions(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based ``name`` column numbering rows within ``group`` by ``order``.

    ``order`` should make rows unique within a group (add an id column as a
    tie-breaker) for a deterministic result. An empty ``group`` numbers the
    whole DataFrame. The session needs a checkpoint directory
    (``spark.checkpoint.dir``) on storage every executor can reach.
    """
    group, order = list(group), list(order)
    keys = group + order
    if not order:
        raise ValueError("order must name at least one column")
    ranged = (
        df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    ).sortWithinPartitions(*keys)
    ranged = ranged.withColumns(
        {"__part": F.spark_partition_id(), "__row": F.monotonically_increasing_id()}
    ).checkpoint()

    starts = ranged.groupBy(*group, "__part").agg(
        F.count(F.lit(1)).alias("__rows"), F.min("__row").alias("__first")
    )
    before = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("__offset", F.coalesce(F.sum("__rows").over(before), F.lit(0)))
    joined = join_bounded(ranged, starts.select(*group, "__part", "__first", "__offset"), on=group + ["__part"])
    position = (F.col("__offset") + F.col("__row") - F.col("__first") + F.lit(1))
    return joined.withColumn(name, position).drop("__part", "__row", "__first", "__offset")
