"""Order rows so that files hold narrow ranges of several columns at once.

Sorted by one column, a file spans all values of the others, and a filter on those
reads everything. Along a curve that takes one bit of each column's position in turn,
rows near in all columns stay near one another, so the smallest and largest values
that Parquet keeps for each row group let a filter on any of them skip most groups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def curve_position(*positions: Column, bits: int = 16) -> Column:
    """Place on the curve of whole numbers from 0 to below ``2 ** bits``, the first counting most."""
    if not 0 < bits * len(positions) < 64:
        raise ValueError("all bits together must fit in 63")
    placed = [
        F.shiftleft(F.shiftright(position.cast("long"), bit).bitwiseAND(F.lit(1).cast("long")), bit * len(positions) + place)
        for place, position in enumerate(reversed(positions))
        for bit in range(bits)
    ]
    return reduce(Column.bitwiseOR, placed)


def share_position(value: Column, low: float, high: float, bits: int = 16) -> Column:
    """Position of a value between ``low`` and ``high``; those outside count as the nearest, null and NaN as the last."""
    last = 2**bits - 1
    position = F.floor((value - low) / (max(high - low, 1e-9)) * last)
    return F.when(value.isNull() | F.isnan(value), last).otherwise(F.greatest(F.least(position, F.lit(last)), F.lit(0)))


def clustered(df: DataFrame, position: Column, files: int | None = None) -> DataFrame:
    """Rows dealt to tasks, and sorted within them, by their place on the curve."""
    rows = df.withColumn("__place", position)
    # The hash parts rows that share a place, so that a crowded one can fill several tasks.
    order = [F.col("__place"), F.xxhash64(*(F.col(f"`{c}`") for c in df.columns))]
    dealt = rows.repartitionByRange(files, *order) if files else rows.repartitionByRange(*order)
    return dealt.sortWithinPartitions("__place").drop("__place")
