"""A small table of counts and sums from which the reports follow without the events.

It has a row for each day, location and magnitude band that occur together. Rows
of two summaries merge into one by adding up. Magnitudes are added as decimal
numbers, so sums are the same in any order and however events were grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismark.functions.bands import magnitude_band
from seismark.functions.calendar import event_date

KEYS = ("event_date", "location", "mag_range")
#: Magnitudes up to this size are added exactly; others, such as NaN, as doubles.
EXACT_BELOW = 1e6
EXACT = "decimal(38,18)"


def single_lines(readable: DataFrame) -> DataFrame:
    """Each event as a summary of its own, for ``add_up``.

    A missing magnitude counts as 0 and has no band. Dates and locations can be
    null.
    """
    magnitude = F.coalesce("magnitude", F.lit(0.0))
    exact = F.abs(magnitude) < EXACT_BELOW
    return readable.select(
        event_date(F.col("event_time")).alias("event_date"),
        "location",
        magnitude_band(F.col("magnitude")).alias("mag_range"),
        F.lit(1).cast("long").alias("lines"),
        F.when(exact, magnitude).otherwise(0.0).cast(EXACT).alias("exact_sum"),
        F.when(exact, 0.0).otherwise(magnitude).alias("other_sum"),
    )


def add_up(rows: DataFrame) -> DataFrame:
    """One row for each key; a part of what it adds up may have been added up before."""
    sums = [F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in ("lines", "exact_sum", "other_sum")]
    return rows.groupBy(*KEYS).agg(*sums)


def magnitude_sum() -> Column:
    return F.sum("exact_sum").cast("double") + F.sum("other_sum")


def totals(summary: DataFrame) -> DataFrame:
    """``lines`` and ``magnitude_sum`` of each day, location and band."""
    return summary.groupBy(*KEYS).agg(F.sum("lines").alias("lines"), magnitude_sum().alias("magnitude_sum"))


def average_by(summary: DataFrame, key: str) -> DataFrame:
    """Mean magnitude of each ``event_date`` or ``location``, missing ones counted as 0."""
    mean = (magnitude_sum() / F.sum("lines")).alias("avg_magnitude")
    return summary.where(F.col(key).isNotNull()).groupBy(key).agg(mean)


def histogram(summary: DataFrame) -> DataFrame:
    """Events in each magnitude band."""
    return summary.where("mag_range is not null").groupBy("mag_range").agg(F.sum("lines").alias("total"))


def month_average(summary: DataFrame, month: int) -> DataFrame:
    """Daily means in which only known magnitudes of ``month`` count, and days of other months are 0."""
    inside = F.month("event_date") == month
    known = summary.where(F.col("event_date").isNotNull() & (~inside | F.col("mag_range").isNotNull()))
    mean = F.when(inside, F.col("magnitude_sum") / F.col("lines")).otherwise(0.0).alias("avg_magnitude")
    by_day = known.groupBy("event_date").agg(F.sum("lines").alias("lines"), magnitude_sum().alias("magnitude_sum"))
    return by_day.select("event_date", mean)
