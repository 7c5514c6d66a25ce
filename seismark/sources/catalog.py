"""The canonical catalog: event time, magnitude and location code.

Every analysis accepts a DataFrame with these three columns. ``to_catalog``
maps any event table onto them by column name, so the analyses run unchanged
on a typed catalog export, on decoded raw lines or on a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATALOG_COLUMNS = ("event_time", "magnitude", "location")


def to_catalog(
    df: DataFrame,
    time: str = "event_time",
    magnitude: str = "magnitude",
    location: str = "location",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Project an event table onto the canonical columns.

    Values pass through unchanged: nulls and NaN stay, locations are not
    trimmed or case-folded. ``keep`` names extra columns to carry along.
    """
    return df.select(
        *[F.col(c) for c in keep],
        F.col(time).alias("event_time"),
        F.col(magnitude).cast("double").alias("magnitude"),
        F.col(location).alias("location"),
    )


def with_year_month(catalog: DataFrame) -> DataFrame:
    """Add ``year`` and ``month`` of the event time (the staging partition keys)."""
    return catalog.withColumns(
        {"year": F.year("event_time"), "month": F.month("event_time")}
    )
