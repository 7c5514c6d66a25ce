"""Approximate per-key statistics for catalogs too large for exact ones.

Both sketches merge map-side (quantile summaries, HyperLogLog++), so a hot
key is reduced to one small sketch per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismark.functions.calendar import event_date

# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _percent_name(q: float) -> str:
    return "p" + f"{q * 100:g}".replace(".", "_")


def magnitude_quantiles(
    catalog: DataFrame,
    keys: Sequence[Column | str],
    probabilities: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Row count and approximate magnitude quantiles per key.

    Unknown and NaN magnitudes are left out. Each quantile is a magnitude
    that occurs in the group; its rank is off by at most n / ``accuracy``.
    """
    m = F.col("magnitude")
    rows = catalog.where(m.isNotNull() & ~F.isnan(m))
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx(m, list(probabilities), accuracy).alias("__q"),
    )
    out = [c for c in agg.columns if c != "__q"]
    return agg.select(*out, *[F.col("__q")[i].alias(_percent_name(q)) for i, q in enumerate(probabilities)])


def location_magnitude_quantiles(catalog: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    located = catalog.where(F.col("location").isNotNull() & (F.col("location") != ""))
    return magnitude_quantiles(located, ["location"], (0.5, 0.9, 0.99), accuracy)


def daily_magnitude_quantiles(catalog: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    dated = catalog.withColumn("event_date", event_date(F.col("event_time")))
    return magnitude_quantiles(dated, ["event_date"], (0.5, 0.9), accuracy)


def daily_distinct_events(catalog: DataFrame, id_column: str = "event_id", rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact rows and approximate distinct event ids per calendar day."""
    return catalog.groupBy(event_date(F.col("event_time")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(id_column, rsd).alias("distinct_events"),
    )
