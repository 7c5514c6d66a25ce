"""Short-range activity forecast per location code.

For every location the forecast gives, for each of the next ``horizon``
days after the catalog's last event date, the expected number of events
and the expected mean magnitude. Both are exponentially weighted averages
of the location's history, with a weight halving every ``half_life`` days
of age:

* expected events per day  = sum(w_d * events_d) / sum(w_a for every
  calendar day a of the history, event-free days included). The
  denominator is a geometric series, so event-free days never need to be
  materialised.
* expected mean magnitude = sum(w_i * m_i) / sum(w_i) over events with a
  known, finite magnitude.

This is a level forecast (the same value for every horizon day), the
standard baseline for counts of clustered events. It is one aggregation per
(location, day) and one per location, with partial aggregation on both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismark.functions.calendar import event_date

HORIZON_DAYS = 7
HALF_LIFE_DAYS = 30.0


def daily_forecast(
    catalog: DataFrame,
    horizon: int = HORIZON_DAYS,
    half_life: float = HALF_LIFE_DAYS,
    history_start: str | None = None,
) -> DataFrame:
    """Per location and future day: expected events and mean magnitude.

    The history of every location runs from the catalog's first event date
    (or ``history_start``) to its last; the forecast days follow the last.
    Rows with a null or empty location are left out. The catalog is read once:
    its counts per location and day are checkpointed, so the session needs a
    checkpoint directory (``spark.checkpoint.dir``).
    """
    if horizon < 1 or half_life <= 0:
        raise ValueError("horizon must be at least 1 and half_life positive")
    decay = 0.5 ** (1.0 / half_life)
    dated = catalog.select(
        F.col("location"),
        event_date(F.col("event_time")).alias("event_date"),
        F.col("magnitude"),
    ).where(F.col("location").isNotNull() & (F.col("location") != ""))
    finite = F.col("magnitude").isNotNull() & ~F.isnan("magnitude") & (F.abs("magnitude") < F.lit(float("inf")))
    per_day = dated.groupBy("location", "event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(finite, F.lit(1))).alias("known"),
        F.sum(F.when(finite, F.col("magnitude"))).alias("magnitude_sum"),
    ).checkpoint()
    last = per_day.select(F.max("event_date")).scalar()
    first = F.to_date(F.lit(history_start)) if history_start else per_day.select(F.min("event_date")).scalar()
    age = F.datediff(last, F.col("event_date"))
    weight = F.pow(F.lit(decay), age)
    per_location = per_day.groupBy("location").agg(
        F.sum(weight * F.col("events")).alias("weighted_events"),
        F.sum(weight * F.col("known")).alias("weighted_known"),
        F.sum(weight * F.coalesce(F.col("magnitude_sum"), F.lit(0.0))).alias("weighted_magnitude"),
        F.sum("events").alias("history_events"),
        F.max("event_date").alias("last_event_date"),
    )
    span = F.datediff(last, first) + F.lit(1)
    day_weights = (F.lit(1.0) - F.pow(F.lit(decay), span)) / F.lit(1.0 - decay)
    return per_location.select(
        "location",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon_days"),
        "weighted_events",
        "weighted_known",
        "weighted_magnitude",
        "history_events",
        "last_event_date",
    ).select(
        "location",
        F.date_add(last, F.col("horizon_days")).alias("forecast_date"),
        "horizon_days",
        (F.col("weighted_events") / day_weights).alias("expected_events"),
        F.when(F.col("weighted_known") > 0, F.col("weighted_magnitude") / F.col("weighted_known")).alias(
            "expected_avg_magnitude"
        ),
        "history_events",
        "last_event_date",
    )
