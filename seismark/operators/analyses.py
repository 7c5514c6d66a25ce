"""The catalog analyses, as DataFrame-to-DataFrame functions.

Every function takes a catalog with ``event_time`` (zone-free timestamp),
``magnitude`` (double, nullable) and ``location`` (string) and returns a
lazy DataFrame. Rows are never merged: exact copies and revisions of one
event each count, as in the delivered catalog. Aggregates are single-key
hash aggregations with a map-side partial step, so a hot key (a swarm day,
the busiest network) costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismark.functions.bands import CATALOG_EDGES, OTHER_BAND, magnitude_band
from seismark.functions.calendar import event_date, in_month, week_of_month
from seismark.functions.missing import apply_missing, check_policy


def _time() -> Column:
    return F.col("event_time")


def _mag() -> Column:
    return F.col("magnitude")


def _loc() -> Column:
    return F.col("location")


def count_by(df: DataFrame, *keys: Column | str, name: str = "events") -> DataFrame:
    """Number of rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def mean_by(df: DataFrame, *keys: Column | str, value: str = "magnitude", name: str = "avg_magnitude") -> DataFrame:
    """Mean of ``value`` per key (nulls are skipped by the mean itself)."""
    return df.groupBy(*keys).agg(F.avg(value).alias(name))


def with_known_location(catalog: DataFrame) -> DataFrame:
    """Rows whose location is neither null nor empty (compared byte for byte)."""
    return catalog.where(_loc().isNotNull() & (_loc() != ""))


def daily_average(catalog: DataFrame, missing: str = "zero") -> DataFrame:
    """Mean magnitude of each calendar day that has events.

    With ``missing="zero"`` an unknown magnitude counts as 0.0 and stays in
    the denominator; ``drop`` leaves it out; ``fail`` stops the job.
    """
    rows = apply_missing(catalog.select(event_date(_time()).alias("event_date"), _mag()), "magnitude", missing)
    return mean_by(rows, "event_date")


def magnitude_histogram(
    catalog: DataFrame,
    edges: Sequence[float] = CATALOG_EDGES,
    other: str = OTHER_BAND,
    missing: str = "drop",
) -> DataFrame:
    """Number of events per magnitude band; empty bands do not appear.

    Bands are half-open ``[lo, hi)``; everything else, NaN included, is
    ``other``. ``missing`` is ``drop`` or ``fail`` (a zero-filled magnitude
    would land in ``other``, which is rarely meant, but ``zero`` is allowed).
    """
    rows = apply_missing(catalog.select(_mag()), "magnitude", missing)
    return count_by(rows, magnitude_band(_mag(), edges, other).alias("mag_range"), name="total")


def location_average(catalog: DataFrame, missing: str = "zero") -> DataFrame:
    """Mean magnitude per location code (byte-exact), null/empty codes left out."""
    rows = apply_missing(with_known_location(catalog.select(_loc(), _mag())), "magnitude", missing)
    return mean_by(rows, "location")


def month_contributions(catalog: DataFrame, month: int, missing: str = "drop", legacy: bool = False) -> DataFrame:
    """``(event_date, contribution)`` rows of the chosen-month analysis.

    A row of the chosen month (any year) contributes its magnitude, subject
    to ``missing``; a row of another month contributes 0.0 whatever its
    magnitude.
    """
    matches = in_month(_time(), month, legacy)
    rows = catalog.select(event_date(_time()).alias("event_date"), matches.alias("__in_month"), _mag())
    rows = apply_missing(rows, "magnitude", missing, applies=F.col("__in_month"))
    return rows.select(
        "event_date",
        F.when(F.col("__in_month"), _mag()).otherwise(F.lit(0.0)).alias("contribution"),
    )


def month_daily_average(catalog: DataFrame, month: int, missing: str = "drop", legacy: bool = False) -> DataFrame:
    """Daily means where only days of ``month`` keep their magnitudes.

    Days of other months stay in the result with 0.0. ``legacy`` reproduces
    the legacy behaviour: the month is matched by its last digit only and the
    earliest date of the result is lost.
    """
    means = mean_by(month_contributions(catalog, month, missing, legacy), "event_date", value="contribution")
    if legacy:
        means = means.orderBy("event_date").offset(1)
    return means


def month_only_daily_average(catalog: DataFrame, month: int, missing: str = "zero") -> DataFrame:
    """Daily means over the days of ``month`` (any year); other days removed."""
    return daily_average(catalog.where(in_month(_time(), month)), missing)


def all_months_daily_average(catalog: DataFrame, missing: str = "drop") -> DataFrame:
    """The chosen-month daily means for all twelve months in one pass.

    A date belongs to exactly one month, so one aggregation per date gives
    every answer: for its own month the mean of its known magnitudes, for
    the eleven others 0.0. One scan and one shuffle replace twelve.
    """
    check_policy(missing)
    if missing == "fail":
        catalog = apply_missing(catalog, "magnitude", "fail")
    per_day = catalog.groupBy(event_date(_time()).alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(_mag()).alias("known"),
        F.sum(_mag()).alias("known_sum"),
    )
    own_denominator = F.col("rows") if missing == "zero" else F.col("known")
    per_month = per_day.select(
        F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"),
        "event_date",
        "rows",
        "known",
        "known_sum",
    )
    own = F.col("month") == F.month("event_date")
    return per_month.where(~own | (own_denominator > 0)).select(
        "month",
        "event_date",
        F.when(own, F.coalesce(F.col("known_sum"), F.lit(0.0)) / own_denominator)
        .otherwise(F.lit(0.0))
        .alias("avg_magnitude"),
    )


def weekly_magnitudes(
    catalog: DataFrame,
    low: float = 0.0,
    high: float = 2.0,
    missing: str = "zero",
    legacy: bool = False,
    keep: Callable[[DataFrame, Column], DataFrame] = DataFrame.where,
) -> DataFrame:
    """Every event with ``low <= magnitude <= high``, labelled with its week of the month.

    Not an aggregate: one row per event, copies included. Both band ends are
    included and NaN is excluded. A plain scan, filter and projection with
    no shuffle. ``legacy`` reads only the last digit of the day. ``keep`` picks
    the events of the band; for lines decoded in the same query, pass ``feed.keep_lines``.
    """
    in_band = _mag().between(F.lit(float(low)), F.lit(float(high)))
    rows = catalog.select(_time(), _mag())
    if missing == "fail":
        rows = apply_missing(rows, "magnitude", missing)
    # Filtering before missing magnitudes are filled in lets the filter reach the files.
    rows = keep(rows, in_band | _mag().isNull() if missing == "zero" and low <= 0 <= high else in_band)
    rows = apply_missing(rows, "magnitude", missing)
    week = week_of_month(_time(), legacy)
    if legacy:
        rows = rows.where(week.isNotNull())
    return rows.select(week.alias("week"), _mag().alias("magnitude"))


def weekly_magnitude_summary(catalog: DataFrame, low: float = 0.0, high: float = 2.0) -> DataFrame:
    """Events and mean magnitude per week label of the weekly listing."""
    return weekly_magnitudes(catalog, low, high).groupBy("week").agg(
        F.count(F.lit(1)).alias("events"), F.avg("magnitude").alias("avg_magnitude")
    )


def daily_event_count(catalog: DataFrame) -> DataFrame:
    return count_by(catalog.select(event_date(_time()).alias("event_date")), "event_date")


def location_event_count(catalog: DataFrame) -> DataFrame:
    return count_by(with_known_location(catalog.select(_loc())), "location")


def location_magnitude_histogram(catalog: DataFrame, edges: Sequence[float] = CATALOG_EDGES) -> DataFrame:
    """Band counts per location code; unknown magnitudes and locations left out."""
    rows = with_known_location(catalog.select(_loc(), _mag())).where(_mag().isNotNull())
    return count_by(rows, "location", magnitude_band(_mag(), edges).alias("mag_range"), name="total")


def daily_location_average(catalog: DataFrame, missing: str = "zero") -> DataFrame:
    rows = apply_missing(
        with_known_location(catalog.select(event_date(_time()).alias("event_date"), _loc(), _mag())), "magnitude", missing
    )
    return mean_by(rows, "event_date", "location")


def monthly_average(catalog: DataFrame, missing: str = "zero") -> DataFrame:
    """Row count and mean magnitude per calendar year and month."""
    rows = apply_missing(catalog.select(F.year(_time()).alias("year"), F.month(_time()).alias("month"), _mag()), "magnitude", missing)
    return rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("events"), F.avg("magnitude").alias("avg_magnitude")
    )


def event_magnitude_bands(catalog: DataFrame, id_column: str = "event_id") -> DataFrame:
    """Each event with its magnitude band (null when unknown) and week of the month."""
    return catalog.select(
        id_column,
        _time(),
        _mag(),
        magnitude_band(_mag()).alias("mag_range"),
        week_of_month(_time()).alias("week"),
    )


def latest_versions(events: DataFrame, key: str = "event_id", version: str = "updated") -> DataFrame:
    """One row per event: the row with the latest ``version``.

    Rows sharing key and version are copies, so any of them is the answer.
    ``max_by`` is aggregated map-side first, so an event delivered many
    times is reduced to one row per task before the shuffle.
    """
    others = [c for c in events.columns if c != key]
    latest = events.groupBy(key).agg(F.max_by(F.struct(*others), F.col(version)).alias("__row"))
    return latest.select(key, *[F.col("__row")[c].alias(c) for c in others])
