"""Jobs over the typed event catalog (the ``quake_events`` table).

Each job takes ``(spark, data_dir)``, reads ``quake_events.parquet`` from
``data_dir`` and returns a lazy DataFrame; only the columns a job needs are
read from the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismark.functions.bands import CATALOG_EDGES
from seismark.functions.calendar import clock_micros
from seismark.operators import analyses, clustering, forecast, sketches
from seismark.plans.workspace import ensure_checkpoint_dir, output_path, table
from seismark.sources.catalog import to_catalog, with_year_month
from seismark.sources.publishing import current, publish

CATALOG_TABLE = "quake_events"
# Magnitudes between which a clustered catalog tells them apart.
CLUSTERED_MAGNITUDES = (-2.0, 10.0)
# One-unit bands from -1 to 9 for the wide histogram.
WIDE_EDGES = (-1, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9)


def catalog(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The catalog's canonical columns (plus ``keep``) from ``quake_events``."""
    return to_catalog(table(spark, data_dir, CATALOG_TABLE), keep=keep)


def catalog_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time, magnitude and location of every row, unchanged."""
    return catalog(spark, data_dir)


def daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean magnitude per day, unknown magnitudes counted as 0.0."""
    return analyses.daily_average(catalog(spark, data_dir), missing="zero")


def daily_average_drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean magnitude per day over known magnitudes only."""
    return analyses.daily_average(catalog(spark, data_dir), missing="drop")


def magnitude_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per magnitude band, unknown magnitudes left out."""
    return analyses.magnitude_histogram(catalog(spark, data_dir), missing="drop")


def magnitude_histogram_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per magnitude band; fails when any magnitude is unknown."""
    return analyses.magnitude_histogram(catalog(spark, data_dir), missing="fail")


def magnitude_histogram_custom_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per one-unit band from -1 to 9."""
    return analyses.magnitude_histogram(catalog(spark, data_dir), edges=WIDE_EDGES, missing="drop")


def location_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.location_average(catalog(spark, data_dir), missing="zero")


def location_average_drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.location_average(catalog(spark, data_dir), missing="drop")


def month_daily_average(spark: SparkSession, data_dir: str, month: int = 1) -> DataFrame:
    """Daily means where only January days keep their magnitudes."""
    return analyses.month_daily_average(catalog(spark, data_dir), month, missing="drop")


def month_daily_average_legacy(spark: SparkSession, data_dir: str, month: int = 1) -> DataFrame:
    """The chosen-month daily means in legacy mode (last month digit, earliest date dropped)."""
    return analyses.month_daily_average(catalog(spark, data_dir), month, missing="drop", legacy=True)


def month_only_daily_average(spark: SparkSession, data_dir: str, month: int = 1) -> DataFrame:
    return analyses.month_only_daily_average(catalog(spark, data_dir), month, missing="zero")


def all_months_daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.all_months_daily_average(catalog(spark, data_dir), missing="drop")


def weekly_magnitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.weekly_magnitudes(catalog(spark, data_dir), 0.0, 2.0)


def weekly_magnitudes_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.weekly_magnitudes(catalog(spark, data_dir), 0.0, 2.0, legacy=True)


def weekly_magnitudes_custom_band(spark: SparkSession, data_dir: str, low: float = 3.0, high: float = 6.0) -> DataFrame:
    return analyses.weekly_magnitudes(catalog(spark, data_dir), low, high)


def weekly_magnitude_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.weekly_magnitude_summary(catalog(spark, data_dir))


def daily_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.daily_event_count(catalog(spark, data_dir))


def location_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.location_event_count(catalog(spark, data_dir))


def location_magnitude_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.location_magnitude_histogram(catalog(spark, data_dir), CATALOG_EDGES)


def daily_location_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.daily_location_average(catalog(spark, data_dir))


def monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.monthly_average(catalog(spark, data_dir))


def event_magnitude_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.event_magnitude_bands(catalog(spark, data_dir, keep=("event_id",)))


def location_magnitude_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.location_magnitude_quantiles(catalog(spark, data_dir))


def daily_magnitude_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.daily_magnitude_quantiles(catalog(spark, data_dir))


def daily_distinct_events_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.daily_distinct_events(catalog(spark, data_dir, keep=("event_id",)))


def daily_magnitude_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected events and mean magnitude per location for the next week."""
    ensure_checkpoint_dir(spark)
    return forecast.daily_forecast(catalog(spark, data_dir))


def latest_event_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest revision of every event, so counts and means can be per event."""
    events = table(spark, data_dir, CATALOG_TABLE).select(
        "event_id", "event_time", "magnitude", "location", "updated"
    )
    return analyses.latest_versions(events)


def stage_catalog(catalog_df: DataFrame, path: str) -> None:
    """Write a catalog as Parquet partitioned by year and month, replacing the old copy.

    Rows are gathered by month, in tasks of about equal size: a busy month is
    split over several, quiet ones share one, and each file is in time order,
    so later reads prune by partition and by row-group statistics.
    """
    staged = with_year_month(catalog_df)
    (
        staged.hint("rebalance", "year", "month")
        .sortWithinPartitions("year", "month", "event_time")
        .write.mode("overwrite")
        .partitionBy("year", "month")
        .parquet(path)
    )


def stage_quake_events(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Stage the typed catalog by year and month; return the staged rows."""
    path = path or output_path(spark, "staged", CATALOG_TABLE)
    stage_catalog(catalog(spark, data_dir, keep=("event_id",)), path)
    schema = "event_id string, event_time timestamp_ntz, magnitude double, location string, year int, month int"
    return spark.read.schema(schema).parquet(path).select("event_id", "event_time", "magnitude", "location", "year", "month")


def stage_clustered_catalog(catalog_df: DataFrame, path: str, files: int | None = None) -> None:
    """Publish a catalog so that filters on time, on magnitude or on both skip most of its row groups."""
    micros = clock_micros(F.col("event_time"))
    first, last = catalog_df.agg(F.min(micros), F.max(micros)).first()
    time = clustering.share_position(micros.cast("double"), float(first or 0), float(last or 0))
    magnitude = clustering.share_position(F.col("magnitude"), *CLUSTERED_MAGNITUDES)
    rows = clustering.clustered(catalog_df, clustering.curve_position(magnitude, time), files)
    publish(catalog_df.sparkSession, path, rows.write.parquet)


def stage_clustered_events(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Stage the typed catalog for queries by magnitude band over any period; return the staged rows."""
    path = path or output_path(spark, "staged", "clustered_events")
    stage_clustered_catalog(catalog(spark, data_dir, keep=("event_id",)), path)
    return spark.read.parquet(current(spark, path))


# SQL (DuckDB dialect) stating what the jobs above return, over a
# view named after each input table. Tests compare the jobs with it.

_BANDS = """CASE WHEN magnitude >= 1 AND magnitude < 2 THEN '1-2'
            WHEN magnitude >= 2 AND magnitude < 3 THEN '2-3'
            WHEN magnitude >= 3 AND magnitude < 4 THEN '3-4'
            WHEN magnitude >= 4 AND magnitude < 5 THEN '4-5'
            WHEN magnitude >= 5 AND magnitude < 6 THEN '5-6'
            ELSE '0-0' END"""

CATALOG_PROJECTION_SQL = "SELECT event_time, magnitude, location FROM quake_events"

STAGE_CLUSTERED_EVENTS_SQL = "SELECT event_id, event_time, magnitude, location FROM quake_events"

DAILY_AVERAGE_SQL = """
SELECT CAST(event_time AS DATE) AS event_date, avg(coalesce(magnitude, 0)) AS avg_magnitude
FROM quake_events GROUP BY 1"""

DAILY_AVERAGE_DROP_MISSING_SQL = """
SELECT CAST(event_time AS DATE) AS event_date, avg(magnitude) AS avg_magnitude
FROM quake_events WHERE magnitude IS NOT NULL GROUP BY 1"""

MAGNITUDE_HISTOGRAM_SQL = f"""
SELECT {_BANDS} AS mag_range, count(*) AS total
FROM quake_events WHERE magnitude IS NOT NULL GROUP BY 1"""

MAGNITUDE_HISTOGRAM_CUSTOM_EDGES_SQL = """
SELECT CASE WHEN magnitude >= -1 AND magnitude < 9 AND NOT isnan(magnitude)
            THEN CAST(CAST(floor(magnitude) AS INTEGER) AS VARCHAR) || '-'
                 || CAST(CAST(floor(magnitude) AS INTEGER) + 1 AS VARCHAR)
            ELSE '0-0' END AS mag_range,
       count(*) AS total
FROM quake_events WHERE magnitude IS NOT NULL GROUP BY 1"""

LOCATION_AVERAGE_SQL = """
SELECT location, avg(coalesce(magnitude, 0)) AS avg_magnitude
FROM quake_events WHERE location IS NOT NULL AND location <> '' GROUP BY 1"""

LOCATION_AVERAGE_DROP_MISSING_SQL = """
SELECT location, avg(magnitude) AS avg_magnitude
FROM quake_events WHERE location IS NOT NULL AND location <> '' AND magnitude IS NOT NULL GROUP BY 1"""

MONTH_DAILY_AVERAGE_SQL = """
SELECT CAST(event_time AS DATE) AS event_date,
       avg(CASE WHEN month(event_time) = 1 THEN magnitude ELSE 0 END) AS avg_magnitude
FROM quake_events WHERE month(event_time) <> 1 OR magnitude IS NOT NULL GROUP BY 1"""

MONTH_DAILY_AVERAGE_LEGACY_SQL = """
WITH means AS (
  SELECT CAST(event_time AS DATE) AS event_date,
         avg(CASE WHEN month(event_time) % 10 = 1 THEN magnitude ELSE 0 END) AS avg_magnitude
  FROM quake_events WHERE month(event_time) % 10 <> 1 OR magnitude IS NOT NULL GROUP BY 1)
SELECT * FROM means WHERE event_date > (SELECT min(event_date) FROM means)"""

MONTH_ONLY_DAILY_AVERAGE_SQL = """
SELECT CAST(event_time AS DATE) AS event_date, avg(coalesce(magnitude, 0)) AS avg_magnitude
FROM quake_events WHERE month(event_time) = 1 GROUP BY 1"""

ALL_MONTHS_DAILY_AVERAGE_SQL = """
SELECT CAST(k AS INTEGER) AS month, CAST(event_time AS DATE) AS event_date,
       avg(CASE WHEN month(event_time) = k THEN magnitude ELSE 0 END) AS avg_magnitude
FROM quake_events, range(1, 13) AS months(k)
WHERE month(event_time) <> k OR magnitude IS NOT NULL
GROUP BY 1, 2"""

_WEEK = "'week ' || CAST(CAST(ceil(day(event_time) / 7) AS INTEGER) AS VARCHAR)"

WEEKLY_MAGNITUDES_SQL = f"""
SELECT {_WEEK} AS week, coalesce(magnitude, 0) AS magnitude
FROM quake_events WHERE coalesce(magnitude, 0) BETWEEN 0 AND 2"""

WEEKLY_MAGNITUDES_LEGACY_SQL = """
SELECT 'week ' || CAST(CAST(ceil((day(event_time) % 10) / 7) AS INTEGER) AS VARCHAR) AS week,
       coalesce(magnitude, 0) AS magnitude
FROM quake_events WHERE coalesce(magnitude, 0) BETWEEN 0 AND 2 AND day(event_time) % 10 <> 0"""

WEEKLY_MAGNITUDES_CUSTOM_BAND_SQL = f"""
SELECT {_WEEK} AS week, coalesce(magnitude, 0) AS magnitude
FROM quake_events WHERE coalesce(magnitude, 0) BETWEEN 3 AND 6"""

WEEKLY_MAGNITUDE_SUMMARY_SQL = f"""
SELECT week, count(*) AS events, avg(magnitude) AS avg_magnitude
FROM ({WEEKLY_MAGNITUDES_SQL}) GROUP BY 1"""

DAILY_EVENT_COUNT_SQL = """
SELECT CAST(event_time AS DATE) AS event_date, count(*) AS events FROM quake_events GROUP BY 1"""

LOCATION_EVENT_COUNT_SQL = """
SELECT location, count(*) AS events FROM quake_events
WHERE location IS NOT NULL AND location <> '' GROUP BY 1"""

LOCATION_MAGNITUDE_HISTOGRAM_SQL = f"""
SELECT location, {_BANDS} AS mag_range, count(*) AS total FROM quake_events
WHERE magnitude IS NOT NULL AND location IS NOT NULL AND location <> '' GROUP BY 1, 2"""

DAILY_LOCATION_AVERAGE_SQL = """
SELECT CAST(event_time AS DATE) AS event_date, location, avg(coalesce(magnitude, 0)) AS avg_magnitude
FROM quake_events WHERE location IS NOT NULL AND location <> '' GROUP BY 1, 2"""

MONTHLY_AVERAGE_SQL = """
SELECT CAST(year(event_time) AS INTEGER) AS year, CAST(month(event_time) AS INTEGER) AS month,
       count(*) AS events, avg(coalesce(magnitude, 0)) AS avg_magnitude
FROM quake_events GROUP BY 1, 2"""

EVENT_MAGNITUDE_BANDS_SQL = f"""
SELECT event_id, event_time, magnitude,
       CASE WHEN magnitude IS NULL THEN NULL ELSE {_BANDS} END AS mag_range,
       {_WEEK} AS week
FROM quake_events"""

STAGE_QUAKE_EVENTS_SQL = """
SELECT event_id, event_time, magnitude, location,
       CAST(year(event_time) AS INTEGER) AS year, CAST(month(event_time) AS INTEGER) AS month
FROM quake_events"""

# Jobs whose result depends on sketches or a model have no SQL: their
# tests check rank and error bounds against exact answers instead.
LATEST_EVENT_VERSIONS_SQL = """
SELECT event_id, event_time, magnitude, location, updated FROM quake_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated DESC) = 1"""

SQL_BY_JOB = {
    "catalog_projection": CATALOG_PROJECTION_SQL,
    "stage_clustered_events": STAGE_CLUSTERED_EVENTS_SQL,
    "latest_event_versions": LATEST_EVENT_VERSIONS_SQL,
    "daily_average": DAILY_AVERAGE_SQL,
    "daily_average_drop_missing": DAILY_AVERAGE_DROP_MISSING_SQL,
    "magnitude_histogram": MAGNITUDE_HISTOGRAM_SQL,
    "magnitude_histogram_custom_edges": MAGNITUDE_HISTOGRAM_CUSTOM_EDGES_SQL,
    "location_average": LOCATION_AVERAGE_SQL,
    "location_average_drop_missing": LOCATION_AVERAGE_DROP_MISSING_SQL,
    "month_daily_average": MONTH_DAILY_AVERAGE_SQL,
    "month_daily_average_legacy": MONTH_DAILY_AVERAGE_LEGACY_SQL,
    "month_only_daily_average": MONTH_ONLY_DAILY_AVERAGE_SQL,
    "all_months_daily_average": ALL_MONTHS_DAILY_AVERAGE_SQL,
    "weekly_magnitudes": WEEKLY_MAGNITUDES_SQL,
    "weekly_magnitudes_legacy": WEEKLY_MAGNITUDES_LEGACY_SQL,
    "weekly_magnitudes_custom_band": WEEKLY_MAGNITUDES_CUSTOM_BAND_SQL,
    "weekly_magnitude_summary": WEEKLY_MAGNITUDE_SUMMARY_SQL,
    "daily_event_count": DAILY_EVENT_COUNT_SQL,
    "location_event_count": LOCATION_EVENT_COUNT_SQL,
    "location_magnitude_histogram": LOCATION_MAGNITUDE_HISTOGRAM_SQL,
    "daily_location_average": DAILY_LOCATION_AVERAGE_SQL,
    "monthly_average": MONTHLY_AVERAGE_SQL,
    "event_magnitude_bands": EVENT_MAGNITUDE_BANDS_SQL,
    "stage_quake_events": STAGE_QUAKE_EVENTS_SQL,
}
