"""What the catalog's history shows: versions, re-deliveries, aftershocks and recurrence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seismark.functions.calendar import clock_micros
from seismark.operators.sequences import EARTH_KM, sequences
from seismark.plans.workspace import table


def event_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every event with the period in which it was the current one."""
    columns = ("event_id", "updated", "event_time", "magnitude", "location")
    versions = table(spark, data_dir, "quake_events").select(*columns).dropDuplicates(["event_id", "updated"])
    order = Window.partitionBy("event_id").orderBy("updated")
    return versions.select(
        "event_id",
        F.row_number().over(order).alias("version"),
        F.col("updated").alias("valid_from"),
        F.lead("updated").over(order).alias("valid_to"),
        "event_time",
        "magnitude",
        "location",
        (F.col("magnitude") - F.lag("magnitude").over(order)).alias("magnitude_change"),
    )


def feed_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines delivered again verbatim in a later file, beside their first delivery.

    Blank and header lines recur without being delivered again and are left out.
    """
    place = ("arrived_at", "file_name", "line_no", "line_id")
    lines = table(spark, data_dir, "feed_lines").select("line", *place)
    lines = lines.where(~F.col("line").rlike(r"^[ \t\r\n]*\z") & ~F.col("line").startswith("time,"))
    first = lines.groupBy("line").agg(F.min(F.struct(*place)).alias("first"), F.count("*").alias("n")).where("n > 1")
    return lines.join(first, "line").where("file_name <> first.file_name").select(
        "line_id",
        "file_name",
        "arrived_at",
        F.col("first.line_id").alias("first_line_id"),
        F.col("first.file_name").alias("first_file_name"),
        F.col("first.arrived_at").alias("first_arrived_at"),
    )


def _earthquakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each earthquake of known magnitude once, by its latest version."""
    return _all_earthquakes(spark, data_dir).where("magnitude is not null and not isnan(magnitude)")


def _all_earthquakes(spark: SparkSession, data_dir: str) -> DataFrame:
    events = table(spark, data_dir, "quake_events")
    kept = ("event_time", "event_type", "magnitude", "location", "latitude", "longitude")
    latest = events.groupBy("event_id").agg(F.max_by(F.struct(*kept), "updated").alias("e")).select("event_id", "e.*")
    return latest.where("event_type = 'earthquake'")


def _distance_km(a: str, b: str) -> Column:
    lat_a, lat_b = F.radians(f"{a}_latitude"), F.radians(f"{b}_latitude")
    half = lambda x: F.pow(F.sin(x / 2), 2)
    turn = F.radians(f"{b}_longitude") - F.radians(f"{a}_longitude")
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), half(lat_b - lat_a) + F.cos(lat_a) * F.cos(lat_b) * half(turn))))


def _with_cells(events: DataFrame, radius_km: float, days: int) -> DataFrame:
    """Adds ``period``, ``band`` and ``cell``: events within reach of one another are at most one apart in each.

    A band of latitude has as many cells around the globe as leave each as wide
    as the search reaches there, fewer towards the poles.
    """
    second = F.floor(clock_micros(F.col("event_time")) / 1_000_000)
    band = F.floor(F.col("latitude") / (radius_km / 110.0)).cast("long")
    placed = events.withColumns({"period": F.floor(second / (days * 86400)), "band": band})
    return placed.withColumn("cell", _cell(F.col("longitude"), F.col("band"), radius_km))


def _cells(band: Column, radius_km: float) -> Column:
    """Number of cells in a band of latitude."""
    farthest = F.greatest(F.abs(band - 1), F.abs(band + 2)) * (radius_km / 110.0)
    reach = 2 * F.asin(F.least(F.lit(1.0), F.sin(F.lit(radius_km / EARTH_KM / 2)) / F.cos(F.radians(farthest))))
    return F.when(farthest < 89, F.greatest(F.floor(360 / F.degrees(reach)), F.lit(1))).otherwise(1).cast("long")


def _cell(longitude: Column, band: Column, radius_km: float) -> Column:
    cells = _cells(band, radius_km)
    return F.pmod(F.floor((longitude + 180) / 360 * cells), cells).cast("long")


def _around(events: DataFrame, radius_km: float) -> DataFrame:
    """A row for each cell, of this period and the next, that may hold what follows an event nearby."""
    rows = events.withColumn("period", F.explode(F.array("period", F.col("period") + 1)))
    rows = rows.withColumn("band", F.explode(F.array(F.col("band") - 1, "band", F.col("band") + 1)))
    cells, own = _cells(F.col("band"), radius_km), F.col("cell")
    near = F.array(*(F.pmod(own + step, cells) for step in (-1, 0, 1)))
    rows = rows.withColumn("cell", _cell(F.col("m_longitude"), F.col("band"), radius_km))
    return rows.withColumn("cell", F.explode(F.array_distinct(near)))


def aftershock_counts(
    spark: SparkSession, data_dir: str, strong: float = 5.0, radius_km: float = 100.0, days: int = 30
) -> DataFrame:
    """Weaker earthquakes that followed each strong one nearby.

    Events are joined by period and cell, each as long and wide as the search
    reaches, so that an event meets only those of its own and the adjoining ones.
    """
    events = _earthquakes(spark, data_dir).drop("event_type", "location")
    placed = _with_cells(events, radius_km, days)
    named = lambda df, side: df.select(*(F.col(c).alias(f"{side}_{c}") for c in events.columns), "period", "band", "cell")
    mains = placed.where(F.col("magnitude") >= strong)
    near = _around(named(mains, "m"), radius_km)
    later = clock_micros(F.col("a_event_time")) - clock_micros(F.col("m_event_time"))
    followed = near.join(named(placed, "a"), ["period", "band", "cell"]).where(
        (F.col("a_magnitude") < F.col("m_magnitude"))
        & later.between(1, days * 86_400_000_000)
        & (_distance_km("m", "a") <= radius_km)
    )
    counted = followed.groupBy(F.col("m_event_id").alias("event_id")).agg(
        F.count("*").alias("aftershocks"), F.max("a_magnitude").alias("largest_aftershock")
    )
    return mains.join(counted, "event_id", "left").select(
        "event_id", "event_time", "magnitude", F.coalesce("aftershocks", F.lit(0)).alias("aftershocks"), "largest_aftershock"
    )


def earthquake_sequences(spark: SparkSession, data_dir: str, radius_km: float = 20.0, days: int = 3) -> DataFrame:
    """Every earthquake with its sequence: those that chains of links, near in time and place, join to it.

    Statistics that take a swarm or an aftershock series for one event can count
    ``sequence_id`` or keep the rows where ``event_id = mainshock_id``.
    """
    return sequences(_all_earthquakes(spark, data_dir), radius_km, days)


def location_recurrence(spark: SparkSession, data_dir: str, lowest: float = 2.0, target: float = 5.0) -> DataFrame:
    """Earthquakes of at least ``target`` to expect per year at each location.

    The Gutenberg-Richter law is fitted to the earthquakes from ``lowest`` on.
    """
    quakes = _earthquakes(spark, data_dir).where("location <> '' and magnitude < double('infinity')")
    found = quakes.where(F.col("magnitude") >= lowest).groupBy("location").agg(
        F.count("*").alias("events"), F.avg("magnitude").alias("mean"), F.max("magnitude").alias("largest")
    )
    micros = clock_micros(F.col("event_time"))
    years = table(spark, data_dir, "quake_events").select((F.max(micros) - F.min(micros)) / 1e6 / 86400 / 365.25).scalar()
    slope = F.when(F.col("largest") > lowest, F.log10(F.lit(2.718281828459045)) / (F.col("mean") - lowest))
    yearly = F.when(F.col("years") > 0, F.col("events") / F.col("years"))
    return found.withColumns({"b_value": slope, "years": years}).select(
        "location", "events", "b_value", (yearly * F.pow(F.lit(10.0), -F.col("b_value") * (target - lowest))).alias("expected_per_year")
    )


# SQL (DuckDB dialect) stating what the jobs above return, over a view named
# after each input table.

_ALL_LATEST = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY updated DESC) AS rn FROM quake_events)
WHERE rn = 1 AND event_type = 'earthquake'"""
_LATEST = f"{_ALL_LATEST} AND magnitude IS NOT NULL AND NOT isnan(magnitude)"

EVENT_REVISION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT event_id, updated, event_time, magnitude, location FROM quake_events)
SELECT event_id, CAST(row_number() OVER w AS INTEGER), updated, lead(updated) OVER w, event_time, magnitude, location,
       magnitude - lag(magnitude) OVER w
FROM v WINDOW w AS (PARTITION BY event_id ORDER BY updated)"""

FEED_DUPLICATE_LINES_SQL = r"""
WITH l AS (
  SELECT *, first_value(struct_pack(i := line_id, f := file_name, a := arrived_at))
              OVER (PARTITION BY line ORDER BY arrived_at, file_name, line_no, line_id) AS o
  FROM feed_lines WHERE NOT regexp_full_match(line, '[ \t\r\n]*') AND NOT starts_with(line, 'time,'))
SELECT line_id, file_name, arrived_at, o.i, o.f, o.a FROM l WHERE file_name <> o.f"""

AFTERSHOCK_COUNTS_SQL = f"""
WITH e AS ({_LATEST})
SELECT m.event_id, any_value(m.event_time), any_value(m.magnitude), count(a.event_id), max(a.magnitude)
FROM e m LEFT JOIN e a ON a.magnitude < m.magnitude AND a.event_time > m.event_time
  AND a.event_time <= m.event_time + INTERVAL 720 HOURS
  AND 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.latitude - m.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(m.latitude)) * pow(sin(radians(a.longitude - m.longitude) / 2), 2)))) <= 100
WHERE m.magnitude >= 5 GROUP BY m.event_id"""

EARTHQUAKE_SEQUENCES_SQL = f"""
WITH RECURSIVE e AS MATERIALIZED (SELECT event_id, event_time, magnitude, latitude, longitude FROM ({_ALL_LATEST})),
links AS MATERIALIZED (
  SELECT a.event_id AS a, b.event_id AS b FROM e a JOIN e b
    ON b.event_time BETWEEN a.event_time - INTERVAL 72 HOURS AND a.event_time + INTERVAL 72 HOURS
  WHERE 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.latitude - b.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) <= 20),
reached(a, b) AS (
  SELECT event_id, event_id FROM e UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a)
SELECT r.a, first(event_id ORDER BY event_time, event_id), count(*),
       first(event_id ORDER BY magnitude DESC, event_time, event_id) FILTER (WHERE magnitude IS NOT NULL AND NOT isnan(magnitude))
FROM reached r JOIN e ON e.event_id = r.b GROUP BY r.a"""

LOCATION_RECURRENCE_SQL = f"""
WITH s AS (SELECT (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 / 86400 / 365.25 AS years FROM quake_events),
g AS (
  SELECT location, count(*) AS n, CASE WHEN max(magnitude) > 2 THEN log10(exp(1)) / (avg(magnitude) - 2) END AS b
  FROM ({_LATEST}) WHERE location <> '' AND isfinite(magnitude) AND magnitude >= 2 GROUP BY location)
SELECT location, n, b, n / nullif(years, 0) * pow(10, -b * 3) FROM g, s"""

SQL_BY_JOB = {
    "event_revision_history": EVENT_REVISION_HISTORY_SQL,
    "feed_duplicate_lines": FEED_DUPLICATE_LINES_SQL,
    "aftershock_counts": AFTERSHOCK_COUNTS_SQL,
    "earthquake_sequences": EARTHQUAKE_SEQUENCES_SQL,
    "location_recurrence": LOCATION_RECURRENCE_SQL,
}
