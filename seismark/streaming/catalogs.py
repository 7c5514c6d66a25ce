"""The catalog's summary and its latest versions, kept current as files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seismark.functions.parsing import instant, parse_event_time
from seismark.operators import summary
from seismark.plans.feed_jobs import decoded_sql, time_sql, unquote_sql
from seismark.sources import feed
from seismark.streaming.merged import keep_merged, read_merged
from seismark.streaming.refresh import append_parquet

SUMMARY_SCHEMA = (
    "event_date date, location string, mag_range string, lines long, exact_sum decimal(38,18), other_sum double"
)

#: Positions of the event's id and of the time of this version in a catalog line.
VERSION_FIELDS = {"event_id": 11, "updated_text": 12}
MISSING_EVENT_ID, BAD_UPDATED = "missing_event_id", "bad_updated"
EVENTS_SCHEMA = (
    "event_id string, version struct<updated:timestamp,arrived_at:timestamp,file_name:string,line_no:int,line_id:long>,"
    " event_time timestamp_ntz, magnitude double, location string"
)


def keep_summary(lines: DataFrame, checkpoint: str, path: str) -> StreamingQuery:
    """Start adding arriving lines to the summary at ``path``; unreadable ones are left out."""
    readable = feed.keep_lines(feed.decode_for_all(lines), F.col("readable"))
    return keep_merged(summary.single_lines(readable), summary.add_up, checkpoint, path)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """The summary of all lines so far, for the reports of :mod:`seismark.operators.summary`."""
    return read_merged(spark, path, summary.add_up, SUMMARY_SCHEMA)


def event_versions(lines: DataFrame) -> DataFrame:
    """Decoded lines with ``event_id`` and ``updated``, and a reason where either is missing."""
    decoded = feed.decode_lines(lines, also=VERSION_FIELDS)
    decoded = decoded.withColumn("updated_clock", parse_event_time(F.col("updated_text")))
    decoded = decoded.withColumn("updated", instant(F.col("updated_clock"), F.col("updated_text")))
    reason = (
        F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
        .when(F.coalesce("event_id", F.lit("")) == "", MISSING_EVENT_ID)
        .when(F.col("updated").isNull(), BAD_UPDATED)
    )
    return decoded.withColumn("reject_reason", reason)


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row for each event: that of the latest revision, and of its deliveries the last."""
    others = [c for c in rows.columns if c not in ("event_id", "version")]
    latest = F.max_by(F.struct(*others), "version").alias("row")
    return rows.groupBy("event_id").agg(F.max("version").alias("version"), latest).select("event_id", "version", "row.*")


def keep_events(lines: DataFrame, checkpoint: str, path: str, quarantine_path: str) -> tuple[StreamingQuery, StreamingQuery]:
    """Start keeping the latest version of every event at ``path``, and lines that give none in a quarantine."""
    versions = event_versions(lines)
    version = F.struct("updated", "arrived_at", "file_name", "line_no", "line_id").alias("version")
    valid = feed.keep_lines(versions, F.isnull("reject_reason")).select("event_id", version, "event_time", "magnitude", "location")
    rejected = feed.keep_lines(versions, F.isnotnull("reject_reason")).select("line_id", "file_name", "line_no", "reject_reason", "line")
    return (
        keep_merged(valid, latest_versions, f"{checkpoint}/events", path),
        append_parquet(rejected, quarantine_path, f"{checkpoint}/quarantine"),
    )


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """The catalog with one row for each event."""
    events = read_merged(spark, path, latest_versions, EVENTS_SCHEMA)
    return events.select("event_id", "version.updated", "event_time", "magnitude", "location")


# SQL (DuckDB dialect) stating what the tables hold once all of ``feed_lines`` has arrived.

CATALOG_SUMMARY_SQL = f"""
SELECT CAST(event_time AS DATE) AS event_date, location,
       CASE WHEN magnitude IS NULL THEN NULL
            WHEN magnitude >= 1 AND magnitude < 6 THEN floor(magnitude)::INT || '-' || (floor(magnitude)::INT + 1)
            ELSE '0-0' END AS mag_range,
       count(*) AS lines, sum(coalesce(magnitude, 0)) AS magnitude_sum
FROM ({decoded_sql('m')}) WHERE reject_reason IS NULL GROUP BY 1, 2, 3"""

EVENT_CATALOG_SQL = f"""
WITH versions AS (
  SELECT *, {unquote_sql('f[12]')} AS event_id, {unquote_sql('f[13]')} AS updated_text FROM ({decoded_sql()})
), timed AS (
  SELECT *, {time_sql('updated_text')} - to_minutes(CASE WHEN regexp_matches(updated_text, '[+-][0-9]{{2}}:[0-9]{{2}}\\z')
    THEN CAST(substr(updated_text, -6, 1) || '1' AS INTEGER)
         * (60 * CAST(substr(updated_text, -5, 2) AS INTEGER) + CAST(right(updated_text, 2) AS INTEGER)) ELSE 0 END) AS updated
  FROM versions WHERE reject_reason IS NULL AND event_id <> ''
)
SELECT event_id, updated, event_time, magnitude, location FROM timed WHERE updated IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated DESC, arrived_at DESC, file_name DESC, line_no DESC, line_id DESC) = 1"""
