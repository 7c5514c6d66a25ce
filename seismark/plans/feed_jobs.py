"""Jobs over raw delivered catalog lines (the ``feed_lines`` table).

The whole-job reports follow one pipeline: decode and validate every line,
set rejected lines aside in a quarantine table with their reason, run the
analysis on the valid lines and publish a tab-separated report that
replaces the previous one. Decoding runs once per job: the decoded rows are
kept (narrow: the raw text only for rejected lines) while the quarantine
and the report are written, then released.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismark.operators import analyses
from seismark.plans.workspace import ensure_checkpoint_dir, output_path, table
from seismark.sources import feed
from seismark.sources.catalog import with_year_month
from seismark.sources.publishing import current, publish
from seismark.sources.reports import DATE_HEADER, RANGE_HEADER, read_report, write_report

FEED_TABLE = "feed_lines"
QUARANTINE_COLUMNS = ("line_id", "file_name", "line_no", "reject_reason", "line")
# Given to the reader, since a catalog without valid lines has no file to tell it.
STAGED_SCHEMA = "line_id long, event_time timestamp_ntz, magnitude double, location string, year int, month int"
STAGED_COLUMNS = ("line_id", "event_time", "magnitude", "location", "year", "month")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, FEED_TABLE)


def decode_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its decoded fields and first reject reason."""
    decoded = feed.decode_lines(feed_lines(spark, data_dir))
    return decoded.select("line_id", *feed.DECODED_COLUMNS)


def decode_feed_lines_unquoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line decoded the legacy way, splitting at every comma."""
    decoded = feed.decode_lines(feed_lines(spark, data_dir), quoted=False)
    return decoded.select("line_id", *feed.DECODED_COLUMNS)


def feed_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.reject_counts(feed.decode_lines(feed_lines(spark, data_dir)))


def feed_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.file_rejects(feed.decode_lines(feed_lines(spark, data_dir)))


def quarantine_columns(lines: DataFrame) -> list[str]:
    """Columns of a quarantine; lines from text files have neither an id nor a number."""
    return [c for c in QUARANTINE_COLUMNS if c in lines.columns or c == "reject_reason"]


def _kept_decoded(lines: DataFrame, needs: Iterable[str]) -> DataFrame:
    """Decoded lines, narrowed to what the report and the quarantine read."""
    decoded = feed.decode_lines(lines, needs=needs)
    rejected = F.col("reject_reason").isNotNull()
    return decoded.select(
        *[c for c in ("line_id",) if c in lines.columns],
        *["event_time" if field == feed.TIME else field for field in needs],
        "reject_reason",
        *[F.when(rejected, F.col(c)).alias(c) for c in ("file_name", "line_no", "line") if c in lines.columns],
    )


def write_quarantine(decoded: DataFrame, path: str) -> None:
    """Write every rejected line, unchanged, with its reason; replaces the old quarantine."""
    feed.rejected_lines(decoded).select(*quarantine_columns(decoded)).write.mode("overwrite").parquet(path)


def run_feed_report(
    spark: SparkSession,
    lines: DataFrame,
    name: str,
    needs: Sequence[str],
    analysis: Callable[[DataFrame], DataFrame],
    key: str,
    value: str,
    header: Sequence[str] | None,
    partitions: int = 1,
    report_path: str | None = None,
    quarantine_path: str | None = None,
) -> tuple[str, str]:
    """Decode, quarantine, analyse and publish; returns (report, quarantine) paths."""
    report_path = report_path or output_path(spark, "reports", name)
    quarantine_path = quarantine_path or output_path(spark, "quarantine", name)
    decoded = _kept_decoded(lines, needs).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_quarantine(decoded, quarantine_path)
        result = analysis(feed.valid_lines(decoded))
        write_report(result, report_path, key, value, header=header, partitions=partitions)
    finally:
        decoded.unpersist()
    return report_path, quarantine_path


def feed_daily_average_report(
    spark: SparkSession, data_dir: str, path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Daily mean magnitudes from raw lines, published as one dated report."""
    path, _ = run_feed_report(
        spark,
        feed_lines(spark, data_dir),
        "feed_daily_average",
        (feed.TIME, feed.MAGNITUDE),
        lambda valid: analyses.daily_average(valid, missing="zero"),
        "event_date",
        "avg_magnitude",
        DATE_HEADER,
        report_path=path,
        quarantine_path=quarantine_path,
    )
    return read_report(spark, path, "date").toDF("event_date", "avg_magnitude")


def feed_magnitude_histogram_report(
    spark: SparkSession, data_dir: str, path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Band counts from raw lines (empty magnitudes left out), one merged report."""
    path, _ = run_feed_report(
        spark,
        feed_lines(spark, data_dir),
        "feed_magnitude_histogram",
        (feed.MAGNITUDE,),
        lambda valid: analyses.magnitude_histogram(valid, missing="drop"),
        "mag_range",
        "total",
        RANGE_HEADER,
        report_path=path,
        quarantine_path=quarantine_path,
    )
    return read_report(spark, path, "string", "bigint").toDF("mag_range", "total")


def feed_location_average_report(
    spark: SparkSession, data_dir: str, path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Mean magnitude per byte-exact location code from raw lines, no header."""
    path, _ = run_feed_report(
        spark,
        feed_lines(spark, data_dir),
        "feed_location_average",
        (feed.MAGNITUDE, feed.LOCATION),
        lambda valid: analyses.location_average(valid, missing="zero"),
        "location",
        "avg_magnitude",
        None,
        report_path=path,
        quarantine_path=quarantine_path,
    )
    return read_report(spark, path).toDF("location", "avg_magnitude")


def feed_month_daily_average_report(
    spark: SparkSession, data_dir: str, month: int = 1, path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Chosen-month daily means from raw lines, published as one dated report."""
    path, _ = run_feed_report(
        spark,
        feed_lines(spark, data_dir),
        "feed_month_daily_average",
        (feed.TIME, feed.MAGNITUDE),
        lambda valid: analyses.month_daily_average(valid, month, missing="drop"),
        "event_date",
        "avg_magnitude",
        DATE_HEADER,
        report_path=path,
        quarantine_path=quarantine_path,
    )
    return read_report(spark, path, "date").toDF("event_date", "avg_magnitude")


WEEKLY_REPORT_FILES = 5


def feed_weekly_magnitudes_report(
    spark: SparkSession, data_dir: str, path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Low-magnitude listing from raw lines, each week label in one file."""
    path, _ = run_feed_report(
        spark,
        feed_lines(spark, data_dir),
        "feed_weekly_magnitudes",
        (feed.TIME, feed.MAGNITUDE),
        lambda valid: analyses.weekly_magnitudes(valid, 0.0, 2.0, missing="zero"),
        "week",
        "magnitude",
        None,
        partitions=WEEKLY_REPORT_FILES,
        report_path=path,
        quarantine_path=quarantine_path,
    )
    return read_report(spark, path).toDF("week", "magnitude")


def publish_text_folder(
    spark: SparkSession, folder: str, reports_path: str, quarantine_path: str, month: int = 1, malformed: str = "drop"
) -> dict[str, str]:
    """All five reports from a folder of raw text files; returns the path of each by name.

    The reports ``daily``, ``range``, ``location``, ``month`` and ``weekly``
    replace those of the same name in ``reports_path``; nothing else there
    changes. Lines are decoded once. Each report leaves out only lines whose
    fields it reads are malformed, while the quarantine gets every line with any
    malformed field, with its file and line number. ``malformed="fail"`` stops at such a line before anything is
    written. A folder without lines gives empty reports.
    """
    if malformed not in ("drop", "fail"):
        raise ValueError(f"unknown policy {malformed!r}; choose drop or fail")
    decoded = _kept_text(feed.decode_for_all(feed.read_catalog_text(spark, folder, places=True)))
    # Many small files make many small tasks; the reports then read the lines in tasks of a fair size.
    decoded = decoded.hint("rebalance", "file_name", "block").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if malformed == "fail":
            feed.screen_lines(decoded, "fail", message="malformed catalog line in ", origin="file_name").count()
        feed.number_rejected_lines(decoded).write.mode("overwrite").parquet(quarantine_path)
        readable = decoded.where("readable")
        dated, located = readable.where("event_time is not null"), readable.where("location is not null")
        reports = {
            "daily": (analyses.daily_average(dated, missing="zero"), DATE_HEADER, 1),
            "range": (analyses.magnitude_histogram(readable, missing="drop"), RANGE_HEADER, 1),
            "location": (analyses.location_average(located, missing="zero"), None, 1),
            "month": (analyses.month_daily_average(dated, month, missing="drop"), DATE_HEADER, 1),
            "weekly": (analyses.weekly_magnitudes(dated, 0.0, 2.0, missing="zero"), None, WEEKLY_REPORT_FILES),
        }
        paths = {name: posixpath.join(reports_path, name) for name in reports}
        for name, (result, header, files) in reports.items():
            write_report(result, paths[name], *result.columns, header=header, partitions=files)
    finally:
        decoded.unpersist()
    return paths


def _kept_text(decoded: DataFrame) -> DataFrame:
    """Decoded lines of text files with the raw text of rejected ones only."""
    return decoded.withColumn("line", F.when(F.col("reject_reason").isNotNull(), F.col("line")))


def quarantine_text_folder(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Write every invalid line of a folder of text files, with its file, number and reason, to ``path``; return them.

    Replaces the quarantine that is there. A folder without lines gives an empty one.
    """
    decoded = _kept_text(feed.decode_lines(feed.read_catalog_text(spark, folder, places=True)))
    numbered = feed.number_rejected_lines(decoded.select("file_name", "block", "row", "reject_reason", "line"))
    publish(spark, path, numbered.write.parquet)
    return spark.read.schema(numbered.schema).parquet(current(spark, path))


def quarantine_feed_lines(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write every invalid line with its reason to the quarantine; return it."""
    path = path or output_path(spark, "quarantine", "feed_lines")
    write_quarantine(feed.decode_lines(feed_lines(spark, data_dir)), path)
    return spark.read.parquet(path).select(*QUARANTINE_COLUMNS)


def stage_feed_catalog(
    spark: SparkSession, data_dir: str, path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Ingest valid lines into a year/month Parquet catalog, quarantine the rest."""
    path = path or output_path(spark, "staged", "feed_catalog")
    quarantine_path = quarantine_path or output_path(spark, "quarantine", "feed_catalog")
    decoded = _kept_decoded(feed_lines(spark, data_dir), feed.ALL_FIELDS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_quarantine(decoded, quarantine_path)
        valid = with_year_month(feed.valid_lines(decoded).select("line_id", "event_time", "magnitude", "location"))
        (
            valid.hint("rebalance", "year", "month")
            .sortWithinPartitions("year", "month", "event_time")
            .write.mode("overwrite")
            .partitionBy("year", "month")
            .parquet(path)
        )
    finally:
        decoded.unpersist()
    return spark.read.schema(STAGED_SCHEMA).parquet(path).select(*STAGED_COLUMNS)


FAIL_FAST_MESSAGE = "unreadable catalog line (fewer than five fields, or an empty or non-numeric magnitude): line_id "


def feed_histogram_fail_fast(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Band counts over raw lines that stop the job on any unreadable magnitude.

    Lines are decoded as everywhere, but only the magnitude counts. The counts are computed and checkpointed before
    anything is published, so a bad line fails the job with no report
    written and the previous report left in place.
    """
    ensure_checkpoint_dir(spark)
    path = path or output_path(spark, "reports", "feed_histogram_fail_fast")
    decoded = feed.decode_lines(feed_lines(spark, data_dir).select("line_id", "line"), needs=(feed.MAGNITUDE,))
    checked = feed.screen_lines(decoded, "fail", also=F.col("magnitude").isNull(), message=FAIL_FAST_MESSAGE)
    counts = analyses.magnitude_histogram(checked, missing="drop")
    counts = counts.checkpoint(eager=True)
    write_report(counts, path, "mag_range", "total", header=RANGE_HEADER)
    return read_report(spark, path, "string", "bigint").toDF("mag_range", "total")


def feed_location_average_unquoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy mean magnitude per location token, splitting at every comma.

    Lines need 22 fields after the legacy split, a magnitude that is empty
    or a number, and a non-empty token at position 21; time is not checked.
    """
    decoded = feed.decode_lines(feed_lines(spark, data_dir), needs=(feed.MAGNITUDE, feed.LOCATION), quoted=False)
    valid = feed.valid_lines(decoded)
    return analyses.location_average(valid, missing="zero")


# SQL (DuckDB dialect) stating what the jobs above return, over a
# view ``feed_lines``. The decode is written out field by field.

def unquote_sql(x: str) -> str:
    return (
        f"CASE WHEN starts_with({x}, '\"') THEN "
        f"replace(regexp_extract({x}, '^\"([^\"]*(?:\"\"[^\"]*)*)', 1), '\"\"', '\"') || "
        f"regexp_extract({x}, '(?s)^\"[^\"]*(?:\"\"[^\"]*)*\"(.*)\\z', 1) ELSE {x} END"
    )


_TIME_RE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
_NUMBER_RE = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)\z"
_FIELD_RE = r',("[^"]*(?:""[^"]*)*(?:"[^,]*|\z)|[^,]*)'


def time_sql(text: str) -> str:
    """The date and clock that a text holds, as written."""
    return f"""CASE WHEN regexp_matches({text}, '{_TIME_RE}')
          AND CAST(regexp_extract({text}, '{_TIME_RE}', 4) AS INTEGER) < 24
          AND CAST(regexp_extract({text}, '{_TIME_RE}', 5) AS INTEGER) < 60
          AND CAST(regexp_extract({text}, '{_TIME_RE}', 6) AS INTEGER) < 60
         THEN try_cast(substr({text}, 1, 10) || ' ' || substr({text}, 12, 8)
                       || substr(regexp_extract({text}, '{_TIME_RE}', 7), 1, 7) AS TIMESTAMP) END"""


def _decoded_sql(split: str, unquote: bool) -> str:
    u = unquote_sql if unquote else (lambda x: x)
    return f"""
WITH split AS (
  SELECT line_id, file_name, line_no, arrived_at, line, {split} AS f FROM feed_lines
), texts AS (
  SELECT *, len(f) AS n, {u('f[1]')} AS time_text, trim({u('f[5]')}, ' ') AS mag_text,
         {u('f[22]')} AS loc_text
  FROM split
), parsed AS (
  SELECT *,
    {time_sql('time_text')} AS event_time,
    CASE WHEN mag_text = '' OR NOT regexp_matches(mag_text, '{_NUMBER_RE}') THEN NULL
         WHEN regexp_matches(mag_text, '^[+-]?NaN\\z') THEN CAST('NaN' AS DOUBLE)
         WHEN regexp_matches(mag_text, '^-Infinity\\z') THEN CAST('-Infinity' AS DOUBLE)
         WHEN regexp_matches(mag_text, '^[+]?Infinity\\z') THEN CAST('Infinity' AS DOUBLE)
         ELSE CAST(regexp_replace(mag_text, '[fFdD]\\z', '') AS DOUBLE) END AS magnitude,
    mag_text <> '' AND NOT regexp_matches(mag_text, '{_NUMBER_RE}') AS bad_magnitude,
    CASE WHEN loc_text <> '' THEN loc_text END AS location
  FROM texts
)
SELECT *,
  CASE WHEN n < 5 THEN 'short_row'
       WHEN {{time_check}} event_time IS NULL THEN 'bad_time'
       WHEN {{magnitude_check}} bad_magnitude THEN 'bad_magnitude'
       WHEN {{location_check}} location IS NULL THEN 'missing_location' END AS reject_reason
FROM parsed"""


_QUOTED_SPLIT = f"regexp_extract_all(',' || line, '{_FIELD_RE}', 1)"
_UNQUOTED_SPLIT = "string_split(regexp_replace(line, ',+\\z', ''), ',')"


def decoded_sql(needs: str = "tml", quoted: bool = True) -> str:
    sql = _decoded_sql(_QUOTED_SPLIT if quoted else _UNQUOTED_SPLIT, quoted)
    return (
        sql.replace("{time_check}", "" if "t" in needs else "FALSE AND")
        .replace("{magnitude_check}", "" if "m" in needs else "FALSE AND")
        .replace("{location_check}", "" if "l" in needs else "FALSE AND")
    )


DECODE_FEED_LINES_SQL = f"""
SELECT line_id, event_time, magnitude, location, reject_reason FROM ({decoded_sql()})"""

DECODE_FEED_LINES_UNQUOTED_SQL = f"""
SELECT line_id, event_time, magnitude, location, reject_reason FROM ({decoded_sql(quoted=False)})"""

FEED_REJECT_COUNTS_SQL = f"""
SELECT coalesce(reject_reason, 'ok') AS reason, count(*) AS lines FROM ({decoded_sql()}) GROUP BY 1"""

FEED_FILE_REJECTS_SQL = f"""
SELECT file_name, max(arrived_at) AS arrived_at, count(*) AS lines, count(reject_reason) AS rejected,
       count(*) FILTER (WHERE reject_reason = 'bad_time' AND line_no = 1) AS headers
FROM ({decoded_sql()}) GROUP BY 1"""

QUARANTINE_FEED_LINES_SQL = f"""
SELECT line_id, file_name, line_no, reject_reason, line FROM ({decoded_sql()}) WHERE reject_reason IS NOT NULL"""

STAGE_FEED_CATALOG_SQL = f"""
SELECT line_id, event_time, magnitude, location,
       CAST(year(event_time) AS INTEGER) AS year, CAST(month(event_time) AS INTEGER) AS month
FROM ({decoded_sql()}) WHERE reject_reason IS NULL"""

FEED_DAILY_AVERAGE_REPORT_SQL = f"""
SELECT CAST(event_time AS DATE) AS event_date, avg(coalesce(magnitude, 0)) AS avg_magnitude
FROM ({decoded_sql('tm')}) WHERE reject_reason IS NULL GROUP BY 1"""

FEED_MAGNITUDE_HISTOGRAM_REPORT_SQL = f"""
SELECT CASE WHEN magnitude >= 1 AND magnitude < 2 THEN '1-2'
            WHEN magnitude >= 2 AND magnitude < 3 THEN '2-3'
            WHEN magnitude >= 3 AND magnitude < 4 THEN '3-4'
            WHEN magnitude >= 4 AND magnitude < 5 THEN '4-5'
            WHEN magnitude >= 5 AND magnitude < 6 THEN '5-6'
            ELSE '0-0' END AS mag_range, count(*) AS total
FROM ({decoded_sql('m')}) WHERE reject_reason IS NULL AND magnitude IS NOT NULL GROUP BY 1"""

FEED_LOCATION_AVERAGE_REPORT_SQL = f"""
SELECT location, avg(coalesce(magnitude, 0)) AS avg_magnitude
FROM ({decoded_sql('ml')}) WHERE reject_reason IS NULL GROUP BY 1"""

FEED_MONTH_DAILY_AVERAGE_REPORT_SQL = f"""
SELECT CAST(event_time AS DATE) AS event_date,
       avg(CASE WHEN month(event_time) = 1 THEN magnitude ELSE 0 END) AS avg_magnitude
FROM ({decoded_sql('tm')})
WHERE reject_reason IS NULL AND (month(event_time) <> 1 OR magnitude IS NOT NULL) GROUP BY 1"""

FEED_WEEKLY_MAGNITUDES_REPORT_SQL = f"""
SELECT 'week ' || CAST(CAST(ceil(day(event_time) / 7) AS INTEGER) AS VARCHAR) AS week,
       coalesce(magnitude, 0) AS magnitude
FROM ({decoded_sql('tm')}) WHERE reject_reason IS NULL AND coalesce(magnitude, 0) BETWEEN 0 AND 2"""

FEED_LOCATION_AVERAGE_UNQUOTED_SQL = f"""
SELECT location, avg(coalesce(magnitude, 0)) AS avg_magnitude
FROM ({decoded_sql('ml', quoted=False)}) WHERE reject_reason IS NULL GROUP BY 1"""

SQL_BY_JOB = {
    "decode_feed_lines": DECODE_FEED_LINES_SQL,
    "decode_feed_lines_unquoted": DECODE_FEED_LINES_UNQUOTED_SQL,
    "feed_reject_counts": FEED_REJECT_COUNTS_SQL,
    "feed_file_rejects": FEED_FILE_REJECTS_SQL,
    "quarantine_feed_lines": QUARANTINE_FEED_LINES_SQL,
    "stage_feed_catalog": STAGE_FEED_CATALOG_SQL,
    "feed_daily_average_report": FEED_DAILY_AVERAGE_REPORT_SQL,
    "feed_magnitude_histogram_report": FEED_MAGNITUDE_HISTOGRAM_REPORT_SQL,
    "feed_location_average_report": FEED_LOCATION_AVERAGE_REPORT_SQL,
    "feed_month_daily_average_report": FEED_MONTH_DAILY_AVERAGE_REPORT_SQL,
    "feed_weekly_magnitudes_report": FEED_WEEKLY_MAGNITUDES_REPORT_SQL,
    "feed_location_average_unquoted": FEED_LOCATION_AVERAGE_UNQUOTED_SQL,
}
