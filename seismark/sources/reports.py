"""Tab-separated reports: ``key<TAB>value`` lines, optionally under a header.

Reports without a header go through Spark's text writer, so keys such as
location codes with spaces or a trailing carriage return come out byte for
byte. Headed reports (dates or band labels with numbers) use the CSV writer
with a tab separator, which repeats the header at the top of every file.
Numbers are written as the JVM prints doubles (``0.0``, ``2.5E-4``, ``NaN``).

Reading goes the other way and tolerates the quirks of merged part files:
repeated header lines, CRLF line ends and empty trailing lines.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismark.sources.publishing import current, publish

# Header lines of the published reports.
RANGE_HEADER = ("Range", "Total")
DATE_HEADER = ("Date", "Average")
HEADER_LINES = ("Range\tTotal", "Date\tAverage")

#: Folder of a report's index; readers of the report pass over names that start so.
INDEX = "_keys"

_WRITE_OPTIONS = {
    "sep": "\t",
    "quote": "",
    "escapeQuotes": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "lineSep": "\n",
}


def _as_text(column: Column) -> Column:
    return column.cast("string")


def report_frame(df: DataFrame, key: str, value: str, header: Sequence[str] | None = None) -> DataFrame:
    """Two text columns ready to publish, named after the header if any."""
    names = tuple(header) if header else (key, value)
    return df.select(_as_text(F.col(key)).alias(names[0]), _as_text(F.col(value)).alias(names[1]))


def write_report(
    df: DataFrame,
    path: str,
    key: str,
    value: str,
    header: Sequence[str] | None = None,
    partitions: int = 1,
) -> None:
    """Publish ``key<TAB>value`` lines at ``path``, in place of the report that is there.

    Readers find the old report until the new one is complete (see
    :mod:`seismark.sources.publishing`); ``write_files`` says how it is laid out.
    """
    publish(df.sparkSession, path, lambda folder: write_files(df, folder, key, value, header, partitions))


def write_files(
    df: DataFrame, folder: str, key: str, value: str, header: Sequence[str] | None = None, partitions: int = 1
) -> None:
    """Write ``key<TAB>value`` lines to a new ``folder``.

    With ``partitions=1`` the report is one file sorted by key; use it for
    aggregates, whose size is bounded by their key count. With more
    partitions every key lands in exactly one of at most ``partitions``
    files, sorted within each; a header, if given, starts every non-empty
    file.
    """
    if partitions < 1:
        raise ValueError(f"partitions must be at least 1, got {partitions}")
    frame = report_frame(df, key, value, header)
    first = frame.columns[0]
    if partitions == 1:
        frame = frame.repartition(1)
    else:
        # By range, so that a few keys spread over the files instead of meeting by their hashes.
        frame = frame.repartitionByRange(partitions, F.col(first))
    frame = frame.sortWithinPartitions(first)
    if header:
        # Headed reports carry plain keys (dates, band labels) and numbers;
        # the CSV writer is what repeats the header at the top of every file.
        frame.write.options(**_WRITE_OPTIONS).option("header", True).csv(folder)
    else:
        # The text writer emits every byte as given: keys with spaces or a
        # trailing carriage return are not quoted or trimmed.
        frame.select(F.concat_ws("\t", *frame.columns).alias("value")).write.option("lineSep", "\n").text(folder)


def parse_report_lines(lines: DataFrame, line: str = "line", tabs_in_keys: bool = False) -> DataFrame:
    """Keep data lines and split them into ``key`` and ``value_text``.

    A line first loses one trailing carriage return. Empty lines, header
    lines (wherever they occur) and lines without a tab are left out. The key
    is the text before the first tab, the value the text after it; with
    ``tabs_in_keys`` the last tab parts them.
    """
    text = F.col("__text")
    tab = F.length(text) - F.length(F.substring_index(text, "\t", -1)) if tabs_in_keys else F.instr(text, "\t")
    return (
        lines.withColumn("__text", F.regexp_replace(F.col(line), r"\r\z", ""))
        .where((text != "") & ~text.isin(*HEADER_LINES) & (F.instr(text, "\t") > 0))
        .withColumns(
            {
                "key": F.substring(text, F.lit(1), tab - 1),
                "value_text": F.substr(text, tab + 1),
            }
        )
        .drop("__text")
    )


def report_kind(report_name: Column) -> Column:
    """Report kind: the report name up to its first slash."""
    return F.substring_index(report_name, "/", 1)


def read_report_lines(parts: DataFrame) -> DataFrame:
    """Typed data lines of published reports held as a table of lines.

    ``parts`` has one row per report line (``report_name``, ``file_name``,
    ``line_no``, ``line``). ``value`` reads the text as a double (JVM forms
    such as ``2.5E-4`` and ``NaN`` included), null when it does not parse.
    """
    data = parse_report_lines(parts)
    return data.select(
        *[c for c in parts.columns if c != "line"],
        report_kind(F.col("report_name")).alias("kind"),
        "key",
        F.col("value_text").try_cast("double").alias("value"),
    )


def index_report(spark: SparkSession, path: str) -> None:
    """Note the first and last key of each file of the report now at ``path``, for ``look_up``.

    The index lies in the report's own folder, hidden from readers of the report, so it
    goes when a new version takes over.
    """
    folder = current(spark, path)
    lines = spark.read.option("lineSep", "\n").text(folder).select(F.col("value").alias("line"), "_metadata.file_path")
    keys = parse_report_lines(lines, tabs_in_keys=True).groupBy("file_path")
    found = keys.agg(F.min("key").alias("first_key"), F.max("key").alias("last_key"))
    found.coalesce(1).write.mode("overwrite").parquet(posixpath.join(folder, INDEX))


def look_up(spark: SparkSession, path: str, key: str, value_type: str = "double") -> DataFrame:
    """The ``(key, value)`` rows of one key of an indexed report; opens only files that may hold it."""
    index = spark.read.parquet(posixpath.join(current(spark, path), INDEX))
    files = [row["file_path"] for row in index.where(F.lit(key).between(F.col("first_key"), F.col("last_key"))).collect()]
    if not files:
        return spark.createDataFrame([], f"key string, value {value_type}")
    return _typed(spark.read.option("lineSep", "\n").text(files), "string", value_type).where(F.col("key") == key)


def read_report(spark: SparkSession, path: str, key_type: str = "string", value_type: str = "double") -> DataFrame:
    """The report now published at ``path``, or in that plain folder, as typed ``(key, value)`` rows.

    Lines split at LF only, so a carriage return inside a key survives.
    """
    return _typed(spark.read.option("lineSep", "\n").text(current(spark, path)), key_type, value_type)


def _typed(lines: DataFrame, key_type: str, value_type: str) -> DataFrame:
    data = parse_report_lines(lines.withColumnRenamed("value", "line"), tabs_in_keys=True)
    return data.select(
        F.col("key").try_cast(key_type).alias("key") if key_type != "string" else F.col("key"),
        F.col("value_text").try_cast(value_type).alias("value"),
    )
