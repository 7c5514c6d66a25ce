"""Decoding raw catalog lines into the typed catalog.

A delivered catalog file is headerless comma-separated text with one event
per line. Three positions are read: 0 (event time), 4 (magnitude) and 21
(location code). Lines are decoded table-wide with built-in expressions, so
the same code serves batch scans and file streams.

Each decoded line gets a ``reject_reason``, the first of these that applies:

``short_row``         fewer than five fields (a blank line has one)
``bad_time``          field 0 is not an ISO-8601 date and clock on a real day
``bad_magnitude``     field 4, trimmed of spaces, is neither empty nor a number
``missing_location``  field 21 is absent or empty

A job checks only the fields it reads (``needs``): the daily means do not
care about locations, the histogram reads only magnitudes. An empty
magnitude is valid and decodes to null; the analysis's missing-value policy
decides what it means.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seismark.functions import parsing
from seismark.functions.missing import fail_when

TIME = "time"
MAGNITUDE = "magnitude"
LOCATION = "location"
ALL_FIELDS = (TIME, MAGNITUDE, LOCATION)

SHORT_ROW = "short_row"
BAD_TIME = "bad_time"
BAD_MAGNITUDE = "bad_magnitude"
MISSING_LOCATION = "missing_location"
REJECT_REASONS = (SHORT_ROW, BAD_TIME, BAD_MAGNITUDE, MISSING_LOCATION)

# Field positions of the catalog layout: time, magnitude, location code.
CATALOG_POSITIONS = (0, 4, 21)
MIN_FIELDS = 5

FEED_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

DECODED_COLUMNS = ("event_time", "magnitude", "location", "reject_reason")


def _check_needs(needs: Iterable[str]) -> tuple[str, ...]:
    needs = tuple(needs)
    unknown = set(needs) - set(ALL_FIELDS)
    if unknown:
        raise ValueError(f"unknown fields {sorted(unknown)}; choose from {ALL_FIELDS}")
    return needs


def decode_lines(
    lines: DataFrame,
    line: str = "line",
    needs: Iterable[str] = ALL_FIELDS,
    quoted: bool = True,
    positions: tuple[int, int, int] = CATALOG_POSITIONS,
    also: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add ``event_time``, ``magnitude``, ``location`` and ``reject_reason``.

    ``also`` names further columns for the text of the fields at these positions.

    Every input row is kept, with its other columns. Each field decodes on
    its own and is null where it does not decode. ``quoted=False`` splits at
    every comma, so a comma inside a quoted place shifts later positions
    (legacy splitting).
    """
    needs = _check_needs(needs)
    time_pos, magnitude_pos, location_pos = positions
    fields = F.col("__fields")
    if quoted:
        split = parsing.split_fields(F.col(line))

        def value(pos: int) -> Column:
            return parsing.unquote(parsing.field(fields, pos))
    else:
        split = parsing.split_fields_unquoted(F.col(line))

        def value(pos: int) -> Column:
            return parsing.field(fields, pos)

    # Each stage reads the previous one's columns, so every regular
    # expression runs once per line instead of once per use.
    time_text, magnitude_text, location_text = F.col("__time"), F.col("__magnitude"), F.col("__location")
    staged = (
        lines.withColumn("__fields", split)
        .withColumns(
            {
                "__count": F.size(fields),
                "__time": value(time_pos),
                "__magnitude": F.trim(value(magnitude_pos)),
                "__location": value(location_pos),
                **{name: value(position) for name, position in (also or {}).items()},
            }
        )
        .withColumns(
            {
                "event_time": parsing.parse_event_time(time_text),
                "__number": parsing.is_number(magnitude_text),
            }
        )
    )

    short = F.col("__count") < F.lit(MIN_FIELDS)
    bad_time = F.col("event_time").isNull()
    bad_magnitude = (magnitude_text != "") & ~F.col("__number")
    missing_location = location_text.isNull() | (location_text == "")

    checks = [(short, SHORT_ROW)]
    if TIME in needs:
        checks.append((bad_time, BAD_TIME))
    if MAGNITUDE in needs:
        checks.append((bad_magnitude, BAD_MAGNITUDE))
    if LOCATION in needs:
        checks.append((missing_location, MISSING_LOCATION))
    reason = None
    for cond, label in checks:
        reason = F.when(cond, F.lit(label)) if reason is None else reason.when(cond, F.lit(label))

    return staged.withColumns(
        {
            "magnitude": F.when(F.col("__number"), parsing.parse_number(magnitude_text)),
            "location": F.when(location_text != "", location_text),
            "reject_reason": reason,
        }
    ).drop("__fields", "__count", "__time", "__magnitude", "__location", "__number")


def decode_for_all(lines: DataFrame) -> DataFrame:
    """Lines decoded once for reports that read different fields.

    Adds ``readable`` to what ``decode_lines`` adds: whether the line is long
    enough and its magnitude empty or a number, whatever else is wrong with it.
    Every report needs that; a report by day or location needs that field too.
    """
    # The magnitude is judged first here, since the reason names only the first fault.
    reason = F.col("reject_reason")
    return decode_lines(lines, needs=(MAGNITUDE,)).withColumns(
        {
            "readable": reason.isNull(),
            "reject_reason": F.when(reason == SHORT_ROW, reason)
            .when(F.isnull("event_time"), BAD_TIME)
            .when(reason.isNotNull(), reason)
            .when(F.isnull("location"), MISSING_LOCATION),
        }
    )


def keep_lines(decoded: DataFrame, condition: Column) -> DataFrame:
    """``decoded.where(condition)``, evaluated on the decoded columns.

    Spark moves an ordinary filter below the decoding and spells out there what
    each column stands for, again and again. Lines then take several times as long,
    and a condition on several columns is more code than Spark can compile.
    """
    once = F.explode(F.array_repeat(F.lit(True), F.coalesce(condition, F.lit(False)).cast("int")))
    return decoded.withColumn("__kept", once).drop("__kept")


def screen_lines(
    decoded: DataFrame,
    malformed: str,
    also: Column | None = None,
    message: str = "malformed catalog line: line_id ",
    origin: str = "line_id",
) -> DataFrame:
    """Treat malformed lines by one of three policies.

    ``flag`` keeps them with their reason, ``drop`` leaves them out, ``fail``
    stops the job at the first one with ``message`` and its ``origin`` column.
    ``also`` names a further condition that makes a line malformed.
    """
    bad = F.col("reject_reason").isNotNull()
    bad = bad | also if also is not None else bad
    if malformed == "flag":
        return decoded
    if malformed == "drop":
        return keep_lines(decoded, ~bad)
    if malformed == "fail":
        return decoded.where(fail_when(bad, F.concat(F.lit(message), F.col(origin).cast("string"))))
    raise ValueError(f"unknown policy {malformed!r}; choose flag, drop or fail")


def valid_lines(decoded: DataFrame) -> DataFrame:
    return keep_lines(decoded, F.col("reject_reason").isNull())


def rejected_lines(decoded: DataFrame) -> DataFrame:
    return keep_lines(decoded, F.col("reject_reason").isNotNull())


def reject_counts(decoded: DataFrame) -> DataFrame:
    """Number of lines per outcome: each reject reason, or ``ok``."""
    return decoded.groupBy(
        F.coalesce(F.col("reject_reason"), F.lit("ok")).alias("reason")
    ).agg(F.count(F.lit(1)).alias("lines"))


def file_rejects(decoded: DataFrame) -> DataFrame:
    """Per delivered file: its lines, rejected lines and header lines.

    A header line is a first line whose time field does not decode.
    """
    is_header = (F.col("reject_reason") == BAD_TIME) & (F.col("line_no") == 1)
    return decoded.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count("reject_reason").alias("rejected"),
        F.count(F.when(is_header, F.lit(1))).alias("headers"),
    )


def read_catalog_text(spark: SparkSession, path: str, places: bool = False) -> DataFrame:
    """Raw catalog lines from a text file or a folder of them, its subfolders included.

    Returns ``line`` and ``file_name`` (the path of the file each line came
    from). Lines end at LF, CR or CR LF, none of which is part of the line.
    Header and blank lines are kept; decoding flags them (``bad_time`` and
    ``short_row``) so they can be quarantined instead of silently skipped.
    ``places`` adds ``block`` and ``row``, from which ``number_rejected_lines``
    tells where in its file a line stands.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(path)
    if not places:
        return _named_lines(text)
    return _named_lines(text, F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))


def read_catalog_text_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The lines of ``read_catalog_text`` as a stream of the text files landing in the folder ``path``."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _named_lines(reader.text(path))


def _named_lines(text: DataFrame, *more: Column) -> DataFrame:
    return text.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_name"), *more)


def number_rejected_lines(decoded: DataFrame) -> DataFrame:
    """``file_name``, ``line_no``, ``reject_reason`` and ``line`` of the rejected lines of text files.

    Spark reads a large file in blocks, each by another task. Lines are counted
    in each block; the counts of the blocks before it say at which number a block
    begins. ``decoded`` must hold all lines, from ``read_catalog_text`` with
    ``places``, for the counts to be right. Only rejected lines are moved.
    """
    rejected = F.when(F.col("reject_reason").isNotNull(), F.struct("row", "reject_reason", "line"))
    blocks = decoded.groupBy("file_name", "block").agg(
        F.count("*").alias("lines"), F.min("row").alias("first"), F.collect_list(rejected).alias("rejected")
    )
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One small row for each block is put in order; the rejected lines are joined to it.
    counts = blocks.select("file_name", "block", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("before"))
    placed = blocks.select("file_name", "block", "first", F.explode("rejected").alias("r")).join(counts, ["file_name", "block"])
    number = F.col("before") + F.col("r.row") - F.col("first") + 1
    return placed.select("file_name", number.alias("line_no"), "r.reject_reason", "r.line")
