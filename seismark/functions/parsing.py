"""Column expressions that turn raw catalog text into typed values.

Everything here is a built-in Spark expression (regular expressions, casts,
``try_make_timestamp_ntz``), so decoding runs inside whole-stage code
generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seismark.functions.calendar import clock_micros

# One delimited field, preceded by the comma that starts it. A field that
# opens with a double quote runs to its closing quote (a doubled quote inside
# stands for one quote) plus any text up to the next comma; an unterminated
# quote runs to the end of the line. Other fields run to the next comma.
# The unrolled form [^"]*(?:""[^"]*)* keeps the regex engine from recursing
# once per character on kilobyte-long quoted fields.
_QUOTED_FIELD = r'"[^"]*(?:""[^"]*)*(?:"[^,]*|\z)'
CSV_FIELD_PATTERN = r",(" + _QUOTED_FIELD + r"|[^,]*)"

# ISO-8601 event time: date, 'T', clock, optional fraction, optional zone.
TIME_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})"
    r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

# A decimal number as the JVM reads it: optional sign, digits with an
# optional point, optional exponent, optional f/d suffix; or NaN / Infinity.
NUMBER_PATTERN = (
    r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)\z"
)


def split_fields(line: Column) -> Column:
    """Split a delimited line into fields, honouring double quotes.

    A blank line has one (empty) field; empty fields at the end are kept.
    Quoted fields are returned with their quotes; see :func:`unquote`.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), 1)


def split_fields_unquoted(line: Column) -> Column:
    """Split at every comma, quotes being ordinary characters.

    Empty fields at the end of the line are dropped, as ``String.split`` does
    in legacy splitting, so ``a,b,,`` has two fields.
    """
    return F.split(F.regexp_replace(line, r",+\z", ""), ",", -1)


def field(fields: Column, position: int) -> Column:
    """Field at a 0-based position, null when the line is shorter."""
    return F.get(fields, position)


def unquote(value: Column) -> Column:
    """Value of a field: quotes removed and doubled quotes halved.

    Unquoted fields are returned unchanged.
    """
    inner = F.regexp_replace(
        F.regexp_extract(value, r'^"([^"]*(?:""[^"]*)*)', 1), '""', '"'
    )
    after = F.regexp_extract(value, r'(?s)^"[^"]*(?:""[^"]*)*"(.*)\z', 1)
    return F.when(value.startswith('"'), F.concat(inner, after)).otherwise(value)


def parse_event_time(text: Column) -> Column:
    """Event time as written, zone suffix ignored, as ``timestamp_ntz``.

    Null unless the text is an ISO-8601 date and clock on a real calendar
    day (hours 0-23, minutes and seconds 0-59). Once the shape matches, the
    parts sit at fixed offsets, so one regular expression validates and
    plain substrings read the numbers. Fractions beyond microseconds are
    truncated. Pass a column reference: the text is read several times.
    """
    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).cast("int")

    fraction = F.regexp_extract(text, r"^.{19}(\.[0-9]{1,6})", 1)
    seconds = F.concat(F.substring(text, 18, 2), fraction).cast("decimal(8,6)")
    stamp = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds)
    return F.when(text.rlike(TIME_PATTERN) & (part(18, 2) < 60), stamp)


def instant(time: Column, text: Column) -> Column:
    """The instant of an event time that was read from ``text``, whose zone counts; without one it is UTC.

    Pass column references: both are read several times.
    """
    sign = F.when(F.substring(text, -6, 1) == "-", -1).otherwise(1)
    minutes = F.substring(text, -5, 2).try_cast("int") * 60 + F.substring(text, -2, 2).try_cast("int")
    ahead = F.when(text.rlike(r"[+-][0-9]{2}:[0-9]{2}\z"), sign * minutes).otherwise(0)
    return F.timestamp_micros(clock_micros(time) - ahead.cast("long") * 60_000_000)


def is_number(text: Column) -> Column:
    """Whether trimmed text is a JVM-readable decimal number, NaN or Infinity."""
    return text.rlike(NUMBER_PATTERN)


def parse_number(text: Column) -> Column:
    """Double value of already trimmed text; null when it is not a number.

    Pass a column reference: the text is read several times.
    """
    value = (
        F.when(text.rlike(r"^[+-]?NaN\z"), F.lit(float("nan")))
        .when(text == "-Infinity", F.lit(float("-inf")))
        .when(text.rlike(r"^\+?Infinity\z"), F.lit(float("inf")))
        .otherwise(F.regexp_replace(text, r"[fFdD]\z", "").try_cast("double"))
    )
    return F.when(is_number(text), value)
