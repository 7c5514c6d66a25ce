"""Calendar keys derived from the event time as written (no zone conversion)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_date(event_time: Column) -> Column:
    """Calendar date of a zone-free event time."""
    return F.to_date(event_time)


def day_of_month(event_time: Column, legacy: bool = False) -> Column:
    """Day of the month; ``legacy`` keeps only its last digit (0 to 9)."""
    day = F.dayofmonth(event_time)
    return day % 10 if legacy else day


def week_of_month(event_time: Column, legacy: bool = False) -> Column:
    """``week N`` with N = ceil(day / 7): days 1-7 are week 1, 29-31 week 5.

    These are weeks of the month, the same five labels for every month and
    year, not ISO weeks. With ``legacy`` the day is read by its last digit
    only, so days 10, 20 and 30 have no week (null) and weeks 3 to 5 never
    occur.
    """
    day = day_of_month(event_time, legacy)
    week = F.concat(F.lit("week "), F.ceil(day / F.lit(7)).cast("int").cast("string"))
    if legacy:
        return F.when(day != 0, week)
    return week


def in_month(event_time: Column, month: int, legacy: bool = False) -> Column:
    """Whether the event falls in calendar month ``month`` of any year.

    ``legacy`` compares only the last digit of the month number, so month 1
    also matches November and month 0 matches October.
    """
    if legacy:
        if not 0 <= month <= 12:
            raise ValueError(f"month must be 0 to 12, got {month}")
        return (F.month(event_time) % 10) == F.lit(month)
    if not 1 <= month <= 12:
        raise ValueError(f"month must be 1 to 12, got {month}")
    return F.month(event_time) == F.lit(month)


def clock_micros(time: Column) -> Column:
    """Microseconds from 1970 to a zone-free time, by the calendar and the clock alone.

    Casts to a zoned type would add or lose an hour where the session's zone
    changes to or from summer time.
    """
    seconds = F.unix_date(F.to_date(time)).cast("long") * 86400 + F.hour(time) * 3600 + F.minute(time) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), time) * 1_000_000).cast("long")
