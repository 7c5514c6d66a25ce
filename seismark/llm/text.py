"""Column expressions and small helpers that the text operators share."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = "[ \\t-\\r]+"


def whole(text: Column) -> Column:
    """The text, or an empty text where it is null."""
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """Words between ASCII white space, as an array; none for a null text."""
    return F.array_remove(F.split(whole(text), WHITE_SPACE), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, and only if the result is asked for."""
    return F.transform(F.array(value), body)[0]


def fold(key: Column, folds: int) -> Column:
    """Which of ``folds`` parts a row falls into, by the CRC-32 of its key as text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % folds


def first_rows(rows: DataFrame, order: str, most: int) -> DataFrame:
    """The ``most`` rows with the smallest ``order``, a 64-bit hash, or a few less.

    They are counted first, so that each task sorts and sends hardly more than
    its part of them.
    """
    share = (most + 10 * math.sqrt(most)) / max(rows.count(), 1)
    likely = rows.where(F.col(order) < int((share - 0.5) * 2**64)) if share < 1 else rows
    return likely.orderBy(*[order, *(c for c in rows.columns if c != order)]).limit(most)
