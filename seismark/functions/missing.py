"""Policies for unknown (null) magnitudes.

``zero``  counts an unknown magnitude as 0.0, so it stays in a mean's
          denominator (the default of the daily, location and weekly analyses).
``drop``  leaves such rows out.
``fail``  stops the job with an error naming the problem.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POLICIES = ("zero", "drop", "fail")
MISSING_MAGNITUDE_MESSAGE = "a magnitude is missing"


def check_policy(missing: str) -> None:
    if missing not in POLICIES:
        raise ValueError(f"missing must be one of {POLICIES}, got {missing!r}")


def fail_when(condition: Column, message: str | Column) -> Column:
    """A filter predicate that is true for every row and raises on ``condition``.

    The check must sit in a filter: a ``raise_error`` in a projection is
    pruned when nothing reads that column.
    """
    text = F.lit(message) if isinstance(message, str) else message
    return F.when(condition, F.raise_error(text)).otherwise(F.lit(True))


def apply_missing(df: DataFrame, column: str, missing: str, applies: Column | None = None) -> DataFrame:
    """Apply a missing-magnitude policy to ``column``.

    ``applies`` limits the policy to the rows where it is true; other rows
    keep their value untouched (used when only some rows read the magnitude).
    """
    check_policy(missing)
    unknown = F.col(column).isNull()
    if applies is not None:
        unknown = unknown & applies
    if missing == "zero":
        return df.withColumn(column, F.when(unknown, F.lit(0.0)).otherwise(F.col(column)))
    if missing == "drop":
        return df.where(~unknown)
    return df.where(fail_when(unknown, MISSING_MAGNITUDE_MESSAGE))
