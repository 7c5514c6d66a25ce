"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is shipped whole to every executor.
BROADCAST_MAX_ROWS = 2_000_000
# Number of buckets a hot key is spread over when the small side is too big.
SALT_BUCKETS = 32


def join_bounded(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
    salt_by: Sequence[str] | None = None,
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Join ``big`` with ``small`` on equal ``on`` columns.

    ``small`` is counted first (make it cheap to count: a checkpointed or
    written table, or a small aggregate). Up to ``max_rows`` it is
    broadcast, so ``big`` is not shuffled at all. Beyond that it is a
    shuffle join; with ``salt_by`` the rows of ``big`` are spread over
    ``buckets`` salts by a hash of those columns and ``small`` is copied
    once per salt, so no single key lands in one task.
    """
    on = list(on)
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    if not salt_by:
        return big.join(small, on, how)
    salted_big = big.withColumn("__salt", F.pmod(F.xxhash64(*salt_by), F.lit(buckets)))
    salted_small = small.withColumn("__salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))))
    return salted_big.join(salted_small, on + ["__salt"], how).drop("__salt")
