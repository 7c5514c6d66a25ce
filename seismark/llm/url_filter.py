"""Lists of hosts and paths to allow or block, matched against any number of URLs.

An entry of a list fits its host, all subdomains of that host, and every path
that begins with the entry's. Each URL therefore has a few keys that a list may
hold: the ends of its host with the beginnings of its path. A blocked Bloom
filter, in which all bits of a key lie in one short block, throws out nearly all
keys that are on no list; an exact join settles the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismark.llm.text import whole
from seismark.operators.joins import join_bounded
from seismark.plans.workspace import settle

#: A block has eight words of 64 bits, and each key sets one bit in every word.
WORDS = 8
BITS_FOR_KEY = 16
MOST_BLOCKS = 1 << 19  # 32 MiB; longer lists make the filter let more through, never less


def host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question or number sign, A to Z in lower case."""
    return F.translate(F.regexp_extract(whole(url), "(?s)^.*?://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host up to a question or number sign."""
    return F.regexp_extract(whole(url), "(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical(entries: DataFrame) -> DataFrame:
    """``host``, ``path`` and ``verdict`` of a list as its entries are compared: A to Z lowered, no dot at the end, no null path."""
    name = F.regexp_replace(F.translate("host", ascii_uppercase, ascii_lowercase), r"\.+\z", "")
    return entries.select(name.alias("host"), whole(F.col("path")).alias("path"), "verdict")


def judge(
    pages: DataFrame, entries: DataFrame, url: str = "url", default: str = "allow", others: DataFrame | None = None
) -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` to every row of ``pages``.

    ``entries`` has ``host``, ``path`` and ``verdict`` of each listed entry. The
    longest one that fits gives its verdict, and ``rule`` names it; of entries
    listed twice the verdict that sorts last holds. Where none fits, those of
    ``others`` decide in the same way, and ``listed`` names the one that does.
    URLs that nothing fits, null ones included, get ``default``. Columns of
    ``pages`` with these five names are replaced.
    """
    both = entries.select("host", "path", "verdict", F.lit(1).alias("first"))
    if others is not None:
        both = both.union(others.select("host", "path", "verdict", F.lit(0)))
    listed = settle(both.groupBy("host", "path").agg(F.max(F.struct("first", "verdict")).alias("entry")))
    # One row for each length of a listed path, and for each number of labels in a host.
    sizes = [row[0] for row in listed.select(F.length("path")).distinct().collect()]
    labels = [row[0] for row in listed.select(F.size(F.split("host", "\\."))).distinct().collect()]
    addresses = pages.select(F.col(url).alias("url")).dropna().distinct()
    keys = addresses.select("url", F.explode(_keys(host(F.col("url")), path(F.col("url")), labels, sizes)).alias("k"))
    likely = keys.select("url", "k.*").where(_may_contain(listed)(*_hashes()))
    fitting = join_bounded(likely, listed, on=["host", "path"], salt_by=["url"])
    rule = F.concat("host", "path")
    order = F.struct("entry.first", F.length(rule), rule.alias("rule"), "entry.verdict")
    best = fitting.groupBy("url").agg(F.max(order).alias("__best"))
    judged = pages.join(best.withColumnRenamed("url", "__url"), F.col(url) == F.col("__url"), "left").drop("__url")
    made = {
        "host": host(F.col(url)),
        "path": path(F.col(url)),
        "rule": F.when(F.col("__best.first") == 1, F.col("__best.rule")),
        "verdict": F.coalesce("__best.verdict", F.lit(default)),
        "listed": F.when(F.col("__best.first") == 0, F.col("__best.rule")),
    }
    return judged.withColumns(made).drop("__best")


def _keys(host: Column, path: Column, labels: list[int], sizes: list[int]) -> Column:
    """Every end of the host with a listed number of labels, with every beginning of the path that has a listed length."""
    parts = F.split(host, "\\.")
    counts = F.filter(F.array(*map(F.lit, labels)).cast("array<int>"), lambda n: n <= F.size(parts))
    starts = F.filter(F.array(*map(F.lit, sizes)).cast("array<int>"), lambda n: n <= F.length(path))
    pair = lambda end: F.transform(starts, lambda n: F.struct(end.alias("host"), F.substring(path, 1, n).alias("path")))
    return F.flatten(F.transform(counts, lambda n: pair(F.call_function("substring_index", host, F.lit("."), -n))))


def _hashes() -> tuple[Column, Column]:
    return F.xxhash64("host", "path"), F.xxhash64("path", "host")


def _may_contain(listed: DataFrame):
    """A test for the two hashes of a key, from a filter over all keys of ``listed``."""
    blocks = 1
    while blocks * WORDS * 64 < listed.count() * BITS_FOR_KEY and blocks < MOST_BLOCKS:
        blocks *= 2
    place, bits = _hashes()
    bit = lambda w: F.shiftrightunsigned(bits, 6 * w).bitwiseAND(F.lit(63)).cast("int")
    masks = [F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit(w))).alias(f"w{w}") for w in range(WORDS)]
    filled = listed.groupBy(F.pmod(place, F.lit(blocks)).alias("block")).agg(*masks).toPandas()
    table = np.zeros((blocks, WORDS), dtype=np.int64)
    table[filled["block"].to_numpy(dtype=np.int64)] = filled[[f"w{w}" for w in range(WORDS)]].to_numpy(dtype=np.int64)
    shared = listed.sparkSession.sparkContext.broadcast(table.view(np.uint64))

    @F.pandas_udf("boolean")
    def test(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        shifts = np.arange(0, 6 * WORDS, 6, dtype=np.uint64)
        for place, bits in batches:
            rows = shared.value[place.to_numpy(dtype=np.int64) % blocks]
            asked = (bits.to_numpy(dtype=np.int64).view(np.uint64)[:, None] >> shifts) & np.uint64(63)
            yield pd.Series(((rows >> asked) & np.uint64(1)).all(axis=1))

    return test
