"""Fingerprints of texts that follow their edit distance.

Order MinHash over runs of words: the runs of a text are numbered by
occurrence, so that a repeated one counts as often as it stands there, and
hashed. Those with the smallest hashes are kept in the order of the text, and
each two neighbours are hashed together. Two texts share such pairs where the
same runs stand in the same order, so moved passages count as edits, unlike in
a comparison of sets. All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismark.llm.text import let, whole, words
from seismark.operators.positions import with_positions
from seismark.plans.workspace import settle

RUN = 5
KEPT = 32


def sketch(text: Column) -> Column:
    """Hashes of the neighbouring pairs among the selected runs, as an array of longs.

    A text of fewer words than a run is one run; one run is paired with itself,
    and a text without words has no pairs.
    """

    def runs(hashes: Column) -> Column:
        first = F.sequence(F.lit(0), F.size(hashes) - RUN)
        each = F.transform(first, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(RUN))))
        short = F.when(F.size(hashes) > 0, F.array(F.xxhash64(hashes))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(hashes) < RUN, short).otherwise(each)

    def selected(numbered: Column) -> Column:
        largest = F.get(F.sort_array(numbered), F.lit(KEPT - 1))
        return let(largest, lambda most: F.filter(numbered, lambda h: most.isNull() | (h <= most)))

    def pairs(chosen: Column) -> Column:
        last = F.greatest(F.size(chosen) - 2, F.lit(0))
        other = lambda i: F.get(chosen, F.least(i + 1, F.size(chosen) - 1))
        pair = lambda i: F.xxhash64(F.get(chosen, i), other(i)).bitwiseAND(F.lit(0xFFFFFFFF))
        return F.when(F.size(chosen) == 0, chosen).otherwise(F.transform(F.sequence(F.lit(0), last), pair))

    by_word = F.transform(words(text), lambda w: F.xxhash64(w))
    return let(let(let(let(by_word, runs), _numbered), selected), pairs)


def _numbered(hashes: Column) -> Column:
    """The hashes in their order, with the number of the occurrence mixed into all but first ones."""

    def by_occurrence(ordered: Column) -> Column:
        begins = F.transform(
            ordered, lambda x, i: F.when((i == 0) | (F.get(ordered, i - 1)["h"] != x["h"]), i)
        )
        lengths = lambda at: F.transform(at, lambda p, i: F.coalesce(F.get(at, i + 1), F.size(ordered)) - p)
        counted = let(F.filter(begins, lambda i: i.isNotNull()), lengths)
        numbers = F.flatten(F.transform(counted, lambda n: F.sequence(F.lit(0), n - 1)))
        mixed = lambda x, n: F.struct(x["i"].alias("i"), F.when(n == 0, x["h"]).otherwise(F.xxhash64(x["h"], n)).alias("h"))
        return F.transform(F.sort_array(F.zip_with(ordered, numbers, mixed)), lambda x: x["h"])

    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), hashes).otherwise(let(placed, by_occurrence))


def likeness(a: Column, b: Column) -> Column:
    """Share of the pairs of two sketches that are in both, from 0 to 1; 1 for two without pairs."""
    every = F.size(F.array_union(a, b))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / every)


def as_text(pairs: Column) -> Column:
    """A sketch as a string of eight hexadecimal digits for each pair."""
    return F.array_join(F.transform(pairs, lambda p: F.lower(F.lpad(F.hex(p), 8, "0"))), "")


def with_neighbour(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document beside the start of the one with the next smaller key.

    Returns ``key``, ``text``, ``sketch``, ``n_chars``, and of the neighbour
    ``head``, its first ``n_chars / 3`` characters, and ``next_sketch``. The
    smallest key is followed by the largest. Null texts count as empty; of rows
    that repeat a key one stands for all as a neighbour; rows without a key
    have none. The texts are shuffled once, by key, and a third of them once
    more, never all to one place.
    """
    sizes = docs.select(F.col(key).alias("key"), F.length(whole(F.col(text))).alias("n")).dropna()
    placed = settle(with_positions(sizes.groupBy("key").agg(F.max("n").alias("n")), [], ["key"]))
    # In rising order the neighbour of a key is the one before it; the first is followed by the last.
    after = F.when(F.col("position") == placed.count(), 1).otherwise(F.col("position") + 1)
    turns = placed.select(F.col("key").alias("neighbour"), after.alias("position")).join(
        placed.select(F.col("key").alias("before"), "n", "position"), "position"
    )
    # As a struct a key is never null itself, so both joins read one and the same shuffle of the texts.
    texts = docs.select(F.struct(F.col(key).alias("key")).alias("at"), whole(F.col(text)).alias("text"))
    texts = texts.withColumn("sketch", sketch(F.col("text")))
    turns = turns.select(F.struct(F.col("neighbour").alias("key")).alias("at"), "before", "n")
    heads = texts.join(turns, "at").select(
        F.struct(F.col("before").alias("key")).alias("before"),
        F.left("text", F.floor(F.col("n") / 3).cast("int")).alias("head"), F.col("sketch").alias("next_sketch")
    )
    one = F.row_number().over(Window.partitionBy("before").orderBy("head"))
    heads = heads.withColumn("__one", one).where("__one = 1").drop("__one")
    joined = texts.join(heads, F.col("at") == F.col("before"), "left")
    size = F.length("text").cast("long").alias("n_chars")
    return joined.select(F.col("at.key").alias(key), "text", "sketch", size, "head", "next_sketch")
