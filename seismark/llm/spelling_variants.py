"""Rare spellings of a word grouped under its common one.

Words are near if one inserted, deleted or replaced character parts them. They
are arranged in a trie by how often letters of one group occur in them, one group
after the other. A word's near ones have at most one letter too many and one too
few, so a depth-first search with a budget of one surplus and one deficit finds
all of them; the words at the leaves it reaches are compared themselves. The
upper levels of the trie part the words over Spark's tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismark.llm.text import whole
from seismark.plans.workspace import settle

#: Letters by group, the common ones by themselves; the last group holds all other characters.
GROUPS = ("e", "n", "a", "i", "t", "r", "s", "o", "d", "h", "l", "u", "c", "m", "gjq", "bpv", "fkw", "xyz")
#: Words that are searched in one place on average, and at most before they are split.
PLACE_WORDS, SPLIT_WORDS = 20_000, 40_000
#: Pairs of words that are compared right away instead of going further down.
FEW_PAIRS = 64


def frequencies(word: Column) -> Column:
    """How many characters of each group a word has, as an array."""
    left, counts = word, []
    for group in GROUPS:
        rest = F.translate(left, group, "")
        counts.append(F.length(left) - F.length(rest))
        left = rest
    return F.array(*counts, F.length(left))


def group_variants(occurrences: DataFrame, shortest: int = 6, fewest: int = 5, ratio: int = 5) -> DataFrame:
    """The common spelling of every word of at least ``shortest`` characters that occurs ``fewest`` times.

    ``occurrences`` has a row with ``word`` for each time that a word occurs.
    Returns ``word``, its occurrences ``n``, and what ``variants`` finds.
    """
    long_enough = occurrences.where(F.length("word") >= shortest)
    return variants(long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= fewest), ratio)


def variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Adds to distinct ``words (word, n)`` the common spelling of each.

    ``form`` is the near word with the largest ``n`` (the first in code-point
    order among equals) if that, ``form_n``, is at least ``ratio`` times the
    word's own; else both are null. ``n_near`` counts the near words. ``root``
    is where the forms lead from the word on, or the word itself. Null words are
    left out; an empty table gives an empty result.
    """
    listed = settle(words.select("word", "n").where("word is not null"))
    near = near_words(listed)
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("word"))).alias("best")
    judged = listed.join(near.groupBy("word").agg(F.count("*").alias("n_near"), best), "word", "left")
    common = -F.col("best.order") >= ratio * F.col("n")
    judged = judged.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.word")).alias("form"),
        F.when(common, -F.col("best.order")).alias("form_n"),
    )
    judged = settle(judged)
    return judged.join(_roots(judged), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(judged: DataFrame) -> DataFrame:
    """``(word, root)`` of all words that have a form; each step doubles how far the forms are followed."""
    links = settle(judged.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = settle(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        links = further.drop("next")
        if further.where("next is not null").isEmpty():
            return links


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: every pair of near words among ``words (word, n)``, in both directions."""
    depth, size = 0, words.count()
    placed = words.withColumn("f", frequencies(F.col("word")))
    # Counts of one group part the words into a few large heaps, so each level is taken as threefold.
    while PLACE_WORDS * 3**depth < size and depth < len(GROUPS):
        depth += 1
    home = F.array_join(F.slice("f", 1, depth), ",") if depth else F.lit("")
    stored = placed.withColumn("place", home)
    blocks = F.ceil(F.count("*") / SPLIT_WORDS).cast("int").alias("blocks")
    # Places are few, or else hold few words each.
    sizes = settle(stored.groupBy("place").agg(blocks))
    block = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    stored = stored.join(sizes, "place").withColumn("block", block)
    asking = placed.withColumn("place", F.explode(_reachable(depth))).join(sizes, "place")
    asking = asking.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    # A place with many words asks in parts too.
    asking = asking.withColumn("part", block)
    stored = stored.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    columns = ["place", "block", "part", "word", "n", "f"]
    both = stored.select(*columns, F.lit(True).alias("stored")).union(asking.select(*columns, F.lit(False)))

    def of_place(rows: pa.Table) -> pa.Table:
        kept, asked = (rows.filter(m) for m in (rows["stored"], pa.compute.invert(rows["stored"])))
        counts = lambda part: np.array(part["f"].combine_chunks().flatten(), dtype=np.int16).reshape(part.num_rows, -1)
        trie = Trie(kept["word"].to_pylist(), counts(kept))
        pairs = list(trie.near(asked["word"].to_pylist(), counts(asked)))
        a, b = (pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1))
        return pa.table({"word": asked["word"].take(a), "near": kept["word"].take(b), "near_n": kept["n"].take(b)})

    return both.groupBy("place", "block", "part").applyInArrow(of_place, "word string, near string, near_n long")


def _reachable(depth: int) -> Column:
    """The places that hold near words: those with a surplus and a deficit of one at most in the first groups."""
    changes = [()] if not depth else [
        tuple((i == more) - (i == less) for i in range(depth))
        for more in range(-1, depth)
        for less in range(-1, depth)
        if more != less or more == -1
    ]
    text = lambda change: F.array_join(F.array(*(F.get("f", i) + c for i, c in enumerate(change))), ",") if change else F.lit("")
    return F.array(*map(text, changes))


class Trie:
    """Words by their letter counts; a node is the stretch of sorted rows that share the first counts."""

    def __init__(self, words: list[str], counts: np.ndarray):
        self.order = np.lexsort(counts.T[::-1])
        self.words, self.counts = words, counts[self.order]

    def near(self, words: list[str], counts: np.ndarray) -> Iterator[tuple[int, int]]:
        """Positions of each of ``words`` and of every stored word near it.

        All words go down together: a node is visited once, by those that
        still have the budget for it.
        """
        everyone = np.arange(len(words))
        nodes = [(0, 0, len(self.words), everyone, np.zeros(len(words), np.int8), np.zeros(len(words), np.int8))]
        while nodes:
            level, low, high, asking, surplus, deficit = nodes.pop()
            if level == self.counts.shape[1] or (high - low) * len(asking) <= FEW_PAIRS:
                stored = self.order[low:high]
                yield from ((a, s) for a in asking.tolist() for s in stored.tolist() if is_near(words[a], self.words[s]))
                continue
            column, own = self.counts[low:high, level], counts[asking, level]
            edges = np.concatenate([[0], np.flatnonzero(np.diff(column)) + 1, [len(column)]])
            for begin, end in zip(edges[:-1], edges[1:]):
                apart = column[begin] - own
                more, less = surplus + np.maximum(apart, 0), deficit + np.maximum(-apart, 0)
                able = (more <= 1) & (less <= 1)
                if able.any():
                    nodes.append((level + 1, low + begin, low + end, asking[able], more[able], less[able]))


def is_near(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced character parts two words."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same, apart = 0, len(a) + 1  # characters known to agree from the start, and a start known not to
    while apart - same > 1:
        middle = (same + apart) // 2
        if a[same:middle] == b[same:middle]:
            same = middle
        else:
            apart = middle
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def spelled_words(text: Column) -> Column:
    """Runs of Latin letters as an array, A to Z in lower case; none for a null text."""
    runs = F.regexp_extract_all(whole(text), F.lit("[A-Za-zÀ-ÿ]+"), 0)
    return F.transform(runs, lambda run: F.translate(run, ascii_uppercase, ascii_lowercase))
