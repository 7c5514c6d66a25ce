"""Ranked search of documents by the words that they share with a text.

A word weighs more the fewer documents hold it, and counts for less the longer
the document is. Each task keeps the lists of the places of the wanted words in
blocks of documents, and goes through an item's words from the rarest on. A
document gets an accumulator when a word is first found in it, until what the
remaining words can add at most no longer reaches the score of the last place;
from then on only documents that have an accumulator are looked up. They get all
their words, so the scores are exact.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismark.plans.workspace import settle

#: Items that are looked up in one pass over the documents.
ITEMS_AT_ONCE = 5_000
#: ASCII characters other than letters and digits part terms, and A to Z are lowered; all others are kept.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in their order; a null text has none."""
    return (text or b"").translate(TERM_BYTES).split()


def search(
    docs: DataFrame, items: DataFrame, most: int = 10, key: str = "doc_id", text: str = "text", item: str = "item_id"
) -> DataFrame:
    """The ``most`` documents that fit each item best: ``item``, ``rank``, ``key`` and ``score``.

    Items have their words in a column that is named ``text`` too. Equal scores
    are ranked by ascending key, null keys last. Documents without a common
    word are not ranked, so null and empty texts never are, and an item may have
    fewer rows or none. Rows that repeat a document are ranked each; rows that
    repeat an item's key are one item with the words of all.
    """
    wanted = settle(items.select(F.col(item).alias("item"), F.col(text).cast("binary").alias("text")))
    rounds = 1 + wanted.count() // ITEMS_AT_ONCE
    found = [_search(docs, wanted.where(F.pmod(F.xxhash64("item"), F.lit(rounds)) == i), most, key, text) for i in range(rounds)]
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("key")))
    ranked = best.withColumn("rank", place).where(F.col("rank") <= most)
    return ranked.select(F.col("item").alias(item), "rank", F.col("key").alias(key), "score")


def _search(docs: DataFrame, items: DataFrame, most: int, key: str, text: str) -> DataFrame:
    """The best documents of every task, for items that fit into each of them."""
    asked: dict[object, set[bytes]] = {}
    for row in items.collect():
        asked.setdefault(row["item"], set()).update(terms(row["text"]))
    codes = {term: i for i, term in enumerate(sorted(set().union(*asked.values())))}
    index = settle(_index(docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text")), codes))
    documents, length = index.agg(F.coalesce(F.sum("filled"), F.lit(0)), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(codes), dtype=np.int64)
    for row in _holding(index).groupBy("term").agg(F.sum("documents").alias("documents")).toLocalIterator():
        holding[row["term"]] = row["documents"]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holding], dtype=np.int64)
    rarest_first = lambda words: np.array(sorted((codes[w] for w in words), key=lambda t: (holding[t], t)), dtype=np.int64)
    coded = len(codes)
    queries = [(name, rarest_first(words)) for name, words in asked.items() if words]

    def of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries]
        for batch in batches:
            for row in range(batch.num_rows):
                block = Postings(batch.slice(row, 1), coded, documents, length)
                for held, (_, words) in zip(best, queries):
                    least = -held[-1][0] if len(held) == most else 0
                    for place, score in block.best(words, weights[words], most, least):
                        name = block.keys[place].as_py()
                        held.append((-score, name is None, name))
                    held.sort()
                    del held[most:]
        rows = [(name, key, -score) for (name, _), held in zip(queries, best) for score, _, key in held]
        columns = [pa.array([r[i] for r in rows], field.type) for i, field in enumerate(found)]
        yield pa.RecordBatch.from_arrays(columns, schema=found)

    found = pa.schema([("item", _arrow(items, "item")), ("key", _arrow(docs, key)), ("score", pa.int64())])
    kinds = items.schema["item"].dataType.simpleString(), docs.schema[key].dataType.simpleString()
    return index.mapInArrow(of_blocks, f"item {kinds[0]}, key {kinds[1]}, score long")


def _arrow(rows: DataFrame, column: str) -> pa.DataType:
    return rows.select(F.col(column)).limit(0).toArrow().schema.field(0).type


def _index(docs: DataFrame, codes: dict[bytes, int]) -> DataFrame:
    """Blocks of documents in the order of their keys, with the places of the coded terms.

    ``terms``, ``places`` and ``times`` say which term stands in which document
    of the block how often, term by term.
    """
    names = ["keys", "filled", "length", "sizes", "terms", "places", "times"]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch.column("key")))
            sizes, distinct, coded, times = [], [], array("i"), array("i")
            for value in batch.column("text"):
                words = terms(value.as_py())
                sizes.append(len(words))
                found = [(codes[w], n) for w, n in Counter(words).items() if w in codes]
                distinct.append(len(found))
                coded.extend(code for code, _ in found)
                times.extend(n for _, n in found)
            order = np.argsort(coded, kind="stable")
            places = np.repeat(np.arange(len(distinct), dtype="<i4"), distinct)
            keys = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("key"))
            made = [np.array(sizes, dtype="<i8"), *(np.array(x, dtype="<i4")[order] for x in (coded, places, times))]
            numbers = [pa.array([sum(n > 0 for n in sizes)]), pa.array([sum(sizes)])]
            yield pa.RecordBatch.from_arrays([keys, *numbers, *(pa.array([m.tobytes()]) for m in made)], names=names)

    kind = docs.schema["key"].dataType.simpleString()
    schema = f"keys array<{kind}>, filled long, length long, sizes binary, terms binary, places binary, times binary"
    return docs.mapInArrow(of_batches, schema)


def _holding(index: DataFrame) -> DataFrame:
    """Documents that hold each term, added up by task."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for blob in batch.column("terms"):
                found, documents = np.unique(np.frombuffer(blob.as_py(), "<i4"), return_counts=True)
                total.update(dict(zip(found.tolist(), documents.tolist())))
        columns = [pa.array(list(total), pa.int32()), pa.array(list(total.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["term", "documents"])

    return index.select("terms").mapInArrow(of_batches, "term int, documents long")


class Postings:
    """The places of the terms in one block of documents, with what a term of weight one adds there."""

    def __init__(self, row: pa.RecordBatch, codes: int, documents: int, length: int):
        read = lambda name, kind: np.frombuffer(row.column(name)[0].as_py(), kind)
        self.keys = row.column("keys")[0].values
        size = np.array([10 + 90 * n * documents // max(length, 1) for n in read("sizes", "<i8").tolist()], dtype=np.int64)
        self.places, times = read("places", "<i4"), read("times", "<i4").astype(np.int64)
        self.worth = 1_000_000_000 * times // (1000 * times + 8 * size[self.places])
        self.begin = np.searchsorted(read("terms", "<i4"), np.arange(codes + 1))
        self.highest = np.zeros(codes, dtype=np.int64)
        present = np.flatnonzero(np.diff(self.begin))
        if len(present):
            self.highest[present] = np.maximum.reduceat(self.worth, self.begin[present])

    def best(self, words: np.ndarray, weights: np.ndarray, most: int, least: int = 0) -> list[tuple[int, int]]:
        """The ``most`` places with the highest scores of at least ``least``, and above 0, in their order.

        ``words`` come from the rarest on. Of equal scores, the first place wins.
        """
        here = self.begin[words] < self.begin[words + 1]
        words, weights = words[here], weights[here]
        # What each word and all after it can add to a document.
        remaining = np.cumsum((self.highest[words] * weights)[::-1])[::-1]
        scores = np.zeros(len(self.keys), dtype=np.int64)
        holders = None
        for word, weight, reachable in zip(words, weights, remaining):
            part = slice(self.begin[word], self.begin[word + 1])
            if holders is None and reachable < max(least, self._last_place(scores, most, reachable)):
                holders = np.flatnonzero(scores)
            if holders is None:
                scores[self.places[part]] += weight * self.worth[part]
            elif len(holders):
                at = np.searchsorted(self.places[part], holders)
                at[at == part.stop - part.start] = 0
                met = self.places[part][at] == holders
                scores[holders[met]] += weight * self.worth[part][at[met]]
        least = max(least, 1, self._last_place(scores, most, 0))
        reached = np.flatnonzero(scores >= least)
        first = reached[np.argsort(-scores[reached], kind="stable")][:most]
        return [(int(p), int(scores[p])) for p in first]

    @staticmethod
    def _last_place(scores: np.ndarray, most: int, above: int) -> int:
        """The score of place ``most``; 0 where fewer documents or no score are ``above``."""
        if len(scores) < most or scores.max(initial=0) <= above:
            return 0
        return int(np.partition(scores, -most)[-most])
