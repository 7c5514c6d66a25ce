"""Fingerprints by Order MinHash: what they share, and each document's neighbour."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from seismark.llm import order_minhash as omh
from tests.llm.conftest import sentence


def test_likeness_follows_edits_and_order(spark):
    rng = random.Random(9)
    words = sentence(rng, 600).split()
    swapped = words[:]
    swapped[300] = "other"
    blocks = [words[i : i + 12] for i in range(0, 600, 12)]
    rng.shuffle(blocks)
    texts = {
        "same": words,
        "one word": swapped,
        "last third": words[:400] + sentence(rng, 200).split(),
        "shuffled": [w for b in blocks for w in b],
        "other": sentence(rng, 600).split(),
    }
    rows = spark.createDataFrame([(k, " ".join(words), " ".join(v)) for k, v in texts.items()], "name string, a string, b string")
    like = {r[0]: r[1] for r in rows.select("name", omh.likeness(omh.sketch(F.col("a")), omh.sketch(F.col("b")))).collect()}
    assert like["same"] == 1 and like["other"] == 0
    assert like["one word"] > 0.7 > like["last third"] > 0.2 > like["shuffled"]


def test_repeated_runs_count(spark):
    """Texts with the same runs a different number of times differ."""
    line = "one two three four five six seven "
    rows = spark.createDataFrame([(line * 3, line * 6)], "a string, b string")
    like = rows.select(omh.likeness(omh.sketch(F.col("a")), omh.sketch(F.col("b")))).first()[0]
    assert 0 < like < 1


def test_neighbours(docs, texts, no_docs):
    rows = {r["doc_id"]: r for r in omh.with_neighbour(docs).collect()}
    assert len(rows) == len(texts)
    sketches = {}
    for i, text in enumerate(texts):
        text, other = text or "", texts[i - 1] or ""
        assert (rows[i]["text"], rows[i]["n_chars"]) == (text, len(text))
        assert rows[i]["head"] == other[: len(text) // 3]
        assert rows[i]["next_sketch"] == rows[(i - 1) % len(texts)]["sketch"]
        assert sketches.setdefault(text, rows[i]["sketch"]) == rows[i]["sketch"]
    assert omh.with_neighbour(no_docs).count() == 0


def test_repeated_and_missing_keys(spark):
    rows = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "d e f"), (None, "g")], "doc_id long, text string")
    found = omh.with_neighbour(rows).collect()
    assert sorted((r["doc_id"] or 0, r["head"] or "") for r in found) == [(0, ""), (1, "d"), (1, "d"), (2, "a")]
