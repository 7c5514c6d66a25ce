"""Spelling variants against all pairs of words, compared character by character."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from seismark.llm import spelling_variants as sv


def one_change_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def grouped(counts: dict[str, int], ratio: int = 5):
    rows = {}
    for word, n in counts.items():
        near = [w for w in counts if one_change_apart(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best is not None and counts[best] >= ratio * n else None
        rows[word] = [form, n, len(near), counts[form] if form is not None else None]
    root = lambda w: root(rows[w][0]) if rows[w][0] is not None else w
    return sorted((w, r[0], root(w), *r[1:]) for w, r in rows.items())


def invented_counts() -> dict[str, int]:
    """Made-up words of few letters, so that many are near, with a chain of ever commoner forms."""
    rng = random.Random(2)
    words = {"".join(rng.choice("abeéxß") for _ in range(rng.randint(6, 8))) for _ in range(700)}
    words |= {w[:-1] for w in list(words)[:100]} | {"y" * 5000, "y" * 5001, "y" * 2500 + "z" + "y" * 2500}
    chain = {"m" * 9: 5, "m" * 10: 25, "m" * 11: 125, "m" * 12: 700, "m" * 13: 3500, "m" * 14: 17_500}
    return {w: int(5 * rng.paretovariate(0.5)) for w in sorted(words)} | chain


@pytest.mark.parametrize("place,split", [(20_000, 40_000), (60, 50)])
def test_variants(spark, monkeypatch, place, split):
    monkeypatch.setattr(sv, "PLACE_WORDS", place)
    monkeypatch.setattr(sv, "SPLIT_WORDS", split)
    monkeypatch.setattr(sv, "FEW_PAIRS", 4)
    counts = invented_counts()
    rows = sv.variants(spark.createDataFrame([*counts.items(), (None, 9)], "word string, n long"))
    assert rows.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, rows.collect())) == grouped(counts)


def test_words_of_texts(spark, docs, no_docs):
    texts = [("Straße STRAßE x1Éa",), (None,), ("",), ("straße " * 4,), ("strase " * 5,), ("kurz " * 9,)]
    words = spark.createDataFrame(texts, "text string").select(F.explode(sv.spelled_words(F.col("text"))).alias("word"))
    assert {r["word"] for r in words.collect()} == {"straße", "x", "Éa", "strase", "kurz"}
    assert sorted(map(tuple, sv.group_variants(words).collect())) == [("strase", None, "strase", 5, 1, None), ("straße", None, "straße", 6, 1, None)]
    assert sv.group_variants(no_docs.select(F.col("text").alias("word"))).count() == 0
