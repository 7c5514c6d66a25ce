"""The compression classifier on labels that it has not seen."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from seismark.llm import compression_quality as quality
from seismark.llm.text import fold
from tests.llm.conftest import sentence


def test_held_out_accuracy(spark):
    """Made-up good texts are prose of a fixed vocabulary, bad ones random strings or one repeated word."""
    rng = random.Random(8)
    vocabulary = sentence(rng, 400).split()
    good = lambda: " ".join(rng.choices(vocabulary, k=rng.randint(30, 300)))
    bad = lambda: rng.choice([sentence(rng, 100) + " | #", rng.choice(vocabulary) * 200])
    labels = [(i, int(i % 4 > 0)) for i in range(1200)]
    docs = spark.createDataFrame([(i, good() if y else bad()) for i, y in labels], "doc_id long, text string")
    marks = spark.createDataFrame([*labels, (5000, None), (5001, 1)], "doc_id long, quality int")
    model = quality.fit(docs.where(fold(F.col("doc_id"), 5) != 0), marks)
    unseen = quality.with_scores(docs, model).where(fold(F.col("doc_id"), 5) == 0).join(marks, "doc_id").collect()
    assert sum((r["score"] >= 0.5) == bool(r["quality"]) for r in unseen) / len(unseen) > 0.95


def test_labels_of_other_documents_take_no_place(spark, docs):
    own = [(i, i % 2) for i in range(60)]
    learned = lambda rows: quality.fit(docs, spark.createDataFrame(rows, "doc_id long, quality int"), rows_per_label=20)
    assert learned(own + [(i, i % 2) for i in range(1000, 3000)]) == learned(own)


def test_odd_documents(spark, docs, no_docs):
    nothing = quality.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r["score"] for r in quality.with_scores(docs, nothing).select("score").collect()} == {0.5}
    few = quality.fit(docs, spark.createDataFrame([(0, 1), (1, 0), (2, 1)], "doc_id long, quality int"))
    scores = [r["score"] for r in quality.with_scores(docs, few).select("score").collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert quality.with_scores(no_docs, few).count() == 0
