"""Source targets against resharing step by step, and the documents drawn for them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seismark.llm import mixing
from tests.llm.conftest import COLUMNS


def reshared(sizes, weights, share, most):
    """Hands out shares by weight again and again until no source is above its limit."""
    total, full = share * sum(sizes), set()
    while True:
        left = total - sum(most * sizes[i] for i in full)
        weight = sum(w for i, w in enumerate(weights) if i not in full)
        target = [most * s if i in full else left * weights[i] / weight if weight else 0 for i, s in enumerate(sizes)]
        above = {i for i, t in enumerate(target) if t > most * sizes[i] + 1e-9}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("sizes", [[10, 10, 10], [1000, 1, 1, 1, 0, 700], [5], [3, 900, 20, 20, 20, 4, 8000]])
@pytest.mark.parametrize("share", [0.5, 1.5, 2.0])
def test_targets(spark, sizes, share):
    weights = [(5, 2, 1)[i % 3] for i in range(len(sizes))]
    rows = [(f"s{i}", s, float(w)) for i, (s, w) in enumerate(zip(sizes, weights))]
    found = mixing.with_targets(spark.createDataFrame(rows, "source string, size long, weight double"), share, 2.0)
    targets = [r["target"] for r in found.orderBy("source").collect()]
    assert targets == pytest.approx(reshared(sizes, weights, share, 2.0))


def test_mix(spark):
    rows = [(i, "w " * (1 + i * 7919 % 50), None, (None, "a", "b", "é", "")[min(i % 11, 4)], None, 7, None, 3) for i in range(3000)]
    docs = spark.createDataFrame(rows, COLUMNS).repartition(4)
    mix = mixing.plan_mix(docs, (5, 2, 1), 1.5)
    taken = {r["doc_id"]: r for r in mix.taken().collect()}
    assert taken == {r["doc_id"]: r for r in mixing.plan_mix(docs.repartition(2), (5, 2, 1), 1.5).taken().collect()}
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is None, (s or "").encode()))
    sizes = [sum(taken[r[0]]["size"] for r in rows if r[3] == s) for s in sources]
    for source, size, target in zip(sources, sizes, reshared(sizes, [5, 2, 1, 5, 2], 1.5, 2.0)):
        own = [taken[r[0]] for r in rows if r[3] == source]
        assert {r["source_size"] for r in own} == {size}
        assert all(r["target"] == pytest.approx(target) and r["copies"] <= 2 for r in own)
        assert abs(sum(r["copies"] * r["size"] for r in own) - target) <= 50
    drawn = mix.draw(docs)
    assert drawn.columns == docs.columns
    assert {r["doc_id"]: r["n"] for r in drawn.groupBy("doc_id").agg(F.count("*").alias("n")).collect()} == {
        i: r["copies"] for i, r in taken.items() if r["copies"]
    }


def test_null_and_repeated_keys(spark):
    """Made-up documents, half of them without a key and some with the same: each is drawn by itself."""
    rows = [(None if i % 2 else i % 40, f"{i} " + "w " * (i * 31 % 60), "ab"[i % 3 == 0]) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.plan_mix(docs, (5, 2, 1), 1.5)
    sums = mix.taken().groupBy("target").agg(F.sum(F.col("copies") * F.col("size")).alias("words")).collect()
    assert len(sums) == 2 and all(abs(r["words"] - r["target"]) <= 60 for r in sums)
    drawn = mix.draw(docs).groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), " "))).alias("words")).collect()
    assert sorted(r["words"] for r in drawn) == sorted(r["words"] for r in sums)


def test_inclusion_follows_the_chances(spark):
    """Over many seeds a document is taken as often as its size says; the longest are certain."""
    sizes = [1 + i % 20 for i in range(4000)] + [12_000, 8000]
    docs = spark.createDataFrame([(i, "w " * n, "a") for i, n in enumerate(sizes)], "doc_id long, text string, source string").coalesce(1)
    seeds, share = 3, 0.6
    total = share * sum(sizes)
    slope = (total - 20_000) / sum(n * n for n in sizes[:-2])
    assert slope * 20 < 1
    taken = [0] * len(sizes)
    for seed in range(seeds):
        for row in mixing.plan_mix(docs, (1,), share, seed=seed).taken().collect():
            taken[row["doc_id"]] += row["copies"]
    assert taken[-2:] == [seeds, seeds]
    for n in (2, 10, 20):
        same = [t for t, size in zip(taken, sizes) if size == n]
        assert sum(same) / len(same) / seeds == pytest.approx(slope * n, abs=0.08)


def test_odd_documents(docs, no_docs):
    mix = mixing.plan_mix(docs, (5, 2, 1), 1.5)
    assert mix.taken().count() == docs.count()
    assert mixing.plan_mix(no_docs, (5, 2, 1), 1.5).draw(no_docs).count() == 0
    blank = docs.withColumn("text", F.lit(None).cast("string"))
    assert mixing.plan_mix(blank, (5, 2, 1), 1.5).draw(blank).count() == 0
