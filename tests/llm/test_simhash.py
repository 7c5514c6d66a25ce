"""SimHash fingerprints and their links against all pairs compared one by one."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from seismark.llm import simhash
from seismark.operators.components import components


def fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(prints, radius):
    """Smallest index that each fingerprint reaches, all pairs compared."""
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= radius and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


def test_documents(docs, texts):
    short = [i for i, t in enumerate(texts) if len(t or "") < 50_000]
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert len(rows) == len(texts)
    for i in short:
        assert rows[i]["fingerprint"] % 2**64 == fingerprint(texts[i])
    prints = [rows[i]["fingerprint"] % 2**64 for i in range(len(texts))]
    assert [rows[i]["component"] for i in range(len(texts))] == grouped(prints, 3)


def test_one_of_each(docs, no_docs):
    kept = simhash.one_of_each(docs)
    groups = simhash.near_duplicates(docs).select("component").distinct()
    assert kept.columns == docs.columns
    assert sorted(r[0] for r in kept.select("doc_id").collect()) == sorted(r[0] for r in groups.collect())
    assert simhash.one_of_each(no_docs).count() == 0


def test_one_of_each_with_repeated_and_null_keys(spark):
    a, b, c = ("one text of five words", "quite another text than that", "something else again, the third")
    rows = [(None, a), (1, a), (1, a), (3, a), (None, b), (None, b), (1, c), (1, c)]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, a), (1, c), (None, b)]


@pytest.mark.parametrize("split", [2048, 40])
def test_many_near_fingerprints(spark, monkeypatch, split):
    """A dense cloud of fingerprints, in whole buckets and in split ones."""
    monkeypatch.setattr(simhash, "SPLIT_ROWS", split)
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(12)]
    flip = lambda x, n: x ^ sum(1 << b for b in rng.sample(range(64), n))
    prints = sorted({flip(rng.choice(centres), rng.randint(0, 5)) for _ in range(260)})
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    links = simhash.near_links(spark.createDataFrame([(s,) for s in signed], "fingerprint long"))
    assert links.count() < 20 * len(prints)
    found = {r["node"]: r["component"] for r in components(links).collect()}
    component = [found.get(s, s) for s in signed]
    group = grouped(prints, 3)
    assert len(set(zip(component, group))) == len(set(component)) == len(set(group))


def test_keys_leave_no_pair_apart(spark):
    """Two fingerprints three bits apart share a key, however long the keys are."""
    rng = random.Random(3)
    pairs = []
    for _ in range(200):
        a = rng.getrandbits(64)
        b = a ^ sum(1 << k for k in rng.sample(range(64), 3))
        pairs.append(tuple(int(np.uint64(x).astype(np.int64)) for x in (a, b)))
    for rows in (1, 10**6, 10**9, 10**12):
        keys = F.array(*simhash._keys(rows, 3))
        side = lambda name: spark.createDataFrame(pairs, "a long, b long").select(
            "a", "b", F.col(name).alias("fingerprint")
        ).select("a", "b", keys.alias(f"keys_{name}"))
        shared = side("a").join(side("b"), ["a", "b"]).where(F.size(F.array_intersect("keys_a", "keys_b")) > 0)
        assert shared.count() == len(pairs)


def test_components_of_a_long_path(spark):
    order = list(range(300))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (500, 501), (7, 7), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {**{i: 0 for i in order}, 500: 500, 501: 500}
    assert components(links.limit(0)).count() == 0
