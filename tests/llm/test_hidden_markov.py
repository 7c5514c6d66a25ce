"""The hidden Markov model against sums over all paths, and its use on texts with two kinds of words."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from seismark.llm import hidden_markov as hm
from seismark.llm.text import fold


def small_model():
    rng = np.random.default_rng(1)
    share = lambda *shape: (lambda x: x / x.sum(axis=-1, keepdims=True))(rng.uniform(0.1, 1, shape))
    return hm.HiddenMarkov(share(2), share(2, 2), share(2, 4).T)


def paths(model, text):
    for states in product(range(2), repeat=len(text)):
        p = model.first[states[0]] * model.emit[text[0], states[0]]
        for (a, b), symbol in zip(zip(states, states[1:]), text[1:]):
            p *= model.next[a, b] * model.emit[symbol, b]
        yield states, p


@pytest.mark.parametrize("together", [2, 100])
def test_forward_and_expected_counts(monkeypatch, together):
    monkeypatch.setattr(hm, "TOGETHER", together)
    model, texts = small_model(), [np.array(t, np.uint16) for t in ([0, 3, 1, 2, 2], [1], [2, 0, 0])]
    total = [sum(p for _, p in paths(model, t)) for t in texts]
    assert model.log10(texts) == pytest.approx(np.log10(total))
    first, moves, emissions = np.zeros(2), np.zeros((2, 2)), np.zeros((4, 2))
    for text, whole in zip(texts, total):
        for states, p in paths(model, text):
            first[states[0]] += p / whole
            for a, b in zip(states, states[1:]):
                moves[a, b] += p / whole
            for symbol, state in zip(text, states):
                emissions[symbol, state] += p / whole
    for found, wanted in zip(model.expected(texts), (first, moves, emissions)):
        assert found == pytest.approx(wanted, abs=1e-4)


def test_long_text_is_not_cut():
    """Expected counts of 1,000 symbols against the forward and backward sums, place by place."""
    model, text = small_model(), np.random.default_rng(2).integers(0, 4, 1000).astype(np.uint16)
    forward, back = [model.first * model.emit[text[0]]], [np.ones(2)]
    for symbol in text[1:]:
        forward.append(forward[-1] @ model.next * model.emit[symbol])
        forward[-1] /= forward[-1].sum()
    for symbol in text[:0:-1]:
        back.append(model.next @ (model.emit[symbol] * back[-1]))
        back[-1] /= back[-1].sum()
    shares = np.array(forward) * np.array(back[::-1])
    shares /= shares.sum(axis=1, keepdims=True)
    first, moves, emissions = model.expected([text])
    assert first == pytest.approx(shares[0], abs=1e-4) and moves.sum() == pytest.approx(999, rel=1e-4)
    assert moves.sum(axis=0) == pytest.approx(shares[1:].sum(axis=0), rel=1e-3)
    assert emissions == pytest.approx(np.array([shares[text == s].sum(axis=0) for s in range(4)]), rel=1e-3)


def test_scores(spark, monkeypatch):
    """Texts of either of two languages: the model tells them apart, word counts don't."""
    monkeypatch.setattr(hm, "SYMBOLS", 150)
    rng = random.Random(3)
    text = lambda i: " ".join(f"{'Ab'[i % 2]}{int(rng.expovariate(0.02))}" for _ in range(rng.randint(5, 80)))
    rows = [(i, text(i)) for i in range(400)] + [(400, None), (401, ""), (402, "never-seen words"), (402, "never-seen words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scored = hm.score(docs, fold(F.col("doc_id"), 7) == 2).join(docs.distinct(), "doc_id").collect()
    assert len(scored) == len(rows)
    words = lambda t: (t or "").lower().split() + ["\n"]
    held = {r["doc_id"] for r in scored if r["held_out"]}
    counts = Counter(w for i, t in rows if i not in held for w in words(t))
    total = sum(counts.values())
    for row in scored:
        tokens = words(row["text"])
        assert (row["n_tokens"], row["n_known"]) == (len(tokens), sum(w in counts for w in tokens))
        assert row["train_tokens"] == total
        assert row["base_score"] == pytest.approx(sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens))
    gain = [r["score"] - r["base_score"] for r in scored if r["held_out"]]
    assert np.mean(gain) > 2


def test_states_learn_rare_words(spark, monkeypatch):
    """Made-up texts of two languages, mostly of words that have no symbol: each state learns its own."""
    monkeypatch.setattr(hm, "SYMBOLS", 4)
    monkeypatch.setattr(hm, "BLOCK_TOKENS", 3000)
    monkeypatch.setattr(hm, "BUCKET_WORDS", 5000)
    rng = random.Random(4)
    word = lambda i: f"{'ab'[i % 2]}{rng.choice(['', rng.randint(1, 60), rng.randint(1, 60)])}"
    rows = [(i, " ".join(word(i) for _ in range(60))) for i in range(600)]
    scored = hm.score(spark.createDataFrame(rows, "doc_id long, text string"), fold(F.col("doc_id"), 7) == 2)
    mixed = [(i, " ".join(word(rng.randint(0, 1)) for _ in range(60))) for i in range(600, 700)]
    both = hm.score(spark.createDataFrame(rows + mixed, "doc_id long, text string"), F.col("doc_id") >= 600)
    gain = lambda found: np.mean([r["score"] - r["base_score"] for r in found.where("held_out").collect()])
    # Knowing the language of a word makes each one nearly twice as likely.
    assert gain(scored) > 0.8 * 60 * np.log10(2)
    assert gain(both) < 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    rows = hm.score(docs, F.lit(True)).collect()
    assert [(r["n_known"], r["train_tokens"], r["base_score"]) for r in rows] == [(0, 0, 0.0)] * 2
    assert hm.score(docs.limit(0), F.lit(False)).count() == 0
