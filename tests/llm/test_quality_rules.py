"""Quality rules against measures taken in plain Python."""

from __future__ import annotations

import re
from collections import Counter

from seismark.llm import quality_rules as rules

NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    twice = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in twice for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        text.count("\n") + 1,
        len(re.findall("[A-Z]", text)),
    )


def test_measures(docs):
    rows = rules.with_measures(docs, NAMES).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert tuple(row["measures"]) == measured(row["text"]), row["doc_id"]


def test_order_changes_no_verdict(docs):
    kept = {row["doc_id"] for row in rules.passing(docs).collect()}
    for order in (rules.RULES, rules.RULES[::-1]):
        judged = rules.rejecting_rule(docs, order).collect()
        assert {row["doc_id"] for row in judged if row["rejected_by"] is None} == kept
    assert 0 < len(kept) < docs.count()


def test_rules_reject_what_they_name(spark):
    clean = " ".join(f"word{i}" for i in range(40))
    texts = {
        "too_short": "just a few words",
        "repetitive": "the same eight words again and again now " * 20,
        "symbols": clean.replace(" ", " | "),
        "repeated_lines": clean + "\nyes" * 9,
        "capitals": clean.upper(),
        "word_length": " ".join("x" * 20 + str(i) for i in range(40)),
        None: clean,
    }
    found = rules.rejecting_rule(spark.createDataFrame([(t,) for t in texts.values()], "text string"), rules.RULES)
    assert {row["text"]: row["rejected_by"] for row in found.collect()} == {t: name for name, t in texts.items()}


def test_order_and_columns(docs, no_docs):
    assert set(rules.by_rejections_per_cost(docs)) == set(rules.RULES)
    assert rules.passing(docs).columns == docs.columns
    assert rules.passing(no_docs).count() == 0
