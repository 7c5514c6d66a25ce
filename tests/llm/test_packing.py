"""Packed sequences put together again."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from seismark.llm import packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_round_trip(docs, texts, no_docs):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    found: dict[int, list] = {}
    rows = packing.pack(docs, VOCABULARY).collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    for row in sorted(rows, key=lambda r: r["start"]):
        ids = found.setdefault(row["doc_id"], [])
        assert row["start"] == len(ids) and row["length"] in {1 << b for b in range(12)}
        ids.extend(np.frombuffer(row["ids"], dtype="<u4"))
        assert len(row["ids"]) == 4 * row["length"]
    for i, text in enumerate(texts):
        assert found[i] == tokenizer.encode(text or "", add_special_tokens=False).ids + [1], i
    assert {r["doc_id"]: r["doc_tokens"] for r in rows} == {i: len(ids) for i, ids in found.items()}
    assert packing.pack(no_docs, VOCABULARY).count() == 0


def test_special_strings_and_spaces():
    with open(VOCABULARY, encoding="utf-8") as file:
        vocabulary = file.read()
    tokenizer, own = Tokenizer.from_str(vocabulary), packing.ByteTokenizer(vocabulary)
    for text in ("a <|endoftext|>  b<|endoftext|>\n c", " \n  x\xa0 　y \x1c z  ", "it's  'll\r\n\r\n"):
        assert list(np.frombuffer(own.ids(text), "<u4")) == tokenizer.encode(text, add_special_tokens=False).ids


def test_words_with_marks():
    """Invented runs of letters, marks and spaces, looked up in parts, have the ids of the whole text."""
    with open(VOCABULARY, encoding="utf-8") as file:
        vocabulary = file.read()
    tokenizer, own = Tokenizer.from_str(vocabulary), packing.ByteTokenizer(vocabulary)
    pieces = ["a", "né", "7", "²", "e\u0301", "'s", "'", ".", ",!", "?", "#%", "*$&", "<", ">", "|", ")", "中", " ", "\n", "<|endoftext|>"]
    draw = random.Random(5)
    for _ in range(3000):
        text = "".join(draw.choices(pieces, k=12))
        assert list(np.frombuffer(own.ids(text), "<u4")) == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_plain_words_go_straight_to_the_merges():
    """Invented words that hold every such letter have their usual ids without a pass through the whole tokenizer."""
    with open(VOCABULARY, encoding="utf-8") as file:
        vocabulary = file.read()
    tokenizer, own = Tokenizer.from_str(vocabulary), packing.ByteTokenizer(vocabulary)
    own.tokenizer = None
    letters = [chr(i) for i in range(0x250) if chr(i).isalpha() and chr(i) not in "ªµº"]
    draw = random.Random(7)
    words = letters + ["".join(draw.choices(letters[: 52 + 60 * (i % 2)], k=1 + i % 15)) for i in range(3000)]
    for text in (" ".join(words), " " + " ".join(reversed(words))):
        assert list(np.frombuffer(own.ids(text), "<u4")) == tokenizer.encode(text, add_special_tokens=False).ids


def test_words_are_remembered_between_tasks():
    with open(VOCABULARY, encoding="utf-8") as file:
        vocabulary = file.read()
    packing.shared_tokenizer(vocabulary).ids("remembered")
    assert "remembered" in packing.shared_tokenizer(vocabulary[:-1] + vocabulary[-1]).memo


def test_lengths():
    for total in range(1, 300):
        assert sum(packing.lengths(total, 64)) == total
        assert packing.lengths(total, 64) == sorted(packing.lengths(total, 64), reverse=True)
    assert packing.lengths(2048 * 2 + 5) == [2048, 2048, 4, 1]


def test_longest_must_be_a_power_of_two(docs):
    with pytest.raises(ValueError):
        packing.pack(docs, VOCABULARY, longest=1000)


def test_written_by_length(spark, docs, scratch_dir):
    sequences = packing.pack(docs, VOCABULARY)
    packing.write_by_length(sequences, f"{scratch_dir}/packed")
    back = spark.read.parquet(f"{scratch_dir}/packed").where("length = 64")
    assert back.count() == sequences.where("length = 64").count() > 0
