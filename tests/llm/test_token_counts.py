"""Token counts against the tokens themselves."""

from __future__ import annotations

import os
import random

import sentencepiece

from seismark.llm import token_counts
from seismark.llm.memo import Memo

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_documents(docs, texts, no_docs):
    pieces = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    counted = token_counts.with_token_counts(docs, MODEL).collect()
    assert len(counted) == len(texts)
    for row in counted:
        assert row["n_tokens"] == len(pieces.encode(row["text"] or "")), row["doc_id"]
    assert token_counts.with_token_counts(no_docs, MODEL).count() == 0


def test_random_strings():
    pieces = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    with open(MODEL, "rb") as file:
        counter = token_counts.TokenCounter(file.read())
    rng, letters = random.Random(4), "ab the▁\n\t\r  é🙂ﬁ１.,'<|>s</s>　\x00​\xad"
    for _ in range(3000):
        text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 30)))
        assert counter.count(text) == len(pieces.encode(text)), repr(text)


def test_memo_forgets_and_remembers():
    made = []
    memo = Memo(lambda key: made.append(key) or key * 2, limit=3)
    assert [memo[k] for k in (1, 2, 3, 4, 1, 5, 6, 2, 1)] == [2, 4, 6, 8, 2, 10, 12, 4, 2]
    assert made == [1, 2, 3, 4, 5, 6, 2]
    assert len(memo) <= 3
