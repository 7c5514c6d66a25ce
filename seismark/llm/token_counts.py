"""Token counts of texts under a sentencepiece byte-pair vocabulary.

Only the number of tokens is worked out, not the tokens: a text starts as one
symbol for each character and every merge takes one away. The merges are found
with a heap of adjacent pairs and a linked list of symbols. No piece of such a
vocabulary reaches over the start of a word, so a text's count is the sum over
its words, and the counts of words seen of late are remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismark.llm.memo import Memo

SPACE = "\u2581"


class TokenCounter:
    """Counts tokens by the pieces of a model, read from the model's serialized bytes.

    The model must be one that pairs bytes, falls back to bytes for unknown
    characters, changes nothing but spaces, and puts one before each text.
    """

    def __init__(self, model: bytes):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [
            i
            for i in range(pieces.get_piece_size())
            if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i))
        ]
        self.rank = {pieces.id_to_piece(i): -pieces.get_score(i) for i in plain}
        if any(SPACE in p.lstrip(SPACE) for p in self.rank):
            raise ValueError("a piece of this model reaches into the next word")
        # A line feed that no piece holds also ends what can be merged.
        ends = SPACE if any("\n" in p for p in self.rank) else SPACE + "\n"
        self.parts = re.compile(f"{SPACE}*[^{ends}]+|{SPACE}+|\n")
        self.memo = Memo(self.of_part)

    def count(self, text: str | None) -> int:
        """Tokens of the whole text; none for a null or empty one."""
        if not text:
            return 0
        return sum(map(self.memo.__getitem__, self.parts.findall(SPACE + text.replace(" ", SPACE))))

    def of_part(self, part: str) -> int:
        """Initial symbols minus merges; a character without a piece counts its bytes."""
        rank, symbols = self.rank, list(part)
        after, before = list(range(1, len(part) + 1)), list(range(-1, len(part) - 1))
        tokens = sum(1 if s in rank else len(s.encode()) for s in symbols)
        pairs = [(rank[p], i, p) for i, p in enumerate(map("".join, zip(symbols, symbols[1:]))) if p in rank]
        heapify(pairs)
        while pairs:
            _, left, merged = heappop(pairs)
            right = after[left]
            if symbols[left] is None or right == len(part) or symbols[left] + symbols[right] != merged:
                continue  # one of the two has been merged since
            for s in (symbols[left], symbols[right]):
                tokens -= 1 if s in rank else len(s.encode())
            tokens += 1
            symbols[left], symbols[right] = merged, None
            after[left] = after[right]
            if after[left] < len(part):
                before[after[left]] = left
                self._offer(pairs, merged + symbols[after[left]], left)
            if before[left] >= 0:
                self._offer(pairs, symbols[before[left]] + merged, before[left])
        return tokens

    def _offer(self, pairs: list, pair: str, left: int) -> None:
        if pair in self.rank:
            heappush(pairs, (self.rank[pair], left, pair))


def with_token_counts(docs: DataFrame, model_path: str, text: str = "text", to: str = "n_tokens") -> DataFrame:
    """Adds the long ``to``: the tokens of each whole text, without begin and end tokens."""
    with open(model_path, "rb") as file:
        model = file.read()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(model)
        for batch in batches:
            yield pd.Series([counter.count(t) for t in batch], dtype="int64")

    return docs.withColumn(to, count(F.col(text)))
