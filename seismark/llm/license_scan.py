"""Search of whole texts for passages that hold the words of a licence notice.

Each notice is a set of words, and a block is as many consecutive words of a
text as the notice has. A block is reported if it contains the notice's words up
to a threshold. This is a set-similarity join made exact and cheap by the order
of word frequencies in the whole corpus: with its words sorted from rare to
frequent, a notice that may lack ``m`` of its ``n`` words must show one of its
``m + 1`` rarest, so only blocks around those are looked at; and the words that
follow a rare one in that order must suffice for the rest.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismark.llm.text import whole

#: ASCII letters in lower case; every ASCII character but letters and digits parts words.
_TABLE = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(256)).lower())


def split_words(text: str | None) -> list[bytes]:
    """Words of letters, digits and characters beyond ASCII, A to Z in lower case, as UTF-8."""
    return (text or "").encode().translate(_TABLE).split()


@dataclass(frozen=True)
class Notice:
    """A licence's ``label`` and the words that tell it; an exact notice must stand word for word."""

    label: str
    text: str
    exact: bool = False
    words: tuple[bytes, ...] = field(init=False)

    def __post_init__(self):
        object.__setattr__(self, "words", tuple(split_words(self.text)))


#: Names of licences, searched for word for word.
PHRASES = (
    Notice("gpl", "GNU General Public License", exact=True),
    Notice("apache", "Apache License", exact=True),
    Notice("cc-by", "CC BY", exact=True),
    Notice("mit", "MIT License", exact=True),
)
#: Notices as the licences' publishers recommend them, and their common short forms.
NOTICES = PHRASES + (
    Notice("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    Notice("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    Notice("apache-2.0", "licensed under the Apache License, Version 2.0"),
    Notice("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    Notice("cc-by-nc-4.0", "licensed under CC BY-NC 4.0"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
)

BLOCKS = "array<struct<notice:int,start:bigint,containment:double>>"


class Scanner:
    """Finds the blocks of a text that contain a notice's words to at least ``threshold``."""

    def __init__(self, notices: Sequence[Notice], frequency: dict[bytes, int], threshold: float):
        self.notices, self.plans, rare = notices, [], set()
        for notice in notices:
            order = sorted(set(notice.words), key=lambda w: (frequency.get(w, 0), w))
            needed = len(order) if notice.exact else max(1, ceil(threshold * len(order) - 1e-9))
            self.plans.append((order, order[: len(order) - needed + 1], needed))
            rare.update(self.plans[-1][1])
        self.rare = frozenset(rare)

    def blocks(self, words: list[bytes]) -> Iterator[dict]:
        """``notice`` (its number), ``start`` in words and ``containment`` of every such block."""
        present = self.rare.intersection(words)
        if not present:
            return
        known = set(words)
        for number, (notice, (order, prefix, needed)) in enumerate(zip(self.notices, self.plans)):
            # Length: the text has enough of the notice's words at all. Position: so do those from a rare one on.
            held = [w in known for w in order]
            seeds = {w for i, w in enumerate(prefix) if held[i] and sum(held[i:]) >= needed}
            if seeds:
                yield from self._around(number, notice, frozenset(order), needed, seeds, words)

    def _around(self, number, notice, wanted, needed, seeds, words) -> Iterator[dict]:
        size = min(len(notice.words), len(words))  # a shorter text is one block
        last = len(words) - size
        inside, start = Counter(), None  # of the next block to look at
        for at in (i for i, w in enumerate(words) if w in seeds):
            first = max(0, at - size + 1)
            if start is None or first > start:  # a new stretch: fill its first block
                start, inside = first, Counter(w for w in words[first : first + size] if w in wanted)
            elif start > at:
                continue
            while start <= min(at, last):
                if len(inside) >= needed and (not notice.exact or tuple(words[start : start + size]) == notice.words):
                    yield {"notice": number, "start": start, "containment": len(inside) / len(wanted)}
                if words[start] in wanted:
                    inside[words[start]] -= 1
                    if not inside[words[start]]:
                        del inside[words[start]]
                start += 1
                if start <= last and words[start + size - 1] in wanted:
                    inside[words[start + size - 1]] += 1


def scan(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, threshold: float = 0.9, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``n_words`` and ``blocks`` of every document.

    ``blocks`` lists every block that meets the threshold by the notice's place
    in ``notices``, its first word (from 0) and the share of the notice's words
    that it contains. Overlapping blocks are all listed. A null text counts as
    an empty one, which has no blocks.
    """
    vocabulary = sorted({w.decode() for n in notices for w in n.words})
    split = F.split(F.lower(whole(F.col(text))), "[\\x00-/:-`{-\\x7f]+")
    found = docs.select(F.explode(F.array_intersect(split, F.array(*map(F.lit, vocabulary)))).alias("word"))
    # One row for each word of the notices.
    frequency = {row["word"].encode(): row["count"] for row in found.groupBy("word").count().collect()}

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(notices, frequency, threshold)
        kind = pa.list_(pa.struct([("notice", pa.int32()), ("start", pa.int64()), ("containment", pa.float64())]))
        for batch in batches:
            sizes, blocks = [], []
            for value in batch.column(1):
                words = split_words(value.as_py())
                sizes.append(len(words))
                blocks.append(list(scanner.blocks(words)))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(blocks, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=[key, "n_words", "blocks"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(of_batches, f"`{key}` {kind}, n_words long, blocks {BLOCKS}")
