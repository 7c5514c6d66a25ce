"""Packing of documents into training sequences without padding or mixing.

Every document becomes token ids and an end id. Its length is written as a sum
of powers of two, the longest sequence first and as often as it fits, and the
document is cut into pieces of those lengths. Each piece is a sequence of its
own: none crosses documents and none needs padding, and sequences of equal
length are batched together.
"""

from __future__ import annotations

import functools
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from seismark.llm.memo import Memo

END_ID = 1
LONGEST = 2048
#: Characters with the Unicode property White_Space.
WHITE = "\t-\r \x85\xa0  -     　"

LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
#: After a letter or digit each of these starts a token of its own.
MARKS = ".,;:!?#%*$&<>"


class ByteTokenizer:
    """Ids of texts under a byte-level vocabulary that never merges a word with the space after it.

    A text's ids are those of its words one after the other, and the ids of words
    seen of late are remembered. Marks after a word are looked up apart from it,
    which leaves fewer different words. A word of LETTERS alone, with or without a
    space before it, is never split before its bytes are merged, so it goes
    straight to the merges.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.merges = self.tokenizer.model
        self.plain = re.compile(f" ?[{LETTERS}]+")
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.byte_signs = {i: as_bytes(chr(i))[0][0] for i in range(0x250) if self.plain.fullmatch(f"{chr(i)}a")}
        word = f"[^{WHITE}{MARKS}]++(?:(?<=[0-9{LETTERS}])(?=[{MARKS}])|[^{WHITE}]*+)"
        self.parts = re.compile(f"[{WHITE}]*+(?:{word}|[^{WHITE}]++)|[{WHITE}]++")
        self.memo = Memo(self.of_part)

    def of_part(self, part: str) -> bytes:
        if self.plain.fullmatch(part):
            ids = [token.id for token in self.merges.tokenize(part.translate(self.byte_signs))]
        else:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def ids(self, text: str | None) -> bytes:
        """Little-endian unsigned 32-bit ids of the whole text; none for a null or empty one."""
        return b"".join(map(self.memo.__getitem__, self.parts.findall(text or "")))


@functools.lru_cache(maxsize=1)
def shared_tokenizer(vocabulary: str) -> ByteTokenizer:
    """One tokenizer for all tasks that a Python worker runs, which keeps the words it remembers."""
    return ByteTokenizer(vocabulary)


def lengths(total: int, longest: int = LONGEST) -> list[int]:
    """Powers of two up to ``longest`` that add up to ``total``, in falling order."""
    rest = total % longest
    return [longest] * (total // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack(
    docs: DataFrame, vocabulary_path: str, key: str = "doc_id", text: str = "text", longest: int = LONGEST
) -> DataFrame:
    """One row for each sequence, which is one piece of a document.

    Returns ``key``, ``start`` (ids of the document before the piece),
    ``length``, ``ids`` (binary, little-endian unsigned 32-bit), ``doc_tokens``
    (ids of the document, its end id included) and ``sequence_id``. ``longest``
    must be a power of two. A null or empty text is packed as its end id alone;
    rows that repeat a key are packed one by one.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    end = END_ID.to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(vocabulary)
        for batch in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
            rows, starts, sizes, ids, totals = [], [], [], [], []
            for row, value in enumerate(batch.column(1)):
                data, start = tokenizer.ids(value.as_py()) + end, 0
                for length in lengths(len(data) // 4, longest):
                    rows.append(row)
                    starts.append(start)
                    sizes.append(length)
                    ids.append(data[4 * start : 4 * (start + length)])
                    totals.append(len(data) // 4)
                    start += length
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), starts, sizes, pa.array(ids, pa.binary()), totals]
            names = [key, "start", "length", "ids", "doc_tokens"]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns], names)

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, start long, length long, ids binary, doc_tokens long"
    return docs.select(key, text).mapInArrow(pieces, schema).withColumn("sequence_id", F.monotonically_increasing_id())


def write_by_length(sequences: DataFrame, path: str) -> None:
    """Writes the sequences to Parquet with one folder for each length, to be batched from."""
    sequences.write.partitionBy("length").parquet(path)
