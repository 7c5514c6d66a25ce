"""Near-duplicate documents by SimHash fingerprints, compared as bit planes.

A document's 64-bit fingerprint has a bit set where more than half of its
shingle hashes have it, so similar texts differ in few bits. Fingerprints at
most ``radius`` bits apart are linked.

Candidates: the 64 bits are cut into parts; two fingerprints that differ in at
most ``radius`` bits agree on all but ``radius`` of the parts, so they share a
key made of the remaining ones. Every such key is a bucket. Inside a bucket the
fingerprints are stored vertically, one plane for each bit position, and one
machine word compares 64 of them with another at a time: differing bits are
added up in bitwise counters, and a block whose distances have all passed the
radius is left before its remaining planes are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismark.operators.components import components
from seismark.plans.workspace import settle

BITS = 64
#: Fingerprints that a bucket holds on average, and at most before it is split.
BUCKET_ROWS = 256
SPLIT_ROWS = 2048
ALL_ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: str | None, shingle: int) -> int:
    """Fingerprint of a text as an unsigned 64-bit number; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), 42) for s in shingles], dtype="<u8")
    total = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), 65536):
        block = hashes[i : i + 65536].view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``(key, fingerprint)`` of every document, the fingerprint as a signed long."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=[key, "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(of_batches, f"`{key}` {kind}, fingerprint long")


def near_links(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``radius`` bits.

    Within a bucket the links form stars instead of all pairs: what is linked
    stays connected, and the number of links stays below the number of rows.
    """
    rows = fingerprints.select("fingerprint").dropna().distinct()
    keyed = rows.select("fingerprint", F.explode(F.array(*_keys(rows.count(), radius))).alias("bucket"))
    sizes = keyed.groupBy("bucket").count().where("count > 1")
    # A bucket of k blocks becomes k * (k + 1) / 2 cells, each holding two blocks.
    blocks = F.ceil(F.col("count") / SPLIT_ROWS).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    cells = (
        keyed.join(sizes.select("bucket", blocks.alias("blocks")), "bucket")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("bucket", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "own", "fingerprint")
    )

    def of_cell(cell: pa.Table) -> pa.Table:
        values = cell["fingerprint"].to_numpy().view(np.uint64)
        own, x, y = (cell[c].to_numpy() for c in ("own", "x", "y"))
        a, b = linked(values[own == x], values[own == y], radius)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return cells.groupBy("bucket", "x", "y").applyInArrow(of_cell, "a long, b long").distinct()


def _keys(rows: int, radius: int) -> list[Column]:
    """Bucket keys of a fingerprint: one for each choice of parts that may agree.

    Cuts the bits into as few parts as give keys long enough for ``rows``
    fingerprints; every cut finds the same pairs.
    """
    wanted = max(1, (max(rows, 1) // BUCKET_ROWS).bit_length())
    parts = radius + 1
    while (BITS // parts) * (parts - radius) < wanted and parts < 2 * radius + 2:
        parts += 1
    width = BITS // parts
    keys = []
    for number, chosen in enumerate(combinations(range(parts), parts - radius)):
        key, left = F.lit(0).cast("long"), wanted
        for part in chosen:
            take = min(width, left)
            bits = F.shiftrightunsigned("fingerprint", part * width).bitwiseAND(F.lit((1 << take) - 1).cast("long"))
            key, left = F.shiftleft(key, take).bitwiseOR(bits), left - take
        keys.append(F.struct(F.lit(number).alias("choice"), key.alias("key")))
    return keys


def linked(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Stars that connect every value of ``left`` with those of ``right`` within ``radius`` bits."""
    lanes = np.zeros(-(-len(right) // 64) * 64, dtype=np.uint64)
    lanes[: len(right)] = right
    shifts = np.arange(BITS, dtype=np.uint64)
    bits = ((lanes[None, :] >> shifts[:, None]) & np.uint64(1)).astype(np.uint8)
    planes = np.packbits(bits, axis=1, bitorder="little").view("<u8")
    values = np.unique(np.concatenate([left, right]))
    label = np.arange(len(values))
    for start in range(0, len(left), 512):
        queries = left[start : start + 512]
        q, r = _within(queries, planes, radius)
        real = r < len(right)
        a = np.searchsorted(values, queries[q[real]])
        b = np.searchsorted(values, right[r[real]])
        label = _smallest(label, a, b)
    away = label != np.arange(len(values))
    return values[away], values[label[away]]


def _within(queries: np.ndarray, planes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, lane) at most ``radius`` bits apart."""
    words = np.arange(planes.shape[1])
    counter = [np.zeros((len(queries), len(words)), dtype=np.uint64) for _ in range(max(1, radius.bit_length()))]
    over = np.zeros_like(counter[0])
    for bit in range(BITS):
        asked = np.where((queries >> np.uint64(bit)) & np.uint64(1), ALL_ONES, np.uint64(0))
        carry = planes[bit, words][None, :] ^ asked[:, None]
        for i, digit in enumerate(counter):
            counter[i], carry = digit ^ carry, digit & carry
        over |= carry
        if bit % 8 == 7:
            open_ = (over != ALL_ONES).any(axis=0)
            if not open_.all():
                words, over = words[open_], over[:, open_]
                counter = [digit[:, open_] for digit in counter]
                if not len(words):
                    break
    q, w = np.nonzero(over != ALL_ONES)
    lane_bits = lambda x: np.unpackbits(np.ascontiguousarray(x[q, w]).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    distance = sum(lane_bits(digit).astype(np.int16) << i for i, digit in enumerate(counter))
    pair, lane = np.nonzero((lane_bits(over) == 0) & (distance <= radius))
    return q[pair], words[w[pair]] * 64 + lane


def _smallest(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after each linked pair, and all that shared their labels, took the smallest one."""
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (label[a], label[b], a, b):
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 3
) -> DataFrame:
    """``(key, fingerprint, component)``: documents whose fingerprints are linked share a component.

    ``component`` is the smallest key that can be reached over links, the
    document's own included. One row for each row of ``docs``; rows that repeat
    a key are treated alike. Null, empty and blank texts have the fingerprint
    zero and link like any other; a null key belongs to its group but names
    none. An empty table gives an empty result.
    """
    prints = settle(fingerprints(docs, key, text, shingle))
    first = settle(prints.groupBy("fingerprint").agg(F.min(key).alias("first")))
    near = components(near_links(first, radius)).withColumnRenamed("node", "fingerprint")
    placed = first.join(near, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = placed.groupBy("component").agg(F.min("first").alias("smallest"))
    named = placed.join(smallest, "component").select("fingerprint", F.col("smallest").alias("component"))
    return prints.join(named, "fingerprint").select(key, "fingerprint", "component")


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest key.

    A null key comes after all others, and of rows with the same key one stays.
    """
    rows = settle(docs.withColumn("__row", F.monotonically_increasing_id()))
    place = F.struct(F.isnull(key).alias("unnamed"), F.col(key).alias("key"), F.col("__row").alias("row"))
    found = near_duplicates(rows.select(place.alias("place"), F.col(text).alias("text")), "place", "text", shingle, radius)
    first = found.where(F.col("component.row") == F.col("place.row")).select(F.col("place.row").alias("__row"))
    return rows.join(first, "__row", "left_semi").select(*(F.col(f"`{c}`") for c in docs.columns))
