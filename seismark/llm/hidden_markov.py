"""A hidden Markov language model of a corpus too large for one machine.

The model's states emit every word of the training texts, and the end of a text.
The most frequent words are symbols, whose probabilities every task holds. There
are too many others for that: their expected counts are added up in buckets of
words, and each block of texts is handed those of its own words. Baum-Welch
training starts on a small sample; then every pass runs over all training texts.
A text is scored by the scaled forward recursion over its whole length, which
gives its exact probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from seismark.llm.text import words
from seismark.plans.workspace import settle

#: Words whose probabilities every task holds; with the two other symbols they fit 16 bits.
SYMBOLS = 65_000
STATES = 8
#: Tokens of texts that training runs through side by side; a longer text runs by itself.
TOGETHER = 500_000
#: Texts of the sample that training starts on, and passes over it and over all texts.
SAMPLE, SAMPLE_PASSES, PASSES = 500, 15, 2
#: Tokens from which on a block of texts is full, and other words that are added up in one place.
BLOCK_TOKENS, BUCKET_WORDS = 4_000_000, 500_000
#: Parts in which the symbols' expected counts are added up.
TABLE_PARTS = 64
#: Other words' expected counts are kept in whole numbers of such parts, far below the one that is added to each.
FINE = 64


@dataclass(frozen=True)
class HiddenMarkov:
    """Probabilities of the first state, of the next one, and of each symbol in a state."""

    first: np.ndarray
    next: np.ndarray
    emit: np.ndarray  # symbol, state

    def log10(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log10 probability of each sequence of symbols, by the forward recursion."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        result = np.zeros(len(texts))
        for part in np.array_split(order, max(1, len(order) // 2048)):
            lengths = np.array([len(texts[i]) for i in part], dtype=np.int64)
            symbols = np.concatenate([texts[i] for i in part]) if len(part) else np.zeros(0, np.uint16)
            begins = np.cumsum(lengths) - lengths
            total, state = np.zeros(len(part)), np.tile(self.first, (len(part), 1))
            going = len(part) - np.searchsorted(lengths[::-1], np.arange(lengths.max(initial=0)), side="right")
            for t, n in enumerate(going):
                state = (state[:n] @ self.next if t else state[:n]) * self.emit[symbols[begins[:n] + t]]
                scale = state.sum(axis=1)
                state /= scale[:, None]
                total[:n] += np.log10(scale)
            result[part] = total
        return result

    def expected(self, texts: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Expected first states, moves and emissions over whole sequences of symbols."""
        states = len(self.first)
        first, moves, emissions = np.zeros(states), np.zeros((states, states)), np.zeros((len(self.emit), states))
        ordered = sorted((t for t in texts if len(t)), key=len, reverse=True)
        ends = np.cumsum([len(t) for t in ordered]) // TOGETHER
        for part in np.split(np.arange(len(ordered)), np.flatnonzero(np.diff(ends)) + 1):
            if len(part):
                for total, found in zip((first, moves, emissions), self._expected([ordered[i] for i in part])):
                    total += found
        return first, moves, emissions

    def _expected(self, texts: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """The same for a few texts, the longest first, which are held place by place."""
        lengths = np.array([len(t) for t in texts])
        going = len(texts) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
        edges = np.concatenate([[0], np.cumsum(going)])
        begins, joined = np.cumsum(lengths) - lengths, np.concatenate(texts)
        symbols = np.concatenate([joined[begins[:n] + t] for t, n in enumerate(going)])
        emitted, step = self.emit.astype(np.float32)[symbols], self.next.astype(np.float32)
        forward, scales = np.empty_like(emitted), np.empty((len(symbols), 1), np.float32)
        state = np.tile(self.first.astype(np.float32), (len(texts), 1))
        for t, n in enumerate(going):
            here = slice(edges[t], edges[t + 1])
            state = (state[:n] @ step if t else state) * emitted[here]
            scales[here] = state.sum(axis=1, keepdims=True)
            state = state / scales[here]
            forward[here] = state
        moves, back = np.zeros_like(self.next), np.ones((0, len(self.first)), np.float32)
        for t in reversed(range(len(going))):
            here, n = slice(edges[t], edges[t + 1]), going[t]
            back = np.concatenate([back, np.ones((n - len(back), back.shape[1]), np.float32)])  # texts that end here
            forward[here] *= back  # now the share of each state
            if t:
                onward = emitted[here] * back / scales[here]
                moves += forward[edges[t - 1] : edges[t - 1] + n].T @ onward
                back = onward @ step.T
        emissions = [np.bincount(symbols, weights=share, minlength=len(self.emit)) for share in forward.T]
        return forward[: going[0]].sum(axis=0), moves * self.next, np.column_stack(emissions)


def _model(first: np.ndarray, moves: np.ndarray, emissions: np.ndarray, added: np.ndarray) -> HiddenMarkov:
    """The model that expected counts give, after ``added`` was put on each symbol's in every state."""
    emit = emissions + added
    return HiddenMarkov(
        (first + 1) / (first + 1).sum(), (moves + 1) / (moves + 1).sum(axis=1, keepdims=True), emit / emit.sum(axis=0)
    )


def lower_words(text: Column) -> Column:
    """Words between ASCII white space with A to Z in lower case."""
    return words(F.translate(text, ascii_uppercase, ascii_lowercase))


def score(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores every text by a model learned from those that are not ``held_out``.

    Returns ``key``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (tokens that training has), ``train_tokens``, ``base_score`` (log10
    probability by word counts alone, with one added to each) and ``score``
    (that by the model). A null text counts as an empty one, which is its end
    alone. Rows that repeat a key are scored one by one.
    """
    rows = docs.select(key, F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = settle(
        rows.where("not held_out").select(F.explode(lower_words(F.col("text"))).alias("word")).groupBy("word").count()
    )
    ends = rows.where("not held_out").count()
    common = _most_frequent(counts)
    total, kinds = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    tokens, kinds = total + ends, kinds + (ends > 0)
    rare_count = total - sum(r["count"] for r in common)
    rare_kinds = kinds - (ends > 0) - len(common)
    encoded = _encode(rows, key, {r["word"].encode(): i for i, r in enumerate(common)})
    encoded = settle(encoded.withColumn("block", F.monotonically_increasing_id()))

    frequency = np.array([r["count"] for r in common] + [rare_count, ends], dtype=float)
    shares = (frequency + 1) / (frequency + 1).sum()
    model, texts = _train(encoded, ends, shares, rare_count, rare_kinds)
    below = float(np.log10(tokens + kinds + 1))
    return _scores(texts, key, model, np.log10(frequency + 1), below, ends > 0).select(
        key, "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def _most_frequent(counts: DataFrame) -> list[Row]:
    """The words above the lowest count that at most ``SYMBOLS`` words reach."""
    levels = counts.groupBy("count").agg(F.count("*").alias("words"))
    reached = levels.withColumn("reached", F.sum("words").over(Window.orderBy(F.desc("count"))))
    lowest = reached.where(F.col("reached") <= SYMBOLS).agg(F.min("count")).first()[0]
    return sorted(counts.where(F.col("count") >= lowest).collect()) if lowest else []


def _encode(rows: DataFrame, key: str, codes: dict[bytes, int]) -> DataFrame:
    """Blocks of texts: 16-bit ``symbols`` one text after the other.

    ``words`` has the 64-bit hashes of the block's words without a symbol, and
    ``places`` which of them stands wherever the texts have the symbol for those.
    """
    other, end = len(codes), len(codes) + 1
    names = ["held_out", "sizes", "symbols", "words", "places"]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, held_out, symbols, rare = [], [], [], []

        def block() -> pa.RecordBatch:
            whole = pa.concat_arrays(keys)
            listed = pa.ListArray.from_arrays(pa.array([0, len(whole)], pa.int32()), whole)
            words, places = np.unique(np.array(rare, "<u8"), return_inverse=True)
            sizes = np.array([len(t) for t in symbols], "<u4")
            made = [np.array(held_out), sizes, np.concatenate(symbols), words, places.astype("<u4")]
            blobs = [pa.array([_packed(m)], pa.binary()) for m in made]
            return pa.RecordBatch.from_arrays([listed, *blobs], names=["keys", *names])

        tokens = 0
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            keys.append(batch.column(key))
            held_out += batch.column("held_out").to_pylist()
            for value in batch.column("text"):
                found = (value.as_py() or "").encode().lower().split()
                coded = np.array([codes.get(w, other) for w in found] + [end], dtype="<u2")
                symbols.append(coded)
                rare += [xxh64_intdigest(found[i]) for i in np.flatnonzero(coded == other)]
                tokens += len(coded)
            if tokens >= BLOCK_TOKENS:
                yield block()
                keys, held_out, symbols, rare, tokens = [], [], [], [], 0
        if keys:
            yield block()

    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(of_batches, f"keys array<{kind}>, " + ", ".join(f"{n} binary" for n in names))


def _packed(values: np.ndarray) -> bytes:
    """The numbers compressed, first bytes first, which leaves runs of zeros."""
    return zstandard.compress(values.reshape(-1, 1).view(np.uint8).T.tobytes(), 1)


def _unpacked(data: bytes, kind: str | type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


@dataclass(frozen=True)
class Block:
    """Texts whose words without a symbol are numbered on from the symbols, in the order of their hashes.

    ``counts`` and ``expected`` are those words' counts in all training texts,
    the latter by state; they are missing before the first pass. ``words`` are
    the hashes, if the rows have them.
    """

    number: int
    keys: pa.Array
    held_out: np.ndarray
    texts: list[np.ndarray]
    words: np.ndarray | None
    counts: np.ndarray | None
    expected: np.ndarray | None

    def model(self, learned: Learned) -> HiddenMarkov:
        """The model with the probabilities of this block's words."""
        count = len(self.words if self.expected is None else self.expected)
        own = learned.one + (np.zeros((count, 1)) if self.expected is None else self.expected)
        model = learned.model
        return HiddenMarkov(model.first, model.next, np.vstack([model.emit, model.emit[-2] * own / learned.others]))


@dataclass(frozen=True)
class Learned:
    """A model of the symbols, and what the words without one need.

    Every word, with a symbol or not, has one count more than expected, and so
    has a word never seen. That ``one`` is spread over the states like all tokens;
    ``others`` are all counts of the words without a symbol, by state.
    """

    model: HiddenMarkov
    one: np.ndarray
    others: np.ndarray


def _blocks(batches: Iterator[pa.RecordBatch], symbols: int, states: int) -> Iterator[Block]:
    for batch in batches:
        for row in range(batch.num_rows):
            blob = lambda name, kind: _unpacked(batch.column(name)[row].as_py(), kind)
            coded = blob("symbols", "<u2").astype(np.int32)
            coded[coded == symbols - 2] = symbols + blob("places", "<u4").astype(np.int32)
            words = blob("words", "<u8") if "words" in batch.schema.names else None
            counts = expected = None
            if "learned" in batch.schema.names:
                learned = sorted(batch.column("learned")[row].as_py() or [], key=lambda part: part["bucket"])
                joined = lambda name: np.concatenate([np.zeros(0, "<u8"), *(_unpacked(part[name], "<u8") for part in learned)])
                counts, expected = joined("counts"), joined("expected").reshape(-1, states) / FINE
            texts = np.split(coded, np.cumsum(blob("sizes", "<u4"), dtype=np.int64)[:-1])
            keys = batch.column("keys")[row].values
            yield Block(batch.column("block")[row].as_py(), keys, blob("held_out", bool), texts, words, counts, expected)


def _sample(encoded: DataFrame, count: int, other: int) -> list[np.ndarray]:
    """About ``SAMPLE`` of the ``count`` training texts."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, other + 2, STATES):
            drawn = np.random.default_rng(block.number).random(len(block.texts)) * count < SAMPLE
            texts = [block.texts[i] for i in np.flatnonzero(drawn & ~block.held_out)]
            found = [np.where(t > other + 1, other, t).astype("<u2").tobytes() for t in texts]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["symbols"])

    return [np.frombuffer(r[0], dtype="<u2") for r in encoded.mapInArrow(of_batches, "symbols binary").collect()]


def _train(
    encoded: DataFrame, count: int, shares: np.ndarray, rare_count: int, rare_kinds: int
) -> tuple[Learned, DataFrame]:
    """Baum-Welch from a random start: on about ``SAMPLE`` texts first, then over all.

    Returns the model, and the blocks with what was learned of their words.
    """
    random = np.random.default_rng(0)
    sample = _sample(encoded, count, len(shares) - 2)
    # The start takes its few counts together with the shares of all texts.
    start, sticky = 50 * shares[:, None], np.eye(STATES) * 50 + 1
    model = _model(np.ones(STATES), sticky, shares[:, None] * random.uniform(0.2, 1.8, (len(shares), STATES)) * 1e4, start)
    for _ in range(SAMPLE_PASSES if sample else 0):
        model = _model(*model.expected(sample), start)
    words = np.ones((len(shares), 1))  # that a symbol stands for
    words[-2] = rare_kinds + 1
    texts, learned = encoded, Learned(model, np.full(STATES, 1 / STATES), words[-2] / STATES)
    for _ in range(PASSES):
        (first, moves, emissions), found = _expected_over(texts, learned, 1 + rare_count // BUCKET_WORDS)
        one = (emissions.sum(axis=0) + 1) / (emissions.sum() + STATES)
        learned = Learned(_model(first, moves, emissions, words * one), one, emissions[-2] + words[-2] * one)
        texts = encoded.join(found, "block", "left")
    return learned, texts


def _expected_over(
    texts: DataFrame, learned: Learned, buckets: int
) -> tuple[tuple[np.ndarray, ...], DataFrame]:
    """Expected counts of all training texts.

    Those of symbols and states come as arrays, those of other words as a table
    that has for each block what holds for its words.
    """
    symbols, states = learned.model.emit.shape
    names = ["bucket", "block", "words", "counts", "expected"]
    schema = "bucket long, block long, words binary, counts binary, expected binary"

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # After the symbols' rows come those of the states: moves from each, then first states.
        table = np.zeros((symbols + states + 1, states))
        for block in _blocks(batches, symbols, states):
            model = block.model(learned)
            training = [t for t, out in zip(block.texts, block.held_out) if not out]
            first, moves, expected = model.expected(training)
            table[symbols:] += np.vstack([moves, first])
            own = expected[symbols:]
            table[:symbols] += expected[:symbols]
            table[symbols - 2] += own.sum(axis=0)
            seen = np.concatenate([np.zeros(0, np.int32), *training])
            counts = np.bincount(seen[seen >= symbols] - symbols, minlength=len(own)).astype("<u8")
            part = np.minimum(block.words / 2.0**64 * buckets, buckets - 1).astype(np.int64)
            edges = np.searchsorted(part, np.arange(buckets + 1))
            filled = [(k, slice(a, b)) for k, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
            found = block.words, counts, np.rint(own * FINE).astype("<u8")
            yield batch([(k, block.number, *(_packed(x[s]) for x in found)) for k, s in filled])
        parts = np.array_split(table.astype("<f4"), TABLE_PARTS)
        yield batch([(-1 - k, None, b"", b"", _packed(x)) for k, x in enumerate(parts)])

    def of_bucket(rows: pa.Table) -> pa.Table:
        blobs = lambda name, kind: [_unpacked(x.as_py(), kind) for x in rows[name]]
        bucket = rows["bucket"][0].as_py()
        if bucket < 0:
            total = sum(x.astype(float) for x in blobs("expected", "<f4"))
            return pa.Table.from_batches([batch([(bucket, None, b"", b"", total.tobytes())])])
        words, counts = blobs("words", "<u8"), np.concatenate(blobs("counts", "<u8"))
        distinct, place = np.unique(np.concatenate(words), return_inverse=True)
        add = lambda values: np.bincount(place, weights=values, minlength=len(distinct)).astype("<u8")[place]
        expected = np.concatenate(blobs("expected", "<u8")).reshape(-1, states)
        ends = np.cumsum([len(w) for w in words])[:-1]
        found = zip(*(np.split(x, ends) for x in (add(counts), np.column_stack([add(e) for e in expected.T]))))
        return pa.Table.from_batches(
            [batch([(bucket, b, b"", _packed(c), _packed(e)) for b, (c, e) in zip(rows["block"].to_pylist(), found)])]
        )

    added = settle(texts.mapInArrow(of_partition, schema).groupBy("bucket").applyInArrow(of_bucket, schema))
    parts = sorted(added.where("bucket < 0").select("bucket", "expected").collect(), reverse=True)
    table = np.frombuffer(b"".join(p["expected"] for p in parts), "<f8").reshape(-1, states)
    if not parts:
        table = np.zeros((symbols + states + 1, states))
    of_blocks = added.where("bucket >= 0").groupBy("block")
    found = of_blocks.agg(F.collect_list(F.struct("bucket", "counts", "expected")).alias("learned"))
    return (table[-1], table[symbols:-1], table[:symbols]), found


def _scores(
    texts: DataFrame, key: str, learned: Learned, logs: np.ndarray, below: float, end_known: bool
) -> DataFrame:
    """Scores of each text; ``logs`` are those of the symbols' counts and ``below`` that of all tokens."""
    symbols, states = learned.model.emit.shape

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, symbols, states):
            all_logs = np.concatenate([logs, np.log10(block.counts + 1.0)])
            known = np.concatenate([np.ones(symbols - 1, bool), [end_known], block.counts > 0])
            size = np.array([len(t) for t in block.texts], dtype=np.int64)
            n_known = np.array([np.count_nonzero(known[t]) for t in block.texts], dtype=np.int64)
            base = np.array([all_logs[t].sum() for t in block.texts]) - size * below
            made = [block.held_out, size, n_known, base, block.model(learned).log10(block.texts)]
            names = [key, "held_out", "n_tokens", "n_known", "base_score", "score"]
            yield pa.RecordBatch.from_arrays([block.keys, *map(pa.array, made)], names=names)

    kind = texts.schema["keys"].dataType.elementType.simpleString()
    schema = f"`{key}` {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    return texts.drop("words").mapInArrow(of_batches, schema)
