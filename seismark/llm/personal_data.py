"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find what is well formed. A neural network, trained on those finds, adds
what looks like them but breaks a rule, such as a card number with a wrong check
digit. It reads characters in both directions (a bidirectional LSTM), and a
conditional random field picks the likeliest sequence of tags. Long texts are
read in overlapping windows; what was found in all of them is put together for
the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seismark.llm.text import first_rows
from seismark.plans.workspace import settle

KINDS = ("email", "ip", "card", "phone")
#: Characters in a window, and in what two neighbouring windows share.
WINDOW, SHARED = 96, 40
#: Texts with well-formed spans that training reads at most, as many with other digits, and its steps.
TEXTS, STEPS = 1000, 300
HIDDEN = 16
#: ASCII characters by their code, all others alike, and what fills a window up.
OTHER, FILL = 128, 129

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def patterns(text: str) -> tuple[list[Span], list[Span]]:
    """Well-formed spans of a text, and those of the right shape that break a rule, each in order."""
    good = [(start, 0, end) for start, end in _emails(text)]
    broken = []
    for kind, pattern in NUMBERS.items():
        for match in pattern.finditer(text):
            found = (match.start(), KINDS.index(kind), match.end())
            (good if _valid(kind, match.group()) else broken).append(found)
    return sorted(good), broken


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Looks at each at sign once, so that a long run of letters without one costs nothing."""
    free = 0
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield start, domain.end()
        free = domain.end() if start < at and domain else at + 1
        at = text.find("@", free)


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))
    digits = [int(c) for c in found if c.isdecimal()]
    if kind == "phone":
        return 10 <= len(digits) <= 15
    doubled = sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled) % 10 == 0


def as_symbols(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), OTHER).astype(np.int16)


def windows(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows that may hold a span, and their symbols.

    Every kind has digits or an at sign, so windows without either are left out.
    """
    step = WINDOW - SHARED
    starts = np.arange(0, max(len(symbols) - SHARED, 1), step)
    filled = np.full(starts[-1] + WINDOW, FILL, dtype=np.int16)
    filled[: len(symbols)] = symbols
    telling = np.concatenate([[0], np.cumsum(((filled >= 48) & (filled < 58)) | (filled == 64))])
    starts = starts[telling[starts + WINDOW] > telling[starts]]
    return starts, filled[starts[:, None] + np.arange(WINDOW)]


@dataclass
class Tagger:
    """Weights of the network; tags are 0 for none, and one for the first and one for later characters of each kind."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, random: np.random.Generator) -> Tagger:
        tags = 1 + 2 * len(KINDS)
        shapes = {"read": (2, FILL + 1, 4 * HIDDEN), "keep": (2, HIDDEN, 4 * HIDDEN), "tag": (2 * HIDDEN, tags), "move": (tags, tags)}
        weights = {name: random.normal(0, 0.2, shape).astype(np.float32) for name, shape in shapes.items()}
        weights["read"][:, :, HIDDEN : 2 * HIDDEN] += 1  # remember at first
        return cls({**weights, "bias": np.zeros(tags, np.float32)})

    def states(self, rows: np.ndarray, way: int) -> list[tuple[np.ndarray, ...]]:
        """Gates, cell and output after each character, in the order of reading."""
        read, keep = self.weights["read"][way], self.weights["keep"][way]
        cell = output = np.zeros((len(rows), HIDDEN), np.float32)
        steps = []
        for symbols in rows.T[:: 1 - 2 * way]:
            gates = read[symbols] + output @ keep
            gates[:, : 3 * HIDDEN] = 0.5 + 0.5 * np.tanh(0.5 * gates[:, : 3 * HIDDEN])
            gates[:, 3 * HIDDEN :] = np.tanh(gates[:, 3 * HIDDEN :])
            enter, hold, show, new = np.split(gates, 4, axis=1)
            cell = hold * cell + enter * new
            output = show * np.tanh(cell)
            steps.append((gates, cell, output))
        return steps

    def scores(self, ahead: list[tuple], back: list[tuple]) -> np.ndarray:
        """Score of each tag by place and row."""
        outputs = np.concatenate([np.stack([s[2] for s in ahead]), np.stack([s[2] for s in back[::-1]])], axis=2)
        return outputs @ self.weights["tag"] + self.weights["bias"]

    def moves(self) -> np.ndarray:
        """Scores of one tag after another; a later character never comes without the one before it."""
        moves = self.weights["move"].copy()
        for kind in range(len(KINDS)):
            later = 2 + 2 * kind
            moves[[t for t in range(len(moves)) if t not in (later - 1, later)], later] = -1e4
        return moves

    def decode(self, rows: np.ndarray) -> np.ndarray:
        """The likeliest tags of each row."""
        if not len(rows):
            return np.zeros((0, WINDOW), np.int8)
        scores, moves = self.scores(self.states(rows, 0), self.states(rows, 1)), self.moves()
        best, came = scores[0] + self.start(), []
        for score in scores[1:]:
            paths = best[:, :, None] + moves
            came.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + score
        tags = [best.argmax(axis=1)]
        for step in reversed(came):
            tags.append(step[np.arange(len(rows)), tags[-1]])
        return np.stack(tags[::-1], axis=1).astype(np.int8)

    def start(self) -> np.ndarray:
        """A window can begin inside a span, whose tags then start with that of a first character."""
        return np.where(np.arange(len(self.weights["bias"])) % 2 + (np.arange(len(self.weights["bias"])) == 0), 0, -1e4)

    def slopes(self, rows: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """How each weight changes the log-likelihood of the tags, on average over the rows."""
        ahead, back = self.states(rows, 0), self.states(rows, 1)
        by_score, by_move = self._field_slopes(self.scores(ahead, back), tags)
        outputs = np.concatenate([np.stack([s[2] for s in ahead]), np.stack([s[2] for s in back[::-1]])], axis=2)
        by_output = by_score @ self.weights["tag"].T
        found = {
            "tag": np.tensordot(outputs, by_score, ([0, 1], [0, 1])),
            "bias": by_score.sum(axis=(0, 1)),
            "move": by_move,
            "read": np.zeros_like(self.weights["read"]),
            "keep": np.zeros_like(self.weights["keep"]),
        }
        halves = by_output[:, :, :HIDDEN], by_output[::-1, :, HIDDEN:]
        for way, (steps, arriving) in enumerate(zip((ahead, back), halves)):
            self._reading_slopes(found, way, rows.T[:: 1 - 2 * way], steps, arriving)
        return {name: slope / len(rows) for name, slope in found.items()}

    def _field_slopes(self, scores: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Given minus expected tags and moves, the latter by the forward and backward recursions."""
        moves, length, rows = np.exp(self.moves()), len(scores), np.arange(scores.shape[1])
        chance = np.exp(scores - scores.max(axis=2, keepdims=True))
        forward = [chance[0] * np.exp(self.start())]
        forward[0] /= forward[0].sum(axis=1, keepdims=True)
        for t in range(1, length):
            state = (forward[-1] @ moves) * chance[t]
            forward.append(state / state.sum(axis=1, keepdims=True))
        by_score, by_move, later = np.zeros_like(scores), np.zeros_like(moves), np.ones_like(forward[0])
        for t in reversed(range(length)):
            share = forward[t] * later
            by_score[t] = -share / share.sum(axis=1, keepdims=True)
            by_score[t, rows, tags[:, t]] += 1
            if t:
                onward = chance[t] * later
                whole = ((forward[t - 1] @ moves) * onward).sum(axis=1)
                by_move -= moves * (forward[t - 1].T @ (onward / whole[:, None]))
                np.add.at(by_move, (tags[:, t - 1], tags[:, t]), 1)
                later = onward @ moves.T
                later /= later.max(axis=1, keepdims=True)
        return by_score, by_move

    def _reading_slopes(self, found: dict, way: int, symbols: np.ndarray, steps: list[tuple], arriving: np.ndarray) -> None:
        keep = self.weights["keep"][way]
        by_cell = by_past = np.zeros_like(steps[0][1])
        nothing, by_symbol = np.zeros_like(by_cell), np.zeros((*symbols.shape, 4 * HIDDEN), np.float32)
        for t in reversed(range(len(steps))):
            gates, cell, _ = steps[t]
            before, output = steps[t - 1][1:] if t else (nothing, nothing)
            enter, hold, show, new = np.split(gates, 4, axis=1)
            by_output, bent = arriving[t] + by_past, np.tanh(cell)
            by_cell = by_cell + by_output * show * (1 - bent**2)
            by_gates = np.concatenate([by_cell * new, by_cell * before, by_output * bent, by_cell * enter], axis=1)
            by_gates[:, : 3 * HIDDEN] *= gates[:, : 3 * HIDDEN] * (1 - gates[:, : 3 * HIDDEN])
            by_gates[:, 3 * HIDDEN :] *= 1 - new**2
            by_symbol[t] = by_gates
            found["keep"][way] += output.T @ by_gates
            by_past, by_cell = by_gates @ keep.T, by_cell * hold
        stands = symbols.ravel() == np.arange(FILL + 1)[:, None]
        found["read"][way] = stands.astype(np.float32) @ by_symbol.reshape(-1, 4 * HIDDEN)


def train(rows: np.ndarray, tags: np.ndarray, steps: int = STEPS, batch: int = 64) -> Tagger:
    """Learns from tagged windows by Adam; digits are drawn anew each time, so that only their places count."""
    random = np.random.default_rng(4)
    model = Tagger.new(random)
    mean = {name: np.zeros_like(w) for name, w in model.weights.items()}
    square = {name: np.zeros_like(w) for name, w in model.weights.items()}
    for step in range(1, steps + 1):
        part = random.integers(0, len(rows), batch)
        drawn = rows[part]
        drawn = np.where((drawn >= 48) & (drawn < 58), random.integers(48, 58, drawn.shape), drawn)
        speed = 0.02 * (1 - step / (steps + 1))
        for name, slope in model.slopes(drawn, tags[part]).items():
            mean[name] += 0.1 * (slope - mean[name])
            square[name] += 0.01 * (slope**2 - square[name])
            model.weights[name] += speed * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6)
    return model


def examples(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Windows of the texts with the tags of their well-formed spans.

    Windows that hold a span of the right shape that breaks a rule, or a part of
    a span, are left out: there it is unknown what is right.
    """
    rows, tags = [np.zeros((0, WINDOW), np.int16)], [np.zeros((0, WINDOW), np.int8)]
    for text in texts:
        good, broken = patterns(text)
        tag = np.zeros(len(text) + 2 * WINDOW, np.int8)
        unclear = np.zeros(len(text) + 2 * WINDOW, bool)
        for start, kind, end in broken:
            # Short numbers are no broken cards but plain numbers.
            unclear[start:end] = kind != KINDS.index("card") or end - start >= 12
        for start, kind, end in good:
            tag[start:end] = 2 + 2 * kind
            tag[start] = 1 + 2 * kind
        starts, found = windows(as_symbols(text))
        own = tag[starts[:, None] + np.arange(WINDOW)]
        after = tag[starts + WINDOW]
        cut = (own[:, 0] > 0) & (own[:, 0] % 2 == 0) | (after > 0) & (after % 2 == 0)
        clear = ~cut & ~unclear[starts[:, None] + np.arange(WINDOW)].any(axis=1)
        rows.append(found[clear])
        tags.append(own[clear])
    return np.concatenate(rows), np.concatenate(tags)


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", most: int = TEXTS) -> Tagger | None:
    """Learns from at most ``most`` texts with well-formed spans, and as many with other digits.

    They are chosen by a hash of their key, and a stretch of each is read. Without
    any span there is nothing to learn, and the result is None.
    """

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_stretch(t.as_py()) for t in batch.column("text")]
            made = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch.column("order"), *made], names=["order", "text", "known"])

    order = F.xxhash64(F.col(key).cast("string"))
    telling = docs.select(order.alias("order"), F.col(text).alias("text")).where(F.col("text").rlike("[0-9@]"))
    stretches = settle(telling.mapInArrow(around, "order long, text string, known boolean"))
    chosen = [first_rows(stretches.where(known), "order", most).collect() for known in ("known", "not known")]
    if not chosen[0]:
        return None
    return train(*examples([row["text"] for part in chosen for row in part]))


def _stretch(text: str) -> tuple[str, bool]:
    """The surroundings of one of a text's well-formed spans, or else of a digit or at sign, and which it is."""
    good, _ = patterns(text)
    places = [start for start, _, _ in good] or [m.start() for m in re.finditer("[0-9@]+", text)]
    start = places[len(text) % len(places)]
    return text[max(0, start - 2 * WINDOW) : start + 3 * WINDOW], bool(good)


def find(texts: list[str], model: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """Well-formed spans of each text, and all spans, those that the model adds included."""
    known = [patterns(text)[0] if re.search("[0-9@]", text) else [] for text in texts]
    added: list[list[Span]] = [[] for _ in texts]
    if model:
        cut = [(i, *windows(as_symbols(text))) for i, text in enumerate(texts) if re.search("[0-9@]", text)]
        owners = np.repeat([i for i, _, _ in cut], [len(s) for _, s, _ in cut]).astype(int)
        starts = np.concatenate([np.zeros(0, int), *(s for _, s, _ in cut)])
        rows = np.concatenate([np.zeros((0, WINDOW), np.int16), *(r for _, _, r in cut)])
        for i in range(0, len(rows), 4096):
            for row, span in _spans(model.decode(rows[i : i + 4096])):
                offset = int(starts[i + row])
                added[owners[i + row]].append((offset + span[0], span[1], offset + span[2]))
    return [(good, reconcile(good, more)) for good, more in zip(known, added)]


def _spans(tags: np.ndarray) -> Iterator[tuple[int, Span]]:
    """Row and span of every tagged stretch."""
    padded = np.pad(tags, ((0, 0), (0, 1)))
    for row, start in np.argwhere(tags % 2 == 1).tolist():
        later = padded[row, start + 1 :] == tags[row, start] + 1
        yield row, (start, int(tags[row, start]) // 2, start + 1 + int(np.argmin(later)))


def reconcile(known: list[Span], found: list[Span]) -> list[Span]:
    """``known`` with those of the spans ``found`` that meet none of them, in order.

    Windows overlap, so one span may be found twice, or a part of it in each:
    spans of one kind that meet become one. Of different kinds, the longest stays.
    """
    joined: list[Span] = []
    for start, kind, end in sorted(found, key=lambda s: (s[1], s[0], s[2])):
        if joined and joined[-1][1] == kind and start < joined[-1][2]:
            joined[-1] = (joined[-1][0], kind, max(end, joined[-1][2]))
        else:
            joined.append((start, kind, end))
    taken = np.zeros(max((s[2] for s in [*known, *joined]), default=0), bool)
    for start, _, end in known:
        taken[start:end] = True
    kept = list(known)
    for start, kind, end in sorted(joined, key=lambda s: (s[0] - s[2], s)):
        if not taken[start:end].any():
            taken[start:end] = True
            kept.append((start, kind, end))
    return sorted(kept)


def with_spans(docs: DataFrame, model: Tagger | None, text: str = "text") -> DataFrame:
    """Adds ``known`` and ``spans`` to every row: arrays of ``start``, ``kind`` and ``end`` in characters.

    ``known`` has the well-formed spans and ``spans`` those and what the model
    adds, each by start and then by the order of ``KINDS``. Null and empty texts
    have none. Columns of ``docs`` with these names are replaced.
    """
    span = T.ArrayType(T.StructType().add("start", "long").add("kind", "string").add("end", "long"))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = find([t.as_py() or "" for t in batch.column("text")], model)
            named = lambda spans: [{"start": s, "kind": KINDS[k], "end": e} for s, k, e in spans]
            made = [pa.array([named(found[i]) for found in both], kind) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *made], names=["row", "known", "spans"])

    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in ("known", "spans"))).alias("row")
    read = docs.select(row, F.col(f"`{text}`").alias("text"))
    schema = read.select("row").schema.add("known", span).add("spans", span)
    return read.mapInArrow(of_batches, schema).select("row.*", "known", "spans")
