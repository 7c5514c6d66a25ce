"""Quality score of a text by how well good and bad examples help to compress it.

Two zstandard dictionaries are built, one from texts labelled good and one from
texts labelled bad. A text resembling the good ones shrinks more with theirs.
The difference of both compressed sizes, divided by their sum, and the share of
its length that the text keeps go through a logistic curve fitted to labelled
texts that neither dictionary has seen, which gives the probability of a good
label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismark.llm.text import first_rows
from seismark.plans.workspace import settle

#: Texts are compressed in blocks of so many bytes, so that a long text can't
#: become its own dictionary.
BLOCK = 2048
DICTIONARY_BYTES = 110_000
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """The two dictionaries and the weights of the curve."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of a good label for each whole text; a null text counts as empty."""
        return _curve(_features(texts, self.good, self.bad), np.array(self.weights))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    rows_per_label: int = 4000,
    characters: int = 20_000,
) -> QualityModel:
    """Learns from at most ``rows_per_label`` texts of each label (1 good, 0 bad).

    The rows are chosen among those in ``docs`` by a hash of their key. Of a text
    with more than ``characters`` ten stretches are read that lie evenly over its
    whole length, so what reaches the driver is bounded. Half of the rows build
    the dictionaries, the others fit the curve. Null labels and texts are left
    out. Without labelled rows every score is one half.
    """
    texts = docs.select(key, _stretches(F.col(text), characters).alias("text")).where("text is not null")
    known = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).alias("label")).dropna()
    known = known.join(texts.select(key), key, "left_semi")
    known = settle(known.withColumn("order", F.xxhash64(F.col(key).cast("string"))))
    chosen = [first_rows(known.where(F.col("label") == v), "order", rows_per_label) for v in (0, 1)]
    found = texts.join(F.broadcast(chosen[0].union(chosen[1])), key).select("order", "text", "label")
    # A key that several texts have can bring in more of them.
    rows = found.limit(2 * rows_per_label).collect()
    rows.sort(key=lambda row: (row["order"], row["text"]))
    seen, unseen = rows[::2], rows[1::2]
    good, bad = (_dictionary([r["text"] for r in seen if r["label"] == v]) for v in (1, 0))
    if not unseen:
        return QualityModel(good, bad, (0.0,) * 6)
    weights = _fit_curve(_features([r["text"] for r in unseen], good, bad), np.array([r["label"] for r in unseen]))
    return QualityModel(good, bad, tuple(map(float, weights)))


def with_scores(docs: DataFrame, model: QualityModel, text: str = "text", to: str = "score") -> DataFrame:
    """Adds the double ``to``, from 0 to 1, higher for texts more like the good ones."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.scores(list(batch)))

    return docs.withColumn(to, score(F.col(text)))


def _stretches(text: Column, characters: int, count: int = 10) -> Column:
    """The text, or of a longer one ``count`` stretches from its start to its end."""
    length = characters // count
    start = lambda i: F.floor((F.length(text) - length) * i / (count - 1)).cast("int") + 1
    parts = F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda i: F.substr(text, start(i), F.lit(length)))
    return F.when(F.length(text) <= characters, text).otherwise(F.array_join(parts, ""))


def _blocks(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)] or [b""]


def _dictionary(texts: list[str]) -> bytes:
    blocks = [b for t in texts for b in _blocks(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:  # too few examples to pick from: they are the dictionary
        return b"".join(blocks)[-DICTIONARY_BYTES:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    options = {"level": LEVEL, "write_content_size": False, "write_dict_id": False}
    if len(dictionary) < 8:
        return zstandard.ZstdCompressor(**options)
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, **options)


def _features(texts: list[str | None], good: bytes, bad: bytes) -> np.ndarray:
    with_good, with_bad = _compressor(good), _compressor(bad)
    rows = np.zeros((len(texts), 2))
    for i, text in enumerate(texts):
        blocks = _blocks(text)
        g = sum(len(with_good.compress(b)) for b in blocks)
        b = sum(len(with_bad.compress(b)) for b in blocks)
        rows[i] = 20 * (b - g) / (b + g), np.log((g + b) / 2 / (1 + sum(map(len, blocks))))
    difference, kept = rows.T
    return np.column_stack([np.ones(len(rows)), difference, kept, difference**2, kept**2, difference * kept])


def _curve(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))


def _fit_curve(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a small penalty that keeps it finite."""
    weights, penalty = np.zeros(features.shape[1]), 1e-2
    for _ in range(30):
        p = _curve(features, weights)
        slope = features.T @ (labels - p) - penalty * weights
        bend = (features * (p * (1 - p))[:, None]).T @ features + penalty * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, slope)
    return weights
