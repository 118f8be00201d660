"""Text quality scores from a factorisation machine.

A document is described by its hashed words, statistics of its structure and its
length. The machine learns a weight for each feature and a short vector whose
products weigh every pair of features. The sum over all pairs follows from
``((sum x v)^2 - sum (x v)^2) / 2``, so a score takes time linear in the features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillscope.llm.labelled import labelled_sample
from tillscope.llm.text_arrays import pieces, prefix_hashes, runs, slice_hashes

WORD_BUCKETS, FACTORS, BINS = 1024, 8, 10
COUNTS = ("bytes", "letters", "upper", "digits", "marks", "symbols", "lines", "words", "bare", "repeated", "marked")
TRAINING_ROWS = 8_000

_BYTE = np.arange(256)
_UPPER = (_BYTE >= 65) & (_BYTE <= 90)
_LETTER = _UPPER | ((_BYTE >= 97) & (_BYTE <= 122)) | (_BYTE >= 128)
_DIGIT = (_BYTE >= 48) & (_BYTE <= 57)
_MARK = (_BYTE > 32) & (_BYTE < 127) & ~_LETTER & ~_DIGIT
_SYMBOL = _MARK & ~np.isin(_BYTE, [ord(c) for c in ".,;:!?'\"()-"])


def count_features(texts: pa.Array) -> np.ndarray:
    """One row per text: counts by hashed word, then the structure counts named in ``COUNTS``."""
    out = np.zeros((len(texts), WORD_BUCKETS + len(COUNTS)), dtype=np.float32)
    for first, offsets, data in pieces(texts):
        n = len(offsets) - 1
        total = lambda mask: np.diff(np.concatenate(([0], np.cumsum(mask)))[offsets])
        starts, ends = runs(data > 32)
        row = np.searchsorted(offsets, starts, side="right") - 1
        hashes = slice_hashes(prefix_hashes(data), starts, ends)
        buckets = (hashes & np.uint64(WORD_BUCKETS - 1)).astype(np.int64)
        words = np.bincount(row * WORD_BUCKETS + buckets, minlength=n * WORD_BUCKETS)
        by_word = lambda mask: np.bincount(row[mask], minlength=n)
        letters = np.concatenate(([0], np.cumsum(_LETTER[data])))
        again = np.zeros(len(row), dtype=bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
        tail = _SYMBOL[data[ends - 1]] if len(ends) else np.zeros(0, dtype=bool)
        counts = [np.diff(offsets), total(_LETTER[data]), total(_UPPER[data]), total(_DIGIT[data]), total(_MARK[data]),
                  total(_SYMBOL[data]), total(data == 10), by_word(slice(None)),
                  by_word(letters[ends] == letters[starts]), by_word(again), by_word(tail)]
        out[first : first + n, :WORD_BUCKETS] += words.reshape(n, WORD_BUCKETS)
        out[first : first + n, WORD_BUCKETS:] += np.stack(counts, axis=1)
    return out


def _ratios(counts: np.ndarray) -> np.ndarray:
    c = dict(zip(COUNTS, counts[:, WORD_BUCKETS:].T, strict=True))
    size, words = np.maximum(c["bytes"], 1), np.maximum(c["words"], 1)
    filled = (counts[:, :WORD_BUCKETS] > 0).sum(axis=1)
    return np.stack([np.log1p(c["bytes"]), c["letters"] / size, c["upper"] / size, c["digits"] / size, c["marks"] / size,
                     c["symbols"] / size, c["lines"] / words, size / words, c["bare"] / words, c["repeated"] / words,
                     c["marked"] / words, filled / np.minimum(words, WORD_BUCKETS)], axis=1)


@dataclass
class QualityModel:
    """Bin edges of the structure statistics, then bias, weights and factors of the features."""

    edges: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def features(self, counts: np.ndarray) -> np.ndarray:
        words = np.sqrt(counts[:, :WORD_BUCKETS])
        words /= np.maximum(np.linalg.norm(words, axis=1, keepdims=True), 1)
        ratios = _ratios(counts)
        bins = np.stack([np.searchsorted(e, r, side="right") for e, r in zip(self.edges, ratios.T, strict=True)], axis=1)
        return np.concatenate([words, np.eye(BINS, dtype=np.float32)[bins].reshape(len(counts), -1)], axis=1)

    def logits(self, x: np.ndarray) -> np.ndarray:
        pairs = ((x @ self.factors) ** 2 - (x**2) @ (self.factors**2)).sum(axis=1) / 2
        return self.bias + x @ self.weights + pairs

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text; nulls and empty texts get that of a text without words."""
        out = np.empty(len(texts))
        for at in range(0, len(texts), 1000):
            x = self.features(count_features(texts.slice(at, 1000)))
            out[at : at + 1000] = 1 / (1 + np.exp(-np.clip(self.logits(x), -30, 30)))
        return out


def fit(texts: pa.Array, labels: list[int], share: float | None = None) -> QualityModel:
    """Fit on whole texts with 0/1 labels; see ``fit_counts``."""
    return fit_counts(count_features(texts), labels, share)


def fit_counts(counts: np.ndarray, labels: list[int], share: float | None = None, epochs: int = 12, rate: float = 0.01,
               shrink: float = 1e-4) -> QualityModel:
    """Fit on the ``count_features`` of texts by logistic loss with Adam. Without labelled texts every score is one half.

    ``share`` is the share of ones among all documents. A sample balanced by
    class has another, and the bias is moved by the difference.
    """
    y = np.asarray(labels, dtype=np.float32)
    ratios = _ratios(counts)
    steps = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = np.quantile(ratios, steps, axis=0).T if len(y) else np.zeros((ratios.shape[1], BINS - 1))
    rng = np.random.default_rng(0)
    width = WORD_BUCKETS + edges.shape[0] * BINS
    model = QualityModel(edges, 0.0, np.zeros(width, np.float32), rng.normal(0, 0.02, (width, FACTORS)).astype(np.float32))
    if not len(y):
        model.factors[:] = 0
        return model
    x_all = model.features(counts)
    params = [model.weights, model.factors]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in params]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // 128)):
            step += 1
            x = x_all[rows]
            sums = x @ model.factors
            error = (1 / (1 + np.exp(-np.clip(model.logits(x), -30, 30))) - y[rows]) / len(rows)
            by_factor = x.T @ (error[:, None] * sums) - ((x**2).T @ error)[:, None] * model.factors
            model.bias -= rate * float(error.sum()) * 10
            for p, (m, v), g in zip(params, moments, (x.T @ error, by_factor), strict=True):
                g = g + shrink * p
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if share and 0 < share < 1 and 0 < y.mean() < 1:
        model.bias += float(np.log(share / (1 - share)) - np.log(y.mean() / (1 - y.mean())))
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on the whole texts of a sample of at most ``rows`` labelled documents."""
    summary = lambda texts: pa.array(list(count_features(texts)), pa.list_(pa.float32()))
    counts, marks, share = labelled_sample(docs, labels, label, rows, summary, "array<float>")
    return fit_counts(counts.flatten().to_numpy().reshape(len(marks), WORD_BUCKETS + len(COUNTS)), marks, share)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``; ids, nulls and repeated rows pass through as they are."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.scores(part.column(1)))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score ``threshold`` or more."""
    at = docs.columns.index("text")

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            yield part.filter(pa.array(model.scores(part.column(at)) >= threshold))

    return docs.mapInArrow(batches, docs.schema)
