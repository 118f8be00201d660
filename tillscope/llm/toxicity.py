"""Toxicity scores from averaged subword embeddings and a linear softmax.

Every word is the bag of its character n-grams, each with an embedding. Their
average goes through a linear softmax, so a misspelt or newly inflected word
scores like the words whose n-grams it shares. A document is as toxic as its most
toxic word, which keeps one insult visible in a very long text.

Labels belong to documents, not words. Training therefore alternates: it takes
from each toxic document the word that the model finds most toxic, from each
clean one its most toxic and some random words, and fits embeddings and softmax
together on those.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillscope.llm.labelled import labelled_sample
from tillscope.llm.text_arrays import pieces, prefix_hashes, runs, slice_hashes

GRAMS, BUCKET_BITS, WIDTH = (3, 4, 5), 18, 8
TRAINING_ROWS = 6_000

_FOLDED = np.full(256, 32, dtype=np.uint8)  # letters in lower case, all else a space
_FOLDED[97:123] = _FOLDED[65:91] = np.arange(97, 123)
_FOLDED[128:] = np.arange(128, 256)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def subwords(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Starts and ends of the words in ``data``, then for each n-gram size (word numbers, buckets).

    N-grams are taken over the UTF-8 bytes of a word with a space on either
    side; the whole word counts as one more.
    """
    text = np.concatenate(([32], _FOLDED[data], [32])).astype(np.uint8)
    letter = text != 32
    starts, ends = runs(letter)
    prefixes = prefix_hashes(text)

    def grams() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if not len(starts):
            return
        yield np.arange(len(starts)), _bucket(slice_hashes(prefixes, starts, ends))
        spaces = np.concatenate(([0], np.cumsum(~letter, dtype=np.int32)))
        word_at = np.cumsum(np.bincount(starts, minlength=len(text)), dtype=np.int32) - 1
        for n in GRAMS:
            if len(text) < n:
                continue
            last = len(text) - n + 1
            at = np.flatnonzero(spaces[n - 1 : n - 1 + last] == spaces[1 : 1 + last])
            yield word_at[at + 1], _bucket(slice_hashes(prefixes, at, at + n))

    return starts - 1, ends - 1, grams()


@dataclass
class ToxicityModel:
    """``lift`` holds, for each n-gram, what its embedding adds to the toxic side of the softmax."""

    lift: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Toxic probability of each text; nulls and texts without letters get the one of an empty bag, at most 0.5."""
        out = np.full(len(texts), min(self.bias, 0.0))
        best = np.full(len(texts), -np.inf)
        for first, offsets, data in pieces(texts):
            starts, _, grams = subwords(data)
            total, count = np.zeros(len(starts)), np.zeros(len(starts))
            for words, buckets in grams:
                total += np.bincount(words, weights=self.lift[buckets], minlength=len(starts))
                count += np.bincount(words, minlength=len(starts))
            row = first + np.searchsorted(offsets, starts, side="right") - 1
            np.maximum.at(best, row, total / np.maximum(count, 1) + self.bias)
        logits = np.where(np.isfinite(best), best, out)
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def fit(texts: pa.Array, labels: list[int], epochs: int = 12, rate: float = 0.3, randoms: int = 2) -> ToxicityModel:
    """Fit on whole texts with 0/1 labels; with one class missing, every text scores one half or less."""
    y = np.asarray(labels)
    ids: dict[str, int] = {}
    found = [sorted({ids.setdefault(w, len(ids)) for w in _words(t)}) for t in texts.to_pylist()]
    kept = [k for k, words in enumerate(found) if words]
    y, docs = y[kept], [np.array(found[k]) for k in kept]
    if not len(y) or y.min() == y.max():
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), -2.0)
    grams_of, starts = _grams_by_word(list(ids))
    lengths = np.array([len(d) for d in docs])
    words, doc_of, first = np.concatenate(docs), np.repeat(np.arange(len(docs)), lengths), np.cumsum(lengths) - lengths

    score = _surprise(words, y[doc_of], grams_of, starts, (y == 1).sum(), (y == 0).sum())
    clean = np.flatnonzero(y[doc_of] == 0)
    rng = np.random.default_rng(0)
    embeddings = rng.normal(0, 0.1, (1 << BUCKET_BITS, WIDTH)).astype(np.float32)
    softmax, bias = rng.normal(0, 0.5, (WIDTH, 2)).astype(np.float32), np.zeros(2, np.float32)
    seen = np.full(len(embeddings), 1e-6, np.float32)
    for _ in range(epochs):
        scores = score[words]
        best = np.flatnonzero(scores == np.repeat(np.maximum.reduceat(scores, first), lengths))
        top = best[np.unique(doc_of[best], return_index=True)[1]]
        picked = np.concatenate([words[top], words[rng.choice(clean, randoms * len(docs))]])
        target = np.concatenate([y, np.zeros(randoms * len(docs), dtype=int)])
        for rows in np.array_split(rng.permutation(len(picked)), max(1, len(picked) // 512)):
            sizes = starts[picked[rows] + 1] - starts[picked[rows]]
            owner = np.repeat(np.arange(len(rows)), sizes)
            at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts[picked[rows]], sizes)
            grams = grams_of[at]
            bag = np.add.reduceat(embeddings[grams], np.cumsum(sizes) - sizes) / sizes[:, None]
            logits = bag @ softmax + bias
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = p / p.sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), target[rows]] -= 1
            back = (error @ softmax.T / sizes[:, None])[owner]
            softmax -= rate * (bag.T @ error) / len(rows)
            bias -= rate * error.mean(axis=0)
            np.add.at(seen, grams, (back**2).mean(axis=1))
            np.add.at(embeddings, grams, -rate * back / np.sqrt(seen[grams])[:, None])
        lift = embeddings @ (softmax[:, 1] - softmax[:, 0])
        score = np.add.reduceat(lift[grams_of], starts[:-1]) / np.diff(starts) + bias[1] - bias[0]
    known = np.zeros(len(lift), dtype=bool)
    known[grams_of] = True
    return ToxicityModel(np.where(known, lift, 0).astype(np.float32), float(bias[1] - bias[0]))


def _words(text: str | None) -> list[str]:
    return re.findall(r"[a-z\x80-\U0010ffff]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _grams_by_word(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of every word's subwords, back to back, and where each word's begin."""
    owners, buckets, done = [], [], 0
    for _, _, data in pieces(pa.array([" ".join(words)])):
        starts, _, grams = subwords(data)
        for owner, bucket in grams:
            owners.append(owner + done)
            buckets.append(bucket)
        done += len(starts)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(buckets)[order], np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(words)))))


def _surprise(words: np.ndarray, toxic: np.ndarray, grams: np.ndarray, starts: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """First guess per word: by how many standard errors its subwords are commoner in toxic documents, on average."""
    sizes = np.diff(starts)
    count = lambda mask: np.bincount(grams, weights=np.repeat(np.bincount(words[mask], minlength=len(sizes)), sizes), minlength=1 << BUCKET_BITS)
    a, b = count(toxic == 1), count(toxic == 0)
    z = (a / n_toxic - b / n_clean) / np.sqrt((a + b + 1) / (n_toxic + n_clean) * (1 / n_toxic + 1 / n_clean))
    return np.add.reduceat(z[grams], starts[:-1]) / sizes


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on the distinct words of a sample of at most ``rows`` labelled documents."""
    summary = lambda texts: pa.array([" ".join(dict.fromkeys(_words(t))) for t in texts.to_pylist()], pa.string())
    texts, marks, _ = labelled_sample(docs, labels, label, rows, summary, "string")
    return fit(texts, marks)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``; ids, nulls and repeated rows pass through as they are."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.scores(part.column(1)))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {kind}, score double")
