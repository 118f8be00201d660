"""Finding passages of benchmark items in documents.

Every window of a document that is as long as some item gets a SimHash fingerprint
of its word shingles; a document a little shorter than an item is one window. Items whose fingerprint lies within ``RADIUS`` bits are looked
up in a multi-index: the 64 bits form four blocks, and at that distance some block
differs in three bits at most, so each item is filed under all such values of each
block and none within the radius is missed. Each candidate is then decided by the exact
similarity of its weighted shingles, where a shingle weighs as often as it occurs.

A window that shares no shingle with any item has similarity 0 with all of them, so
windows are laid only where a document has a shingle of the benchmark.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.text_arrays import pieces, prefix_hashes, runs, slice_hashes

SHINGLE, RADIUS, SIMILARITY = 5, 15, 0.8
ITEMS_AT_ONCE, ROWS_AT_ONCE = 2_000, 500
BLOCKS, BLOCK_BITS = 4, 16
_NEAR = np.array([sum(1 << b for b in c) for k in range(RADIUS // BLOCKS + 1) for c in combinations(range(BLOCK_BITS), k)], dtype=np.int64)

_FOLDED = np.full(256, 32, dtype=np.uint8)  # letters and digits, in lower case; all else parts words
_FOLDED[48:58], _FOLDED[97:123], _FOLDED[128:] = np.arange(48, 58), np.arange(97, 123), np.arange(128, 256)
_FOLDED[65:91] = _FOLDED[97:123]


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word of ``texts``, in order."""
    rows, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for first, offsets, data in pieces(texts):
        folded = _FOLDED[data]
        starts, ends = runs(folded != 32)
        rows.append(first + np.searchsorted(offsets, starts, side="right") - 1)
        hashes.append(slice_hashes(prefix_hashes(folded), starts, ends))
    return np.concatenate(rows), np.concatenate(hashes)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out = (out ^ hashes[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(31)
    return out


def _fingerprints(bits: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """SimHash of the shingles from each start to its end, given running counts of their hashes' bits."""
    return np.packbits(2 * (bits[ends] - bits[starts]) > (ends - starts)[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return np.concatenate((np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)))


class Benchmark:
    """The items of one pass, by the size of their shingles: items of fewer than ``SHINGLE`` words are one shingle."""

    def __init__(self, texts: list[str | None]):
        rows, hashes = words(pa.array(texts, pa.string()))
        starts = np.searchsorted(rows, np.arange(len(texts) + 1))
        self.items = {}  # shingle size -> number of shingles -> [(item, shingles, fingerprint)]
        for item, (s, e) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
            if e > s:
                size = min(SHINGLE, int(e - s))
                own = shingles(hashes[s:e], size)
                self.items.setdefault(size, {}).setdefault(len(own), []).append((item, own, _fingerprints(_bit_counts(own), np.array([0]), np.array([len(own)]))[0]))

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, float, int, int]]:
        """(row, item, similarity, first word, words) of the best window for each item found in a text."""
        rows, hashes = words(texts)
        first_word = np.searchsorted(rows, np.arange(len(texts)))
        for size, by_length in self.items.items():
            found = shingles(hashes, size)
            inside = rows[: len(found)] == rows[size - 1 :]
            known = np.unique(np.concatenate([own for items in by_length.values() for _, own, _ in items]))
            hit = inside & _member(found, known)
            reach = max(by_length)
            near = np.zeros(len(found) + 1, dtype=np.int64)
            at = np.flatnonzero(hit)
            np.add.at(near, np.maximum(at - reach + 1, 0), 1)
            np.add.at(near, np.minimum(at + reach, len(found)), -1)
            kept = np.flatnonzero((np.cumsum(near)[:-1] > 0) & inside)
            best: dict[tuple[int, int], tuple[float, int, int]] = {}
            bits, hits = _bit_counts(found[kept]), np.concatenate(([0], np.cumsum(hit[kept])))
            _, begin, count = np.unique(rows[kept], return_index=True, return_counts=True)  # a count below ``reach`` is a whole text
            for length, items in by_length.items():
                last = kept[length - 1 :]
                whole = (last - kept[: len(last)] == length - 1) & (rows[last] == rows[kept[: len(last)]]) & (hits[length:] > hits[:-length])
                windows, short = np.flatnonzero(whole), (count < length) & (count / length >= SIMILARITY)
                starts = np.concatenate((windows, begin[short]))
                ends = np.concatenate((windows + length, (begin + count)[short]))
                for window, (item, own, _) in _within_radius(_fingerprints(bits, starts, ends), items):
                    start, taken = kept[starts[window]], int(ends[window] - starts[window])
                    key, alike = (int(rows[start]), item), similarity(own, found[start : start + taken])
                    if alike >= SIMILARITY and alike > best.get(key, (0,))[0]:
                        best[key] = alike, int(start - first_word[key[0]]), taken + size - 1
            yield from ((*key, *value) for key, value in best.items())


def _member(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are among the sorted ``known`` ones; a bit table rules out most without a search."""
    table = np.zeros(1 << 20, dtype=bool)
    table[(known >> np.uint64(44)).astype(np.int64)] = True
    out = table[(values >> np.uint64(44)).astype(np.int64)]
    maybe = np.flatnonzero(out)
    out[maybe] = known[np.minimum(np.searchsorted(known, values[maybe]), len(known) - 1)] == values[maybe]
    return out


def _within_radius(prints: np.ndarray, items: list) -> Iterator[tuple[int, tuple]]:
    """(window, item) for all fingerprints within ``RADIUS`` bits, by way of the multi-index."""
    own = np.array([p for _, _, p in items], dtype=np.uint64)
    pairs = set()
    for block in range(BLOCKS):
        cut = lambda values: (values >> np.uint64(block * BLOCK_BITS)).astype(np.int64) & ((1 << BLOCK_BITS) - 1)
        filed = (cut(own)[:, None] ^ _NEAR).ravel()
        order = np.argsort(filed, kind="stable")
        values = cut(prints)
        low, high = (np.searchsorted(filed[order], values, side=s) for s in ("left", "right"))
        window = np.repeat(np.arange(len(prints)), high - low)
        item = order[np.arange(len(window)) - np.repeat(np.cumsum(high - low) - high, high - low)] // len(_NEAR)
        close = np.bitwise_count(prints[window] ^ own[item]) <= RADIUS
        pairs.update(zip(window[close].tolist(), item[close].tolist(), strict=True))
    return ((w, items[i]) for w, i in sorted(pairs))


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of shingles."""
    x, y = Counter(a.tolist()), Counter(b.tolist())
    return (x & y).total() / (x | y).total()


def _passes(benchmark: DataFrame) -> Iterator[tuple[list, list[str | None]]]:
    """Ids and texts of the items, ``ITEMS_AT_ONCE`` at a time."""
    rows = benchmark.select("item_id", "text").toLocalIterator()
    while block := list(islice(rows, ITEMS_AT_ONCE)):
        yield [r[0] for r in block], [r[1] for r in block]


def _slices(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (part.slice(at, ROWS_AT_ONCE) for at in range(0, part.num_rows, ROWS_AT_ONCE))


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``similarity``, ``first_word`` and ``words`` of each item's best window in each document.

    Words are runs of letters and digits, without regard to case. Null and empty
    texts and items match nothing; rows that repeat an id are searched each. A large
    benchmark takes several passes over the documents, each with a bounded block of items.
    """
    doc, item = (df.schema[c].dataType.simpleString() for df, c in ((docs, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {doc}, at int, similarity double, first_word long, words int"

    def one(ids: list, texts: list[str | None]) -> DataFrame:
        known = Benchmark(texts)

        def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in (s for p in parts for s in _slices(p)):
                row, at, alike, first, size = zip(*found, strict=True) if (found := list(known.find(part.column(1)))) else ((),) * 5
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(row, pa.int64())), pa.array(at, pa.int32()), pa.array(alike, pa.float64()),
                    pa.array(first, pa.int64()), pa.array(size, pa.int32())], ["doc_id", "at", "similarity", "first_word", "words"])

        found = docs.select("doc_id", "text").mapInArrow(batches, schema)
        return found.select("doc_id", F.element_at(F.lit(ids).cast(f"array<{item}>"), F.col("at") + 1).alias("item_id"), "similarity", "first_word", "words")

    parts = [one(*block) for block in _passes(benchmark)]
    return reduce(DataFrame.union, parts) if parts else one([None], [None])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark item."""
    column = docs.columns.index("text")

    def clean(docs: DataFrame, texts: list[str | None]) -> DataFrame:
        known = Benchmark(texts)

        def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in (s for p in parts for s in _slices(p)):
                keep = np.ones(part.num_rows, dtype=bool)
                keep[[row for row, *_ in known.find(part.column(column))]] = False
                yield part.filter(pa.array(keep))

        return docs.mapInArrow(batches, docs.schema)

    return reduce(clean, (texts for _, texts in _passes(benchmark)), docs)
