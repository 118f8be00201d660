"""Near-duplicate documents by SimHash fingerprints and covering hashing.

Fingerprints within ``radius`` bits are linked, and the documents of a connected
group count as copies. Pairs are found without comparing all: every table keeps
only the bits of its mask, and the masks are built so that, whichever ``radius``
bits two fingerprints differ in, some table keeps none of them and holds both under
one key. Documents with equal fingerprints are one node, so copies cost nothing here.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.components import connected_components
from tillscope.llm.exact_dedup import without_copies
from tillscope.storage import materialize

BITS, SEED = 64, 42
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_PART = 1 << 16  # shingles whose bits are unpacked at a time


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats counted; a bit is set if over half the hashes have it.

    Words are split at ASCII white space, and A-Z are lower-cased. A text of fewer
    words is one shingle; one without words (null, empty, blank) has fingerprint 0.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1])).tolist()
    n = max(1, len(words) - shingle + 1)
    stops = (ends[-n:] - 1).tolist()
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, _PART):
        hashes = [xxhash.xxh64_digest(joined[s:e], SEED) for s, e in zip(starts[at : min(n, at + _PART)], stops[at : at + _PART])]
        ones += np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed long) of every row."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            values = np.array([fingerprint(t, shingle) for t in part.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {kind}, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """Masks over 64 bits; any ``radius`` bits lie outside at least one of them.

    Bit ``i`` gets a non-zero vector of ``radius + 1`` binary digits, and each
    non-zero vector ``v`` gives the mask of the bits whose vector has an odd product
    with ``v``. ``radius`` vectors never span all dimensions, so some ``v`` has an
    even product with all of them.
    """
    vectors = (1 << radius + 1) - 1
    return [sum(1 << i for i in range(BITS) if ((1 + i % vectors) & v).bit_count() % 2) for v in range(1, vectors + 1)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def links(nodes: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` between the ``node`` ids of distinct ``fingerprint`` values that connect all pairs within ``radius`` bits.

    Two fingerprints under one key of a table differ in the bits it left out.
    They are within an even ``radius`` exactly if flipping up to half as many of
    those bits in each can give the same value. Each value has few such
    neighbours, all of which lie within ``radius`` of each other, so linking them
    to their smallest node is exact, and no list of pairs is ever made.
    """
    if radius % 2:
        raise ValueError("radius must be even")
    masks = covering_masks(radius)
    keys = F.array(*[F.struct(F.lit(t).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key")) for t, m in enumerate(masks)])
    keyed = nodes.select("node", "fingerprint", F.explode(keys).alias("at")).select("node", "fingerprint", "at.*")
    shared = keyed.groupBy("part", "key").agg(F.min("fingerprint").alias("x"), F.max("fingerprint").alias("y")).where("x <> y")
    found = keyed.join(shared.select("part", "key"), ["part", "key"], "left_semi")
    near = F.lit(None).cast("array<bigint>")
    for t, mask in enumerate(masks):
        free = [1 << i for i in range(BITS) if not mask >> i & 1]
        flips = [_signed(sum(c)) for k in range(radius // 2 + 1) for c in combinations(free, k)]
        near = F.when(F.col("part") == t, F.transform(F.lit(flips), lambda f: f.bitwiseXOR(F.col("fingerprint")))).otherwise(near)
    met = found.select("node", "part", F.explode(near).alias("value")).groupBy("part", "value").agg(F.collect_set("node").alias("near"))
    return met.where(F.size("near") > 1).select(F.explode("near").alias("a"), F.array_min("near").alias("b")).where("a <> b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id reachable over links, for every row.

    Rows without an id take part in no link and get the component of an equal
    fingerprint, else null. Rows that repeat an id are all returned.
    """
    marked = materialize(fingerprints(docs, shingle))
    nodes = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    groups = connected_components(links(nodes.where("node is not null"), radius), "a", "b")
    named = materialize(nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, that with the smallest id; rows without an id stay."""
    text = F.xxhash64(F.coalesce("text", F.lit("")))
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", text.alias("_text")))  # texts that share an id are told apart
    copies = near_duplicates(docs.select(row.alias("doc_id"), "text"), shingle, radius).where("doc_id <> component_id")
    return without_copies(docs, materialize(copies.select("doc_id.*").distinct()), text)
