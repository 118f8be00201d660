"""Importance resampling: draw the documents that look most like a target set of texts.

Texts are bags of hashed features. A feature's gain says how much more often its bucket
occurs in the target than in the documents, and a document's weight is the sum of its
gains. Gumbel noise on top turns the highest scores into a random draw without
replacement, in proportion to the weights.

The order of the scores comes from a radix sort over the cluster. Its keys are cut into
digits, the least significant first. For every digit, rows are counted by digit and by
block of neighbouring positions; running sums of these counts say where each block's rows
with that digit go, so every row computes its next position from its own block alone. No
task sorts or holds more than a block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.storage import materialize

DIGIT_BITS, BLOCK_BITS = 11, 14
_PART = 1 << 20  # bytes whose words are held at a time
#: A-Z in lower case; digits, letters and all bytes past ASCII as they are; a blank for the rest.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def feature_hashes(text: bytes | None, run: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """CRC-32 of all runs of 1 to ``run`` consecutive words, joined by a blank, in parts; with each part, how many words it adds."""
    data, at, carried = (text or b"").translate(_WORDS), 0, []
    while at < len(data):
        end = data.find(b" ", at + _PART)
        end = len(data) if end < 0 else end
        fresh = data[at:end].split()
        words, at = carried + fresh, end
        starts = len(words) if end == len(data) else max(0, len(words) - run + 1)
        hashes = [list(map(zlib.crc32, words[:starts]))]
        for k in range(1, run):
            hashes.append([zlib.crc32(b" " + w, h) for w, h in zip(words[k:], hashes[-1])])
        carried = words[starts:]
        yield len(fresh), np.concatenate([np.array(h, dtype=np.int64) for h in hashes])


def bucket_counts(texts: DataFrame, buckets: int, run: int = 1) -> np.ndarray:
    """How many features of all ``text`` values fall in each bucket."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for part in parts:
            for text in part.column(0).cast(pa.binary()).to_pylist():
                for _, hashes in feature_hashes(text, run):
                    counts += np.bincount(hashes % buckets, minlength=buckets)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["bucket", "n"])

    out = np.zeros(buckets, dtype=np.int64)
    for row in texts.select("text").mapInArrow(batches, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed share in the target to that in the documents, rounded down."""
    s, t, buckets = documents.astype(float), target.astype(float), len(target)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, run: int = 1) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every row; a text without words weighs 0."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = np.zeros((part.num_rows, 3), dtype=np.int64)
            for row, text in zip(rows, part.column(1).cast(pa.binary()).to_pylist()):
                for words, hashes in feature_hashes(text, run):
                    row += words, len(hashes), gains[hashes % len(gains)].sum()
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, rows.T.copy())], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, "doc_id long, n_words long, n_features long, weight long")


def gumbel(doc_id: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise, rounded down, that depends on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def radix_positions(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``position``, counted from 0 in ascending order of ``keys``; rows equal in all of them get any order.

    Keys are whole numbers from 0, the most significant first. Digits that no
    key reaches cost nothing.
    """
    most = rows.agg(*[F.max(k).alias(k) for k in keys]).first()
    rows = materialize(rows.withColumn("position", F.monotonically_increasing_id()))
    for key in reversed(keys):
        bits = int(most[key] or 0).bit_length()
        passes = -(-bits // DIGIT_BITS)
        for k in range(passes):
            width = -(-bits // passes)
            digit = F.shiftright(key, k * width).bitwiseAND(F.lit((1 << width) - 1))
            rows = _counting_pass(rows.withColumn("digit", digit).withColumn("block", F.shiftright("position", BLOCK_BITS)))
    return rows if any(most) else _counting_pass(rows.withColumn("digit", F.lit(0)).withColumn("block", F.shiftright("position", BLOCK_BITS)))


def _counting_pass(rows: DataFrame) -> DataFrame:
    """Move every row to its place in the stable order of ``digit``."""
    sizes = materialize(rows.groupBy("digit", "block").agg(F.count("*").alias("n")))
    totals = sizes.groupBy("digit").agg(F.sum("n").alias("n"))  # at most 2 ** DIGIT_BITS rows, so one task can add them up
    lower = totals.select("digit", (F.sum("n").over(Window.orderBy("digit")) - F.col("n")).alias("lower"))
    earlier = F.sum("n").over(Window.partitionBy("digit").orderBy("block")) - F.col("n")
    offsets = sizes.withColumn("earlier", earlier).join(F.broadcast(lower), "digit").select("digit", "block", (F.col("lower") + F.col("earlier")).alias("offset"))
    within = F.row_number().over(Window.partitionBy("digit", "block").orderBy("position")) - 1
    moved = rows.withColumn("within", within).join(offsets, ["digit", "block"]).withColumn("position", F.col("offset") + F.col("within"))
    return materialize(moved.drop("digit", "block", "within", "offset"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = 10_000, run: int = 1, seed: int = 2024) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    ``percent`` of the documents with at least ``least_words`` words are drawn:
    those with the highest scores, ties going to the smaller id. They are ranked
    from 1, and all others have no rank. ``doc_id`` must be a whole number; rows
    without one share one noise value and come last among ties, and rows that
    repeat an id are drawn one by one, in any order. Null and empty texts have weight 0.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, run), bucket_counts(target, buckets, run))
    scored = materialize(weigh(docs, gains, run).withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed)))
    drawable = F.col("n_words") >= least_words
    size, highest, lowest_id = scored.where(drawable).agg(F.count("*"), F.max("score"), F.min(F.shiftright("doc_id", 32))).first()
    columns = ["doc_id", "n_features", "weight", "score"]
    keyed = scored.where(drawable).select(
        *columns, (F.lit(highest or 0) - F.col("score")).alias("below"), F.col("doc_id").isNull().cast("long").alias("unnamed"),
        F.coalesce(F.shiftright("doc_id", 32) - F.lit(lowest_id or 0), F.lit(0)).alias("high"),
        F.coalesce(F.col("doc_id").bitwiseAND(F.lit((1 << 32) - 1)), F.lit(0)).alias("low"))
    placed = radix_positions(keyed, ["below", "unnamed", "high", "low"])
    rank = F.when(F.col("position") < size * percent // 100, F.col("position") + 1)
    return placed.select(*columns, rank.alias("rank")).union(scored.where(~drawable).select(*columns, F.lit(None).cast("long")))
