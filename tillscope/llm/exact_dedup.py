"""Exact duplicates through an extendible-hash index kept in shared files.

The index has one entry per distinct text: its hash, digest, largest id and
number of copies. A directory maps the leading bits of the hash to buckets. It
starts with one bucket; while a bucket holds too many entries it is split in two,
and the directory doubles whenever a split needs one more bit. Each bucket is
a range of hashes and is written by the task that owns the range. Entries with
copies are then confirmed on the texts themselves: rows chained under one hash
belong together only if all their bytes agree.

Everything runs as DataFrame expressions. Copies are counted before rows are
shuffled, so a text that makes up a third of the table is one entry like others.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.storage import materialize, table_path

BUCKET_ENTRIES, BROADCAST_KEYS = 1_000_000, 500_000


def split_buckets(entries: dict[int, int], most: int, bits: int) -> list[tuple[int, int, int]]:
    """``(first_slot, last_slot, depth)`` of each bucket, given entries per slot of the ``bits`` leading hash bits.

    A bucket over ``most`` entries splits until it has a single slot.
    """
    total = [0]
    for slot in range(1 << bits):
        total.append(total[-1] + entries.get(slot, 0))
    done, pending = [], [(0, 0)]
    while pending:
        prefix, depth = pending.pop()
        first, end = prefix << (bits - depth), (prefix + 1) << (bits - depth)
        if depth < bits and total[end] - total[first] > most:
            pending += [(2 * prefix + 1, depth + 1), (2 * prefix, depth + 1)]
        else:
            done.append((first, end - 1, depth))
    return done


def directory_bits(entries: int, most: int) -> int:
    """Leading hash bits that the directory may use: enough for 16 slots to each bucket of ``most`` entries."""
    return (entries // most).bit_length() + 4


def build_index(signed: DataFrame, path: str, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Write the index of ``signed`` rows (``doc_id``, ``hash``, ``digest``) to ``path`` and return it."""
    entries = materialize(signed.groupBy("hash", "digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    bits = directory_bits(entries.count(), bucket_entries)
    slot = F.shiftrightunsigned("hash", 64 - bits)
    slots = {r.slot: r.n for r in entries.groupBy(slot.alias("slot")).agg(F.count("*").alias("n")).collect()}  # up to 32 for each full bucket
    buckets = split_buckets(slots, bucket_entries, bits)
    starts = F.lit([first for first, _, _ in buckets])
    bucket = F.size(F.filter(starts, lambda s: s <= slot)) - 1 if len(buckets) > 1 else F.lit(0)
    owned = entries.withColumn("bucket", bucket).repartitionByRange(len(buckets), "bucket")
    owned.write.partitionBy("bucket").parquet(path)
    return signed.sparkSession.read.schema(owned.schema).parquet(path)


def exact_duplicates(docs: DataFrame, index_path: str | None = None, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row of ``docs``.

    Texts are equal if all their bytes are; null counts as empty. Of equal texts
    the row with the largest id is kept (all rows that repeat this id are). Rows
    without an id count in ``group_size`` and are never kept; ``keep_id`` is null
    only if no copy has an id. The index stays at ``index_path``, by default a new
    folder under the session's shared folder.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("hash", F.xxhash64("text"))
    signed = materialize(texts.select("doc_id", "hash", F.unhex(F.sha2("text", 256)).alias("digest")))
    index = build_index(signed, index_path or table_path(spark, "exact_index", uuid.uuid4().hex), bucket_entries)

    repeated = index.where("group_size > 1").select("hash").distinct()
    if repeated.count() <= BROADCAST_KEYS:  # 8 bytes each
        repeated = F.broadcast(repeated)
    chained = texts.join(repeated, "hash", "left_semi").groupBy("hash", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    confirmed = (
        chained.select("hash", F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size")
        .groupBy("hash", "digest").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"), F.count("*").alias("texts"))
        .withColumn("group_size", F.when(F.col("texts") == 1, F.col("group_size")).otherwise(F.raise_error(F.lit("different texts share hash and digest"))))
    )
    alone = index.join(repeated, "hash", "left_anti").select("hash", "digest", "keep_id", "group_size")
    groups = materialize(alone.union(confirmed.drop("texts")))
    return signed.join(groups, ["hash", "digest"]).select(
        "doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def without_copies(docs: DataFrame, copies: DataFrame, text_hash: Column) -> DataFrame:
    """``docs`` without the rows whose id and text are in ``copies`` (id and hash), and with one of the rows that repeat both.

    ``text_hash`` gives the hash of a row's text. Rows without an id stay. The
    texts are shuffled at most once, unless rows repeat both.
    """
    name = "_text"
    while name in docs.columns:
        name += "_"
    marked, key = docs.withColumn(name, text_hash), ["doc_id", name]
    copies = copies.toDF(*key)
    counted = docs.select("doc_id", text_hash.alias(name)).where("doc_id is not null").groupBy(key).agg(F.count("*").alias("rows"))
    repeated = materialize(counted.where("rows > 1").select(key).join(copies, key, "left_anti"))
    if repeated.isEmpty():
        return marked.join(copies, key, "left_anti").select(docs.columns)
    single = marked.join(copies.union(repeated), key, "left_anti")
    return single.select(docs.columns).union(marked.join(repeated, key, "left_semi").dropDuplicates(key).select(docs.columns))


def keep_distinct(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, that with the largest id; rows without an id stay."""
    copies = materialize(exact_duplicates(docs).where("doc_id <> keep_id").select("doc_id", "text_sha256").distinct())
    return without_copies(docs, copies, F.sha2(F.coalesce("text", F.lit("")), 256))
