"""Corpus jobs over a folder of tables; each takes (spark, data_dir) and returns one DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm import alignment, decontamination, exact_dedup, packing, quality, resampling, secrets, simhash, toxicity, training_order, warc
from tillscope.llm import personal_data as personal_data_finder
from tillscope.llm.labelled import fold
from tillscope.sources.tables import read_table
from tillscope.storage import materialize, table_path

GOOD = 0.7


def _judged(docs: DataFrame, labels: DataFrame, method, folds: int, held_out: int, threshold: float) -> DataFrame:
    model = method.train(docs, labels.where(fold(folds) != held_out))
    return method.score(docs, model).select(
        "doc_id", (fold(folds) == held_out).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxic probability of every document; a fifth of the labels is held out from training."""
    return _judged(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), toxicity, 5, 0, 0.5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is good text; a quarter of the labels is held out from training."""
    return _judged(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), quality, 4, 2, GOOD)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, radius=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which row with the same text stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and where it lies."""
    return decontamination.find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in training sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), capacity=2048)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document; the counts and the digest cover the known formats, ``spans`` also what contexts revealed."""
    found = personal_data_finder.find_personal_data(read_table(spark, data_dir, "documents"))
    kind = lambda s: F.element_at(F.lit(list(personal_data_finder.KINDS)), s["kind"] + 1)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")
    kinds = F.transform("known", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, (lambda k: lambda x: x == k)(k))).cast("long").alias(f"n_{name}") for k, name in enumerate(personal_data_finder.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("known"), 256).alias("base_sha256"), listed(F.array_sort(F.concat("known", "learned"))).alias("spans"))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled binary sequences under the session's shared folder; returns where each one lies."""
    return training_order.write_shards(read_table(spark, data_dir, "documents"), table_path(spark, "training", uuid.uuid4().hex))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in all documents; values are given as digests only."""
    found = materialize(secrets.findings(read_table(spark, data_dir, "documents"), "source"))
    judged = secrets.judge(found, secrets.settled(found))
    return judged.select("doc_id", "position", "offset", F.sha2("value", 256).alias("value_sha256"), "score", (F.col("score") >= 0.5).alias("secret"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the tokens of two vocabularies line up in every document; the groups themselves are given as a digest."""
    aligned = alignment.align(read_table(spark, data_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = aligned.select("doc_id", "n_a", "n_b", F.size(F.split("groups", ";")).alias("n_groups"), digest.alias("groups_sha256"), "links")
    found = alignment.agreement(aligned.withColumn("n_groups", F.when(F.col("n_a") > 0, F.col("n_groups")).otherwise(0).cast("long")))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives under the session's shared folder and read back what each page's record says."""
    path = table_path(spark, "warc", uuid.uuid4().hex)
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    page = lambda column: F.regexp_extract(column, "^<urn:page:(.*)>$", 1).cast("long")
    records = warc.read_archives(spark, path).where(F.col("record_type").isin("response", "revisit"))
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those whose words look most like the benchmark's being the likeliest."""
    return resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
