"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its result is written
before the next one reads it, so a lost executor costs part of one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillscope.llm import decontamination, exact_dedup, packing, quality, simhash
from tillscope.llm.labelled import fold
from tillscope.llm.queries import GOOD
from tillscope.sources.tables import read_table
from tillscope.storage import table_path


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = read_table(spark, sf_dir, "labels").where(fold(4) != 2)  # the rest stays unseen, to judge the stage by
    model = quality.train(read_table(spark, sf_dir, "documents"), labels)
    return quality.keep_good(docs, model, GOOD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return exact_dedup.keep_distinct(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one(docs, shingle=3, radius=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place what is left in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, capacity=2048)


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_exact_copies),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is kept in the session's shared folder."""
    out, docs = uuid.uuid4().hex, read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        path = table_path(spark, "corpus", out, str(k))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
