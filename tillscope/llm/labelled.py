"""Bounded samples of labelled documents for training a classifier on the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The fold of a document: CRC-32 of its ``doc_id`` written as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, rows: int, summary: Callable[[pa.Array], pa.Array], kind: str
) -> tuple[pa.Array, list[int], float]:
    """Summaries and 0/1 labels of at most ``rows`` documents, half of them from each class, and the share of ones in all labels.

    ``labels`` holds ``doc_id`` and the column ``label``; rows with a null in
    either are ignored. ``summary`` turns whole texts into what a model learns from, of the
    Spark type ``kind``, in the tasks that read them, so long texts do not reach the driver.
    The choice depends only on the ids: the same rows give the same sample.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            yield pa.RecordBatch.from_arrays([part.column(0), summary(part.column(1)), part.column(2)], ["doc_id", "summary", "_label"])

    known = labels.select("doc_id", F.col(label).cast("int").alias("_label")).dropna()
    order = F.xxhash64(F.col("doc_id").cast("string")), "doc_id"
    picked = [known.where(F.col("_label") == k).orderBy(*order).limit(rows // 2) for k in (0, 1)]
    chosen = F.broadcast(picked[0].union(picked[1]))  # at most ``rows`` pairs of numbers
    found = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", "_label")
    id_kind = found.schema["doc_id"].dataType.simpleString()
    table = found.mapInArrow(batches, f"doc_id {id_kind}, summary {kind}, _label int").toArrow().sort_by([("doc_id", "ascending"), ("_label", "ascending")])
    share = known.agg(F.avg("_label")).first()[0]
    return table.column("summary").combine_chunks(), table.column("_label").to_pylist(), 0.5 if share is None else share
