"""Packing tokenised documents into sequences of fixed length.

Documents are tokenised where they lie. Only a histogram of piece lengths reaches
the driver, at most one number for each length; bin completion turns it into fillings.
Pieces of equal length are interchangeable, so each finds its place from its rank
among them, without any task seeing more than a share of the pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.llm import bin_completion
from tillscope.llm.word_ids import default_path, word_ids
from tillscope.storage import materialize

RANKED_TOGETHER = 250_000


def document_pieces(docs: DataFrame, capacity: int, tokenizer: str, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Each document's ids followed by ``end_id``, cut into pieces of ``capacity``; only the last may be shorter.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if
    asked for, ``ids``. A null or empty text is the end id alone.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            owner, columns, found = [], [], []
            for row, ids in enumerate(word_ids(tokenizer).encode(part.column(1))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), capacity):
                    cut = ids[start : start + capacity]
                    owner.append(row)
                    columns.append((start // capacity, start, len(cut), zlib.crc32(cut.tobytes())))
                    if with_ids:
                        found.append(cut.astype(np.int32))
            piece, start, length, crc = np.array(columns, dtype=np.int64).reshape(-1, 4).T
            out = [part.column(0).take(pa.array(owner, pa.int64())), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)]
            yield pa.RecordBatch.from_arrays(out + [pa.array(found, pa.list_(pa.int32()))] * with_ids, names[: len(out) + with_ids])

    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(batches, schema)


def _places(packing: list[tuple[bin_completion.Filling, int]]) -> np.ndarray:
    """Rows of (length, first rank, first sequence, offset), sorted: where runs of equally long pieces go."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for filling, times in packing:
        offset = 0
        for length in filling:
            rows.append((length, used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + times
            offset += length
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, capacity: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """Place every piece of every document: its columns, ``sequence_id`` and ``offset`` in that sequence.

    Sequences are numbered from 0 without gaps, and pieces fill one from its start.
    Rows that repeat an id, or have none, are packed like others.
    """
    pieces = materialize(document_pieces(docs, capacity, tokenizer or default_path()))
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # one row a length
    places = _places(bin_completion.pack(counts, capacity))

    shares = sum(counts.values()) // RANKED_TOGETHER + 1
    shared = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    before = shared.groupBy("length", "share").agg(F.count("*").alias("n")).select(
        "length", "share", (F.sum("n").over(Window.partitionBy("length").orderBy("share")) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")) - 1
    ranked = shared.withColumn("within", within).join(before, ["length", "share"])
    ranked = ranked.select(*pieces.columns, (F.col("before") + F.col("within")).alias("rank"))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = places[:, 0] << 44 | places[:, 1]
        for part in parts:
            length, rank = (part.column(c).to_numpy() for c in ("length", "rank"))
            row = places[np.searchsorted(at, length << 44 | rank, side="right") - 1]
            out = [*part.columns[:-1], pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])]
            yield pa.RecordBatch.from_arrays(out, [*part.schema.names[:-1], "sequence_id", "offset"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(batches, f"{schema}, sequence_id long, offset long")


def packed_sequences(docs: DataFrame, placed: DataFrame, capacity: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """``sequence_id`` and the ``ids`` of every sequence, for documents with distinct ids placed by ``pack_documents``."""
    pieces = document_pieces(docs, capacity, tokenizer or default_path(), with_ids=True).select("doc_id", "piece", "ids")
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))  # no more than ``capacity`` ids
    found = pieces.join(placed.select("doc_id", "piece", "sequence_id", "offset"), ["doc_id", "piece"])
    return found.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
