"""Token ids in binary shards, in a shuffled order that never needs to be stored.

Documents are tokenised and cut into sequences of fixed length. A keyed Feistel network
permutes the sequence numbers: sequence ``i`` goes to slot ``permute(i)``. The network
works on a power of four, and a result past the last sequence is permuted again until
it is not. Slots are dealt out in ranges, one file each, and every sequence takes the
same number of bytes, so a reader can start or resume at any slot by seeking to it.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.word_ids import default_path, word_ids
from tillscope.storage import filesystem

ROUNDS, PAD, READ_BYTES = 4, 0, 1 << 24


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slots in ``[0, size)`` of distinct ``numbers`` in ``[0, size)``; distinct again."""
    half = max(1, -(-(size - 1).bit_length() // 2)) if size > 1 else 1
    mask = np.uint64((1 << half) - 1)
    out = np.asarray(numbers, dtype=np.uint64).copy()
    walking = np.ones(len(out), dtype=bool)
    while walking.any():
        left, right = out[walking] >> np.uint64(half), out[walking] & mask
        for k in range(ROUNDS):
            mixed = (right + np.uint64((key * 4 + k) * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[walking] = left << np.uint64(half) | right
        walking = out >= size
    return out.astype(np.int64)


def _sequences(parts: Iterator[pa.RecordBatch], length: int, tokenizer: str, end_id: int, form: str) -> Iterator[tuple[np.ndarray, list]]:
    """The sequences of one partition with the ids of the documents in each; the last is padded."""
    ids, owners, size = [], [], 0
    for part in parts:
        for doc, found in zip(part.column(0).to_pylist(), word_ids(tokenizer).encode(part.column(1)), strict=True):
            found = np.append(found, np.uint32(end_id)).astype(form)
            while size + len(found) >= length:
                cut = length - size
                yield np.concatenate([*ids, found[:cut]]), [*owners, doc]
                ids, owners, size, found = [], [], 0, found[cut:]
            if len(found):
                ids, owners, size = [*ids, found], [*owners, doc], size + len(found)
    if size:
        yield np.concatenate([*ids, np.full(length - size, PAD, form)]), owners


def write_shards(docs: DataFrame, path: str, length: int = 2048, per_shard: int = 16_384, key: int = 1, tokenizer: str | None = None, end_id: int = 0) -> DataFrame:
    """Write ``docs`` as unsigned ids to new files under ``path`` and return the manifest.

    Ids take 16 bits, or 32 if the vocabulary or ``end_id`` needs them. The manifest has
    ``slot``, ``shard``, ``offset`` and ``size`` in bytes, ``crc32`` and ``doc_ids``.
    Every document is followed by ``end_id``, and a null text is that alone. The
    partitions of ``docs`` are read twice, first to count, so ``docs`` should be a stored table; a task
    fails if its partition has changed. A task that runs again writes the same bytes.
    """
    tokenizer = tokenizer or default_path()
    form = "<u2" if max(word_ids(tokenizer).largest, end_id) < 1 << 16 else "<u4"
    size = length * np.dtype(form).itemsize
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = sum(word_ids(tokenizer).count(part.column(1)) + part.num_rows for part in parts)
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "n": [-(-ids // length)]})

    counts = dict(sorted((r.part, r.n) for r in docs.mapInArrow(count, "part long, n long").collect()))  # one row a partition
    starts, total = {}, 0
    for part, n in counts.items():
        starts[part], total = total, total + n

    def number(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done = TaskContext.get().partitionId(), 0
        held: list[tuple[bytes, list]] = []

        def batch() -> pa.RecordBatch:
            slots = permute(starts[part] + done + np.arange(len(held)), total, key)
            return pa.RecordBatch.from_arrays([
                pa.array(slots), pa.array([b for b, _ in held], pa.binary()), pa.array([d for _, d in held])], ["slot", "ids", "doc_ids"])

        for ids, owners in _sequences(parts, length, tokenizer, end_id, form):
            held.append((ids.tobytes(), owners))
            if len(held) == 512:
                yield batch()
                done, held = done + len(held), []
        if held:
            yield batch()
        if done + len(held) != counts.get(part, 0):
            raise ValueError("the documents changed between two readings")

    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = filesystem(path)
        shard = TaskContext.get().partitionId()
        name, temporary, stream = f"{root}/ids-{shard:06d}.bin", f"{root}/.{uuid.uuid4().hex}", None
        for part in parts:
            if stream is None and part.num_rows:
                files.create_dir(root, recursive=True)
                stream = files.open_output_stream(temporary)
            slots, ids = part.column(0).to_numpy(), part.column(1).to_pylist()
            stream.write(b"".join(ids))
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array(slots // per_shard), pa.array(slots % per_shard * size), pa.array(np.full(len(slots), size)),
                pa.array([zlib.crc32(b) for b in ids], pa.int64()), part.column(2)], ["slot", "shard", "offset", "size", "crc32", "doc_ids"])
        if stream is not None:
            stream.close()
            files.move(temporary, name)

    dealt = docs.mapInArrow(number, f"slot long, ids binary, doc_ids array<{kind}>")
    dealt = dealt.repartitionById(max(1, -(-total // per_shard)), F.floor(F.col("slot") / per_shard).cast("int")).sortWithinPartitions("slot")
    written = dealt.mapInArrow(write, f"slot long, shard long, offset long, size long, crc32 long, doc_ids array<{kind}>")
    written.write.parquet(f"{path}/manifest")
    return docs.sparkSession.read.parquet(f"{path}/manifest")


def read_shards(spark: SparkSession, path: str, first_slot: int = 0, length: int = 2048) -> DataFrame:
    """``slot`` and ``ids`` of all sequences from ``first_slot`` on; only those bytes of a file are read, in order.

    Neighbouring sequences are read together, up to ``READ_BYTES`` at a time.
    """
    manifest = spark.read.parquet(f"{path}/manifest").where(F.col("slot") >= first_slot).select("slot", "shard", "offset", "size")

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = filesystem(path)
        for part in parts:
            slots, shards, offsets, sizes = (c.to_numpy() for c in part.columns)
            begins = np.flatnonzero(np.concatenate(([True], (np.diff(shards) != 0) | (np.diff(offsets) != sizes[:-1]))))
            for first, end in zip(begins.tolist(), [*begins[1:].tolist(), len(slots)], strict=True):
                size = int(sizes[first])
                with files.open_input_file(f"{root}/ids-{shards[first]:06d}.bin") as f:
                    for at in range(first, end, max(1, READ_BYTES // size)):
                        stop = min(end, at + max(1, READ_BYTES // size))
                        data = np.frombuffer(f.read_at((stop - at) * size, int(offsets[at])), f"<u{size // length}")
                        ids = pa.FixedSizeListArray.from_arrays(pa.array(data.astype(np.int32)), length).cast(pa.list_(pa.int32()))
                        yield pa.RecordBatch.from_arrays([pa.array(slots[at:stop]), ids], ["slot", "ids"])

    return manifest.mapInArrow(batches, "slot long, ids array<int>")
