"""Streaming results equal the batch results, across restarts and replacement files."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from compare import diff_rows
from till_rows import UPLOADS, pos_lines, uploads

from tillscope import operators as op
from tillscope.sources.tables import clean_lines
from tillscope.streaming import till_files

SALES = till_files.BRANCH_MONTHLY_SALES


def land(spark, folder, upload_ids):
    """Write the made-up rows of each upload as one file, stamped with its arrival time."""
    table = pa.Table.from_pandas(pos_lines(spark).toPandas(), preserve_index=False)
    arrival = {u[0]: u[1].timestamp() for u in UPLOADS}
    schema = pos_lines(spark).schema
    for uid in upload_ids:
        part = table.filter(pa.compute.equal(table["upload_id"], uid))
        path = os.path.join(folder, f"upload-{uid:04d}.parquet")
        pq.write_table(part.cast(pa.schema([(f.name, part.schema.field(f.name).type) for f in schema])), path,
                       coerce_timestamps="us")
        os.utime(path, (arrival[uid], arrival[uid]))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_stream_survives_restart_and_replacement(spark):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = pos_lines(spark).schema
    land(spark, landing, [1, 2])
    received = lambda: uploads(spark).where("upload_id <= 2")  # the replacing file has not been received yet
    first = till_files.keep_current(spark, till_files.BRANCH_MONTHLY_SALES, landing, received, state,
                                    schema=schema, files_per_trigger=1)
    assert {(r.branch, str(r.month)): r.sales for r in first.collect()} == {
        ("A", "2024-01-01"): 150.0, ("B", "2024-02-01"): 140.0}
    land(spark, landing, [3, 4])
    final = till_files.keep_current(spark, till_files.BRANCH_MONTHLY_SALES, landing, lambda: uploads(spark), state,
                                    schema=schema, files_per_trigger=1)
    want = op.monthly_sales(clean_lines(pos_lines(spark), uploads(spark)), ["branch"])
    assert diff_rows(rows(final), rows(want.select(*final.columns))) == []
    assert {(r.branch, str(r.month)): (r.sales, r.bills) for r in final.collect()}[("A", "2024-01-01")] == (120.0, 1)


def test_hourly_stream_equals_batch(spark):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land(spark, landing, [1, 2, 3, 4])
    got = till_files.keep_current(spark, till_files.HOURLY_SERVICE, landing, lambda: uploads(spark), state,
                                  schema=pos_lines(spark).schema, files_per_trigger=2)
    want = op.hourly_service(clean_lines(pos_lines(spark), uploads(spark)))
    assert got.columns == want.columns
    assert diff_rows(rows(got), rows(want)) == []


def apply(spark, state, partitions=None):
    till_files.start_applying(spark, SALES, state, pos_lines(spark).schema, partitions).awaitTermination()
    return till_files.current_result(spark, SALES, state, partitions)


def test_replayed_batches_count_once(spark):
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines, ups = pos_lines(spark), uploads(spark)
    batches = [lines.where(f"upload_id in {ids}") for ids in ("(1, 2)", "(3)", "(4)")]
    for batch_id, batch in enumerate(batches):
        till_files.record_changes(SALES, lambda: ups.where("upload_id < 3" if batch_id == 0 else "true"), state, batch, batch_id)
        if batch_id == 1:
            apply(spark, state)  # the first try has been applied when the batch is replayed
        till_files.record_changes(SALES, lambda: ups, state, batch, batch_id)
    want = op.monthly_sales(clean_lines(lines, ups), ["branch"])
    for partitions in (None, 3):  # the second starts afresh from the recorded changes
        got = apply(spark, state, partitions)
        assert diff_rows(rows(got), rows(want.select(*got.columns))) == []


def test_replacement_registered_later_withdraws_the_file(spark):
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = pos_lines(spark)
    registered = [uploads(spark).where("upload_id < 3"), uploads(spark)]
    for batch_id, ids in enumerate(("(1, 2)", "(4)")):  # the replacing file itself has not landed yet
        till_files.record_changes(SALES, lambda: registered[batch_id], state, lines.where(f"upload_id in {ids}"), batch_id)
    assert {(r.branch, str(r.month)) for r in apply(spark, state).collect()} == {
        ("A", "2023-11-01"), ("B", "2024-02-01"), ("C", "2024-03-01")}


def test_a_batch_reads_no_history(spark):
    """Changes of batches that brought no withdrawn upload are spoilt, so reading them would fail."""
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines, known = pos_lines(spark), lambda: uploads(spark).where("upload_id <= 2")
    for batch_id, upload in enumerate((1, 2)):
        till_files.record_changes(SALES, known, state, lines.where(f"upload_id = {upload}"), batch_id)
    apply(spark, state)
    for name in glob.glob(f"{state}/changes/batch_id=1/*.parquet"):
        with open(name, "r+b") as file:
            file.write(b"spoilt")
            file.truncate()
    till_files.record_changes(SALES, lambda: uploads(spark), state, lines.where("upload_id in (3, 4)"), 2)
    got = apply(spark, state)
    want = op.monthly_sales(clean_lines(lines, uploads(spark)), ["branch"])
    assert diff_rows(rows(got), rows(want.select(*got.columns))) == []


def test_a_backlog_of_small_files_is_one_batch(spark):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land(spark, landing, [2])
    line = pq.read_table(glob.glob(f"{landing}/*.parquet")[0]).slice(0, 1)
    for upload in range(100, 200):  # made-up uploads of one line each
        row = line.set_column(line.schema.get_field_index("upload_id"), "upload_id", pa.array([upload], pa.int64()))
        pq.write_table(row, f"{landing}/upload-{upload}.parquet")
    till_files.start_recording(spark, SALES, landing, lambda: uploads(spark), state, pos_lines(spark).schema).awaitTermination()
    assert os.listdir(f"{state}/changes") == ["batch_id=0"]
    assert [(r.branch, r.sales, r.bills) for r in apply(spark, state).collect()] == [("B", 7140.0, 1)]


def test_a_batch_reads_its_till_files_once(spark):
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines, read = pos_lines(spark).where("upload_id <= 2").coalesce(1), spark.sparkContext.accumulator(0)

    def count(parts):
        for part in parts:
            read.add(part.num_rows)
            yield part

    till_files.record_changes(SALES, lambda: uploads(spark).where("upload_id <= 2"), state, lines.mapInArrow(count, lines.schema), 0)
    assert read.value == lines.count()
    assert {(r.branch, str(r.month)): r.sales for r in apply(spark, state).collect()} == {("A", "2024-01-01"): 150.0, ("B", "2024-02-01"): 140.0}
