"""The Feather source reads every file of a folder exactly and names unreadable files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.ipc as ipc
import pytest

from tillscope.sources import feather as source
from tillscope.sources.feather import read_feather


def write_export(path: str, start: int, rows: int, batch: int) -> None:
    # Made-up export rows: dictionary text, nanosecond timestamps, nulls and NaN.
    ids = list(range(start, start + rows))
    branch = pa.array([None if i % 7 == 0 else f"Branch {i % 3}" for i in ids]).dictionary_encode()
    sold = pa.array([dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i) for i in ids], pa.timestamp("ns"))
    sales = pa.array([float("nan") if i % 11 == 0 else i * 1.5 for i in ids])
    qty = pa.array(ids, pa.uint32())
    table = pa.table({"line_id": ids, "branch": branch, "sales_date": sold, "nett_sales": sales, "qty": qty})
    with ipc.new_file(path, table.schema) as writer:
        writer.write_table(table, max_chunksize=batch)


def test_reads_all_files_split_by_batch(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_export(os.path.join(folder, "a.feather"), 0, 100, 10)
    write_export(os.path.join(folder, "b.feather"), 100, 35, 7)
    df = read_feather(spark, folder, target_bytes=1)
    assert df.rdd.getNumPartitions() == 15
    assert dict((f.name, f.dataType.simpleString()) for f in df.schema.fields) == {
        "line_id": "bigint", "branch": "string", "sales_date": "timestamp_ntz", "nett_sales": "double",
        "qty": "bigint"}
    got = sorted(df.collect(), key=lambda r: r.line_id)
    assert len(got) == 135 and [r.line_id for r in got] == list(range(135))
    assert got[7].branch is None and got[8].branch == "Branch 2"
    assert got[22].nett_sales != got[22].nett_sales  # NaN kept
    assert got[61].sales_date == dt.datetime(2024, 1, 1, 1, 1)


def test_unreadable_file_is_named(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_export(os.path.join(folder, "a.feather"), 0, 10, 5)
    with open(os.path.join(folder, "broken.feather"), "w") as f:
        f.write("not an arrow file")
    with pytest.raises(Exception, match="broken.feather"):
        read_feather(spark, folder).collect()


def test_legacy_feather_files_are_read_whole(spark):
    import pyarrow.feather as feather

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up rows in the older Feather layout, which has no record batches.
    table = pa.table({"line_id": list(range(20)), "menu": [f"item {i % 4}" for i in range(20)]})
    feather.write_feather(table, os.path.join(folder, "old.feather"), version=1)
    write_export(os.path.join(folder, "new.feather"), 100, 10, 5)
    old = read_feather(spark, os.path.join(folder, "old.feather"))
    assert sorted(r.line_id for r in old.collect()) == list(range(20))
    assert {r.menu for r in old.collect()} == {"item 0", "item 1", "item 2", "item 3"}


def write_table(folder: str, name: str, columns: dict) -> None:
    table = pa.table(columns)
    with ipc.new_file(os.path.join(folder, name), table.schema) as writer:
        writer.write_table(table)


def test_files_are_matched_by_column_name(spark):
    # Made-up exports that differ in column order, number type and columns.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_table(folder, "a.feather", {"id": [1, 2], "qty": [10, 20], "note": pa.nulls(2)})
    write_table(folder, "b.feather", {"qty": [1.5, None], "id": [3, 4]})
    write_table(folder, "c.feather", {"note": ["late"], "id": [5], "qty": pa.array([7], pa.uint16())})
    df = read_feather(spark, folder)
    assert dict(df.dtypes) == {"id": "bigint", "qty": "double", "note": "string"}
    assert sorted(map(tuple, df.collect())) == [
        (1, 10.0, None), (2, 20.0, None), (3, 1.5, None), (4, None, None), (5, 7.0, "late")]
    chosen = read_feather(spark, folder, columns=["note", "id"])
    assert chosen.columns == ["note", "id"] and chosen.where("note is not null").first().id == 5


def test_values_that_do_not_fit_name_the_file(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_table(folder, "large.feather", {"id": pa.array([2**63 + 5], pa.uint64())})
    with pytest.raises(Exception, match="large.feather"):
        read_feather(spark, folder).collect()
    write_table(folder, "text.feather", {"id": ["x"]})
    with pytest.raises(Exception, match="column id of .*text.feather"):
        read_feather(spark, folder).collect()


def test_only_chosen_columns_are_read(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "wide.feather")
    write_table(folder, "wide.feather", {"id": list(range(5000)), **{f"note{k}": [f"{k} {i} text" for i in range(5000)] for k in range(20)}})

    class Counted:
        """A file that counts the bytes read from it."""

        def __init__(self, inner):
            self.inner, self.read_bytes = inner, 0

        def read(self, n=-1):
            data = self.inner.read(n)
            self.read_bytes += len(data)
            return data

        def __getattr__(self, name):
            return getattr(self.inner, name)

    counted = Counted(open(path, "rb"))
    monkeypatch.setattr(source, "_open", lambda _: pa.PythonFile(counted, mode="r"))
    reader = source.FeatherReader([path], pa.schema([("id", pa.int64())]), 1)
    [batch] = reader.read(source.FeatherSlice(path, 0, 1))
    assert batch.column(0).to_pylist() == list(range(5000))
    assert counted.read_bytes < 80_000 < os.path.getsize(path) / 10


def test_chosen_columns_of_old_and_new_files(spark):
    import pyarrow.feather as feather

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feather.write_feather(pa.table({"menu": ["a", "b"], "id": [1, 2]}), os.path.join(folder, "old.feather"), version=1)
    write_table(folder, "new.feather", {"id": [3], "branch": ["x"]})
    assert sorted(map(tuple, read_feather(spark, folder, columns=["id"]).collect())) == [(1,), (2,), (3,)]
    assert sorted(r.branch or "" for r in read_feather(spark, folder, columns=["branch"]).collect()) == ["", "", "x"]


def test_small_files_share_a_task(spark):
    import pickle

    from tillscope.sources import feather as source

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for k in range(40):
        write_table(folder, f"{k:02d}.feather", {"id": [2 * k, 2 * k + 1]})
    files, schema = source.list_feather_files(folder), pa.schema([("id", pa.int64())])
    reader = source.FeatherReader(files, schema, source.DEFAULT_TARGET_BYTES)
    [part] = reader.partitions()
    assert [i for batch in reader.read(part) for i in batch.column(0).to_pylist()] == list(range(80))
    assert len(pickle.dumps(reader)) == len(pickle.dumps(source.FeatherReader(files[:1], schema, source.DEFAULT_TARGET_BYTES)))
    assert sorted(r.id for r in read_feather(spark, folder).collect()) == list(range(80))
