"""Incremental loading applies files by arrival, keeps replaced files out and resumes after a stop."""

from __future__ import annotations

import tempfile

from compare import diff_rows
from till_rows import UPLOADS, pos_lines, uploads

from tillscope.plans.loading import finish_load, load_uploads, loaded_lines, write_load
from tillscope.sources.tables import clean_lines

SECOND = UPLOADS[1][1]


def rows(df):
    return [tuple(r) for r in df.collect()]


def ids(df):
    return sorted(r.line_id for r in df.collect())


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_full_load_equals_current_lines(spark):
    state = fresh()
    assert load_uploads(spark, pos_lines(spark), uploads(spark), state) == 4
    got = loaded_lines(spark, state)
    want = clean_lines(pos_lines(spark), uploads(spark))
    assert got.columns == want.columns
    assert diff_rows(rows(got), rows(want)) == []
    assert {r.nett_sales for r in got.where("line_id = 1").collect()} == {120.0}
    assert got.where("line_id = 3").count() == 2


def test_stopped_load_resumes_without_repeats(spark):
    state = fresh()
    assert load_uploads(spark, pos_lines(spark), uploads(spark), state, until=SECOND) == 2
    assert ids(loaded_lines(spark, state)) == [1, 2, 3, 3]
    write_load(pos_lines(spark), uploads(spark), state)  # stopped before it was finished
    assert ids(loaded_lines(spark, state)) == [1, 2, 3, 3]
    assert load_uploads(spark, pos_lines(spark), uploads(spark), state) == 2
    assert load_uploads(spark, pos_lines(spark), uploads(spark), state) == 0
    want = clean_lines(pos_lines(spark), uploads(spark))
    assert diff_rows(rows(loaded_lines(spark, state)), rows(want)) == []


def test_table_as_of_each_file(spark):
    state = fresh()
    load_uploads(spark, pos_lines(spark), uploads(spark), state)
    as_of = [ids(loaded_lines(spark, state, at, upload)) for upload, at, *_ in UPLOADS]
    assert as_of == [[1, 2], [1, 2, 3, 3], [1, 3, 3], [1, 3, 3, 5, 6]]


def test_replaced_file_that_arrives_last_stays_out(spark):
    state = fresh()
    late = uploads(spark).selectExpr(
        "upload_id", "if(upload_id = 1, timestamp_ntz'2025-01-01', uploaded_at) uploaded_at", "replaces_upload_id")
    assert load_uploads(spark, pos_lines(spark), late, state, until=UPLOADS[3][1]) == 3
    assert load_uploads(spark, pos_lines(spark), late, state) == 1
    assert ids(loaded_lines(spark, state)) == [1, 3, 3, 5, 6]


def test_unlisted_files_count_and_undated_rows_give_an_empty_table(spark):
    state = fresh()
    assert load_uploads(spark, pos_lines(spark), uploads(spark).where("upload_id <> 4"), state) == 4
    assert ids(loaded_lines(spark, state)) == [1, 3, 3, 5, 6]
    state = fresh()
    assert load_uploads(spark, pos_lines(spark).where("sales_date is null"), uploads(spark), state) == 0
    assert loaded_lines(spark, state).count() == 0
