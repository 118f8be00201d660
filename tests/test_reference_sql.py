"""Every job with a reference formulation returns what the SQL returns in DuckDB."""

from __future__ import annotations

import pytest
from compare import diff_rows, duck_rows

from tillscope.plans import jobs
from tillscope.plans.reference_sql import BY_JOB

# Jobs that write tables are covered on the small folders only, to keep the run short.
FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_matches_reference_sql(spark, tables_root, folder, name):
    data = f"{tables_root}/{folder}"
    columns, want = duck_rows(data, BY_JOB[name])
    df = getattr(jobs, name)(spark, data)
    assert df.columns == columns
    got = [tuple(r) for r in df.collect()]
    assert diff_rows(got, want) == []
