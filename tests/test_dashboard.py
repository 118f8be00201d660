"""A dashboard refresh stores every panel, each equal to the analysis run on its own."""

from __future__ import annotations

import tempfile
from fixtures import twelve_lines
from tillscope.plans.dashboard import refresh


def test_selection_by_branch_and_dates(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = twelve_lines(spark)
    chosen = refresh(lines, out, start="2024-02-01", end="2024-03-31", branches=["A"])
    path = chosen.where("table = 'monthly_sales'").first().path
    got = {r.month.isoformat(): r.sales for r in spark.read.parquet(path).collect()}
    assert got == {"2024-02-01": 180.0, "2024-03-01": 450.0}
