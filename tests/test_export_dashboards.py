"""One job from a text export to stored dashboards, with a selection and without optional columns."""

from __future__ import annotations

import tempfile

from tillscope import operators as op
from tillscope.plans.dashboard import branch_summaries
from tillscope.plans.export_dashboards import ALL_BRANCHES, export_dashboards
from tillscope.sources.tables import current_lines

COLUMNS = ["Day", "Branch", "Bill Number", "Nett Sales", "Menu", "Qty"]
# Made-up lines of two branches; the last one has no valid date.
LINES = [("2024-01-05", "A", "B1", "100", "Rice", "2"), ("2024-02-05", "A", "B2", "40", "Tea", "4"),
         ("2024-03-05", "A", "B3", "60", "Soup", "1"), ("2024-03-06", "B", "B4", "10", "Cake", "1"),
         ("2023-03-06", "B", "B5", "10", "Tea", "1"), ("soon", "B", "B6", "10", "Tea", "1")]


def test_export_without_optional_columns(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    export = spark.createDataFrame(LINES, COLUMNS)
    got = export_dashboards(export, out, mapping={"sales_date": "Day"}, formats=["yyyy-MM-dd"], start="2024-01-01")
    sales = {(r.selection, r.item): r.value for r in got.where("analysis = 'monthly_sales' and measure = 'sales'").collect()}
    assert sales == {(ALL_BRANCHES, "2024-01-01"): 100.0, (ALL_BRANCHES, "2024-02-01"): 40.0,
                     (ALL_BRANCHES, "2024-03-01"): 70.0, ("A", "2024-01-01"): 100.0, ("A", "2024-02-01"): 40.0,
                     ("A", "2024-03-01"): 60.0, ("B", "2024-03-01"): 10.0}
    assert {r.analysis for r in got.select("analysis").distinct().collect()} == {
        "monthly_sales", "menu_quadrants", "executive_summary"}
    assert [r["Bill Number"] for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["B6"]
    advice = {r.action for r in spark.read.parquet(f"{out}/all/recommendations").collect()}
    assert advice <= {"promote_star", "reprice_workhorse"}
    skipped = {(r.analysis, r.missing_column) for r in spark.read.parquet(f"{out}/all/skipped_analyses").collect()}
    assert ("channel_performance", "visit_purpose") in skipped and ("city_performance", "city") in skipped


def test_summaries_do_not_depend_on_columns_they_skip(spark, tables_root):
    lines = current_lines(spark, f"{tables_root}/odd")
    few = lines.select("sales_date", "branch", "bill_number", "nett_sales", "menu", "qty")
    got = branch_summaries(few, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out").collect()
    full = {r.branch: r for r in op.executive_summary(lines, ["branch"]).collect()}
    assert len(got) == len(full) > 0
    for row in got:
        want = full[row.branch]
        menu = [(a, s) for a, s in zip(want.actions, want.subjects) if a in ("promote_star", "reprice_workhorse")]
        assert list(zip(row.actions, row.subjects)) == menu
        assert (row.score, row.status, row.driver, row.sales_trend) == (
            want.score, want.status, want.driver, want.sales_trend)
