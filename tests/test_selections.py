"""Dashboards answered from stored day tables equal the analyses run on the selected lines."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from compare import diff_rows
from fixtures import twelve_lines
from pyspark.sql import functions as F

from tillscope import operators as op
from tillscope.operators.day_facts import bill_totals_of_days, open_day_facts, store_day_facts
from tillscope.plans.export_dashboards import ALL_BRANCHES, selection_dashboards
from tillscope.sources.tables import current_lines

RANGES = [("2023-11-10", "2024-12-09"), ("2024-03-15", "2024-06-14")]


def _folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_a_bill_on_two_days_counts_once_and_answers_need_no_lines(spark):
    # Made-up lines: the first bill gets a line more on the next day.
    folder = _folder()
    lines = twelve_lines(spark)
    late = lines.where("line_id = 1").selectExpr(
        "* except (sales_date)", "sales_date + interval 1 day as sales_date").select(*lines.columns)
    lines.unionByName(late).write.parquet(f"{folder}/lines")
    store_day_facts(spark.read.parquet(f"{folder}/lines"), f"{folder}/facts")
    facts = open_day_facts(spark, f"{folder}/facts")
    ranges = [("2024-01-05", "2024-01-06"), ("2024-01-06", "2024-01-06"), ("2024-01-05", "2024-01-06"), ("2030-01-01", "2030-12-31")]
    got = selection_dashboards(facts, f"{folder}/answer", ranges, branches=["A"])
    bills = {(r.first_day, r.last_day, r.selection): r.value
             for r in got.where("analysis = 'monthly_sales' and measure = 'bills'").collect()}
    first, second = dt.date(2024, 1, 5), dt.date(2024, 1, 6)
    assert bills == {(a, second, s): 1.0 for a in (first, second) for s in (ALL_BRANCHES, "A")}
    assert not any(f"{folder}/lines" in file for table in (facts.bills, facts.items, facts.service) for file in table.inputFiles())


def test_only_bills_with_several_rows_are_compared(spark):
    # Made-up lines: the bill of line 1 gets a line more on the next day, and line 2 comes twice, once without a bill number.
    lines = twelve_lines(spark)
    late = lines.where("line_id = 1").withColumn("sales_date", F.expr("sales_date + interval 1 day"))
    unnumbered = lines.where("line_id = 2").withColumn("bill_number", F.lit(None).cast("string"))
    lines = lines.unionByName(late).unionByName(unnumbered)
    facts = store_day_facts(lines, f"{_folder()}/facts")
    for table in (facts.bills, facts.service):
        bills = [r.bill_number for r in table.collect()]
        marked = [r.bill_number for r in table.where("sole_row").collect()]
        assert sorted(marked) == sorted(b for b in bills if b is not None and bills.count(b) == 1)
        assert 0 < len(marked) < len(bills)
    for ours, theirs in ((op.monthly_sales(facts.bills), op.monthly_sales(lines)),
                         (op.waiter_performance(facts.bills, ["branch"]), op.waiter_performance(lines, ["branch"])),
                         (bill_totals_of_days(facts.bills), op.bill_totals(lines))):
        assert diff_rows([tuple(r) for r in ours.collect()], [tuple(r) for r in theirs.collect()]) == []


def test_a_range_is_needed(spark):
    facts = store_day_facts(twelve_lines(spark), f"{_folder()}/facts")
    with pytest.raises(ValueError, match="date range"):
        selection_dashboards(facts, f"{_folder()}/answer", [])
