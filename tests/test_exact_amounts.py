"""Comparisons of equal amounts do not depend on fractions or on the order of rows."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from tillscope import operators as op
from tillscope.functions.columns import ratio, total


def test_equal_items_are_all_dogs(spark):
    lines = spark.createDataFrame([(f"item{k}", 0.1, 0.1) for k in range(10)] + [("item0", 0.2, 0.2), ("item0", -0.2, -0.2)], "menu string, qty double, nett_sales double")
    assert {(r.quadrant, r.mean_sales) for r in op.menu_quadrants(lines).collect()} == {("dog", 0.1)}


def test_equal_months_are_constant_in_any_row_order(spark):
    rows = []
    for month, amounts in enumerate(itertools.permutations([0.1, 0.2, 0.3, 0.7]), 1):
        if month <= 12:
            # the last months have three times the bills and sales: the same order value
            rows += [(dt.datetime(2024, month, 1), f"{month}-{k}-{n}", x) for n, x in enumerate(amounts) for k in range(1 if month < 9 else 3)]
    lines = spark.createDataFrame(rows, "sales_date timestamp, bill_number string, nett_sales double").coalesce(1)
    status = {r.metric: r.status for r in op.trend_test(op.monthly_sales(lines)).collect()}
    assert status["aov"] == "constant" and status["sales"] != "constant"
    first = op.monthly_sales(lines.where("sales_date < '2024-09-01'"))
    assert {r.status for r in op.trend_test(first).collect()} == {"constant"}
    assert {r.momentum for r in op.momentum(first).collect()} == {None}


def test_totals_and_ratios(spark):
    sums = lambda values: spark.createDataFrame([(v,) for v in values], "x double").agg(total("x")).first()[0]
    assert sums([0.1] * 10) == 1.0 and sums([-0.3, 0.1, 0.2]) == 0.0 and sums([None]) is None and sums([]) is None
    assert sums([1e13, 1.5, None]) == 1e13 + 1.5 and sums([1e300]) == 1e300 and sums([123456789012.25, 0.5]) == 123456789012.75
    one = spark.range(1)
    divide = lambda a, b: one.select(ratio(F.lit(a), F.lit(b))).first()[0]
    assert divide(0.3, 3) == 0.1 and divide(1.0, 0) is None and divide(1e20, 3) == 1e20 / 3
    assert divide(1 / 3, 7) == pytest.approx(1 / 21, rel=1e-15)
