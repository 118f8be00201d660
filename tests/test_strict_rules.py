"""Edges of the cleaning rules: whole texts, open date ranges, exact fits."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tillscope.functions.stats import correlation_p_value
from tillscope.operators.filters import filter_dates


def test_date_range_may_be_open_and_reach_the_last_day(spark):
    days = [dt.datetime(2024, 1, 1), dt.datetime(9999, 12, 31, 23, 59, 59, 999999)]
    lines = spark.createDataFrame([(d,) for d in days], "sales_date timestamp_ntz")
    assert filter_dates(lines, "2024-01-02", None).count() == 1
    assert filter_dates(lines, None, "9999-12-31").count() == 2
    assert filter_dates(lines, "2024-01-01", "2024-01-01").count() == 1


@pytest.mark.parametrize(("r", "dof", "p"), [
    (0.99, 22, 3.3e-20), (1 - 1e-16, 1, 0.0), (1 - 1e-15, 1, 0.0), (0.5, 1, 2 / 3), (0.8, 2, 0.2), (0.8, 1, 0.40966552939826695)])
def test_small_p_values_keep_their_digits(spark, r, dof, p):
    got = spark.range(1).select(correlation_p_value(F.lit(r), F.lit(dof))).first()[0]
    assert got == pytest.approx(p, rel=0.03 if p < 1e-9 else 1e-12, abs=0)
