"""Approximate distinct bill counts stay within 5% (rounded up) of the exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillscope.plans import jobs

PAIRS = [
    ("approx_monthly_bills", "monthly_sales", ["month"]),
    ("approx_branch_bills", "branch_monthly_sales", ["branch", "month"]),
    ("approx_hourly_bills", "hourly_service", ["hour"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("approx, exact, keys", PAIRS)
def test_within_five_percent(spark, tables_root, folder, approx, exact, keys):
    data = f"{tables_root}/{folder}"
    a = getattr(jobs, approx)(spark, data)
    e = getattr(jobs, exact)(spark, data)
    joined = a.join(e, keys, "full_outer")
    assert joined.count() == e.count() == a.count()
    off = joined.where(F.abs(F.col("approx_bills") - F.col("bills")) > F.ceil(F.col("bills") * 0.05))
    assert off.count() == 0
