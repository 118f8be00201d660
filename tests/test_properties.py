"""Properties that must hold on any data: partitioning, row order and per-branch runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillscope import operators as op
from tillscope.sources.tables import current_lines


@pytest.fixture(scope="module")
def lines(spark, tables_root):
    return current_lines(spark, f"{tables_root}/sf0.001").cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_channel_and_monthly_sales_add_up(lines):
    total = lines.agg(F.sum("nett_sales")).first()[0]
    assert op.channel_performance(lines).agg(F.sum("sales")).first()[0] == pytest.approx(total)
    assert op.monthly_sales(lines).agg(F.sum("sales")).first()[0] == pytest.approx(total)
