"""Trend tests, momentum, yearly change and scores on hand-made monthly series."""

from __future__ import annotations

import pytest
from fixtures import monthly_series

from tillscope import operators as op

SERIES = {
    "two": [10, 20],
    "flat": [5, 5, 5, 5],
    "line": [10, 20, 30],
    "up": [10, 12, 11, 15, 18, 17],
    "down": [50, 44, 41, 30, 28],
    "tie": [10, 30, 20, 10],
    "year": [*range(100, 112), 115],
}


@pytest.fixture(scope="module")
def facts(spark):
    monthly = monthly_series(spark, SERIES)
    rows = op.series_facts(monthly, ["series"]).where("metric = 'sales'").collect()
    return {r.series: r for r in rows}


@pytest.mark.parametrize("series, slope, p, status, momentum", [
    ("two", None, None, "insufficient", None),
    ("flat", None, None, "constant", None),
    ("line", 10, 0.0, "increasing", None),
    ("up", 1.628571, 0.009336, "increasing", "positive"),
    ("down", -5.8, 0.003719, "decreasing", "slowing"),
    ("tie", -1, 0.865160, "stable", "slowing"),
])
def test_status(facts, series, slope, p, status, momentum):
    r = facts[series]
    assert r.status == status and r.momentum == momentum
    if slope is None:
        assert r.slope is None and r.p_value is None
    else:
        assert r.slope == pytest.approx(slope, rel=1e-6)
        assert r.p_value == pytest.approx(p, rel=1e-4, abs=1e-9)


def test_long_series(facts):
    r = facts["year"]
    assert r.status == "increasing" and r.momentum == "positive"
    assert r.slope == pytest.approx(1.098901, rel=1e-6) and r.p_value < 1e-6
    assert r.change == pytest.approx(0.15)


def test_worst_month_tie_goes_to_the_first(facts):
    r = facts["tie"]
    assert r.worst_month < r.best_month and r.worst_value == 10


def test_points(spark):
    monthly = monthly_series(spark, SERIES)
    comp = op.health_components(monthly, ["series"]).collect()
    points = {(r.series, r.component): r.points for r in comp}
    assert points[("flat", "sales")] == 0
    assert points[("up", "sales")] == 3
    assert points[("down", "sales")] == -3
    assert points[("year", "yoy")] == 1  # exactly 0.15 is not above 0.15
    assert ("two", "sales") not in points


def test_a_gap_changes_nothing(spark):
    plain = monthly_series(spark, {"up": SERIES["up"]})
    gapped = monthly_series(spark, {"up": SERIES["up"]}, skip_month=3)
    a = op.trend_test(plain, ["series"]).collect()
    b = op.trend_test(gapped, ["series"]).collect()
    assert [(r.metric, r.slope, r.p_value, r.status) for r in sorted(a)] == \
        [(r.metric, r.slope, r.p_value, r.status) for r in sorted(b)]


def test_drivers(spark):
    # sales up, aov up, bills flat -> order value leads
    import datetime as dt

    rows = []
    for i in range(8):
        m = dt.date(2023, i + 1, 1)
        rows.append(("aov_led", m, 100.0 + 10 * i, 50, 2.0 + 0.2 * i))
        rows.append(("volume_led", m, 100.0 + 10 * i, 10 + 5 * i, 30.0 - i))
        rows.append(("aov_erosion", m, 100.0 - 10 * i, 10 + 5 * i, 30.0 - 2 * i))
    monthly = spark.createDataFrame(rows, "series string, month date, sales double, bills bigint, aov double")
    got = {r.series: r.driver for r in op.growth_driver(monthly, ["series"]).collect()}
    assert got == {"aov_led": "aov_led", "volume_led": "volume_led", "aov_erosion": "aov_erosion"}
