"""Every analysis on twelve hand-made lines, against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from fixtures import twelve_lines

from tillscope import operators as op


def approx(x):
    return pytest.approx(x, rel=5e-5, abs=1e-6)


@pytest.fixture(scope="module")
def lines(spark):
    return twelve_lines(spark).cache()


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_monthly_sales(lines):
    got = {r.month: (r.sales, r.bills, r.aov) for r in op.monthly_sales(lines).collect()}
    assert got == {
        dt.date(2024, 1, 1): (420.0, 2, 210.0),
        dt.date(2024, 2, 1): (240.0, 2, 120.0),
        dt.date(2024, 3, 1): (610.0, 5, 122.0),
    }


def test_latest_month_changes(lines):
    r = op.latest_month_kpis(op.monthly_sales(lines)).first()
    assert r.month == dt.date(2024, 3, 1) and r.prev_month == dt.date(2024, 2, 1)
    assert r.sales_change == approx(1.541667)
    assert r.bills_change == approx(1.5)
    assert r.aov_change == approx(0.016667)


def test_channels(lines):
    got = by_key(op.channel_performance(lines), "channel")
    assert (got["Delivery"]["sales"], got["Delivery"]["bills"], got["Delivery"]["aov"]) == (630, 3, 210)
    assert (got["Dine In"]["sales"], got["Dine In"]["bills"], got["Dine In"]["aov"]) == (560, 4, 140)
    assert (got["Take Away"]["sales"], got["Take Away"]["bills"], got["Take Away"]["aov"]) == (80, 2, 40)
    assert got["Delivery"]["sales_rank"] == 1 and got["Delivery"]["aov_rank"] == 1
    assert sum(v["sales_share"] for v in got.values()) == approx(1.0)
    leaders = {r.role: r.channel for r in op.channel_leaders(op.channel_performance(lines)).collect()}
    assert leaders == {"top_sales": "Delivery", "top_aov": "Delivery"}


def test_menu_quadrants(lines):
    got = by_key(op.menu_quadrants(lines), "menu")
    assert {m: (v["quantity"], v["sales"], v["quadrant"]) for m, v in got.items()} == {
        "Rice": (10, 500, "star"), "Tea": (13, 130, "workhorse"),
        "Steak": (3, 580, "puzzle"), "Soup": (2, 60, "dog"),
    }
    assert got["Rice"]["mean_quantity"] == approx(7) and got["Rice"]["mean_sales"] == approx(317.5)
    leaders = {r.role: r.menu for r in op.menu_leaders(op.menu_quadrants(lines)).collect()}
    assert leaders == {"top_star": "Rice", "top_workhorse": "Tea"}


def test_prices_and_tiers(lines):
    prices = {r.menu: r.avg_price for r in op.menu_prices(lines).collect()}
    assert prices == {"Tea": approx(10), "Soup": approx(30), "Rice": approx(50), "Steak": approx(193.333333)}
    tiers = {r.menu: (r.tier, r.tier_label) for r in op.price_tiers(lines).collect()}
    assert tiers == {"Tea": (1, "cheapest"), "Soup": (2, "mid"), "Rice": (3, "expensive"),
                     "Steak": (4, "most_expensive")}


def test_hourly_service(lines):
    got = {r.hour: (r.avg_prep_seconds, r.bills) for r in op.hourly_service(lines).collect()}
    assert got == {9: (200, 1), 12: (1150, 3), 18: (250, 0), 21: (600, 2)}
    all_day = {r.hour: (r.avg_prep_seconds, r.bills) for r in op.hourly_service(lines, hours=None).collect()}
    assert all_day == {**got, 8: (900, 1)}


def test_prep_time_kpis(lines):
    r = op.prep_time_kpis(lines).first()
    assert (r.lines, r.min_seconds, r.max_seconds) == (9, 0, 3600)
    assert r.mean_seconds == approx(716.666667)


def test_load_correlation(lines):
    r = op.load_correlation(op.hourly_service(lines)).first()
    assert r.hours == 4 and r.rho == approx(0.8) and r.p_value == approx(0.2)
    assert r.strength == "very_strong" and r.significant is False
    r = op.load_correlation(op.hourly_service(lines, hours=None)).first()
    assert r.rho == approx(0.666886) and r.p_value == approx(0.218894)


def test_peak_hours(lines):
    got = {r.role: (r.hour, r.value) for r in op.peak_hours(op.hourly_service(lines)).collect()}
    assert got == {"busiest": (12, 3.0), "slowest": (12, 1150.0)}


def test_waiters(lines):
    got = {r.waiter: (r.sales, r.bills, r.aov, r.discount_rate) for r in op.waiter_performance(lines).collect()}
    assert got["Citra"] == (470, 3, approx(156.666667), 0)
    assert got["Ani"] == (450, 3, 150, 0)
    assert got["Budi"] == (350, 3, approx(116.666667), approx(0.054054))
    leaders = {r.measure: r.waiter for r in op.waiter_leaders(op.waiter_performance(lines)).collect()}
    assert leaders == {"sales": "Citra", "aov": "Citra", "discount_rate": "Budi"}


def test_trends_and_score(lines):
    monthly = op.monthly_sales(lines)
    tests = {r.metric: (r.p_value, r.status) for r in op.trend_test(monthly).collect()}
    assert tests["sales"] == (approx(0.656734), "stable")
    assert tests["bills"] == (approx(0.333333), "stable")
    assert tests["aov"] == (approx(0.345721), "stable")
    score = op.health_score(monthly).first()
    assert (score.score, score.status) == (0, "needs_attention")


def test_recommendations(lines):
    got = [(r.position, r.action, r.subject) for r in op.recommendations(lines).orderBy("position").collect()]
    assert got == [(1, "promote_star", "Rice"), (2, "reprice_workhorse", "Tea"), (3, "focus_channel", "Delivery")]


def test_executive_summary(lines):
    r = op.executive_summary(lines).first()
    assert (r.score, r.status, r.driver) == (0, "needs_attention", None)
    assert r.actions == ["promote_star", "reprice_workhorse", "focus_channel"]
    assert r.subjects == ["Rice", "Tea", "Delivery"]
    assert r.sales_trend.startswith("Sales")


def test_per_branch_equals_branch_alone(lines):
    whole = {(r.branch, r.month): (r.sales, r.bills) for r in op.monthly_sales(lines, ["branch"]).collect()}
    for branch in ("A", "B"):
        alone = op.monthly_sales(lines.where(f"branch = '{branch}'")).collect()
        assert {(branch, r.month): (r.sales, r.bills) for r in alone} == {k: v for k, v in whole.items()
                                                                          if k[0] == branch}
