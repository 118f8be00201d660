"""Price tiers are an exact optimum of the 4-means objective."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from tillscope import operators as op
from tillscope.operators import pricing
from tillscope.operators.pricing import optimal_segments, possible_cuts, tier_cuts


def sse(prices: np.ndarray, weights: np.ndarray, starts) -> float:
    bounds = [*starts, len(prices)]
    total = 0.0
    for a, b in zip(bounds[:-1], bounds[1:]):
        p, w = prices[a:b], weights[a:b]
        mean = np.dot(p, w) / w.sum()
        total += float(np.dot(w, (p - mean) ** 2))
    return total


def brute_force(prices: np.ndarray, weights: np.ndarray, k: int = 4) -> float:
    m = len(prices)
    return min(sse(prices, weights, (0, *cut)) for cut in itertools.combinations(range(1, m), k - 1))


@pytest.mark.parametrize("seed", range(40))
def test_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    m = int(rng.integers(5, 16))
    prices = np.unique(np.round(rng.lognormal(10, 1, m), 2))
    weights = rng.integers(1, 4, len(prices)).astype(float)
    starts = optimal_segments(prices, weights)
    assert len(starts) == 4 and starts[0] == 0 and list(starts) == sorted(set(starts))
    assert sse(prices, weights, starts) == pytest.approx(brute_force(prices, weights), rel=1e-9, abs=1e-6)


def test_few_prices_get_one_tier_each():
    assert list(optimal_segments(np.array([1.0, 2.0, 3.0]), np.ones(3))) == [0, 1, 2]
    assert tier_cuts(np.array([3.0, 1.0, 2.0]), np.ones(3)) == [1.5, 2.5]


def test_tiers_on_lines(spark):
    # Made-up items: eight with quantity 1, one with quantity 0.
    sales = [10, 12, 50, 52, 100, 104, 300, 310]
    rows = [(f"item{i}", 1.0, float(s)) for i, s in enumerate(sales)] + [("free", 0.0, 5.0)]
    lines = spark.createDataFrame(rows, "menu string, qty double, nett_sales double")
    lines = lines.selectExpr("menu", "qty", "nett_sales", "cast(null as bigint) line_id", "cast(null as bigint) upload_id")
    perf = {r.tier: (r.tier_label, r.items, r.quantity, r.sales) for r in op.price_tier_performance(lines).collect()}
    assert perf == {1: ("cheapest", 2, 2.0, 22.0), 2: ("mid", 2, 2.0, 102.0),
                    3: ("expensive", 2, 2.0, 204.0), 4: ("most_expensive", 2, 2.0, 610.0)}
    tagged = {r.menu: r.tier for r in op.with_price_tier(lines).collect()}
    assert tagged["free"] is None and tagged["item0"] == 1 and tagged["item7"] == 4
    three = lines.where("menu in ('item0', 'item3', 'item6')")
    assert op.price_tiers(three).count() == 0


def test_per_branch_tiers_use_each_branch_alone(spark):
    rows = []
    for branch, scale in (("A", 1.0), ("B", 100.0)):
        for i, s in enumerate([10, 12, 50, 52, 100, 104, 300, 310]):
            rows.append((branch, f"item{i}", 1.0, s * scale))
    lines = spark.createDataFrame(rows, "branch string, menu string, qty double, nett_sales double")
    tiers = {(r.branch, r.menu): r.tier for r in op.price_tiers(lines, ["branch"]).collect()}
    for branch in ("A", "B"):
        assert [tiers[(branch, f"item{i}")] for i in range(8)] == [1, 1, 2, 2, 3, 3, 4, 4]


@pytest.mark.parametrize("seed", range(20))
def test_no_range_with_a_cut_is_ruled_out(seed):
    rng = np.random.default_rng(seed)
    prices = np.unique(rng.gamma(4, 9000, 600))
    weights = rng.integers(1, 4, len(prices)).astype(float)
    edges = np.append(np.arange(0, len(prices), 6), len(prices))
    groups = [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]
    mean = np.array([np.average(prices[g], weights=weights[g]) for g in groups])
    spread = np.array([np.dot(weights[g], (prices[g] - m) ** 2) for g, m in zip(groups, mean)])
    inside, before = possible_cuts(mean, np.array([weights[g].sum() for g in groups]), spread, np.zeros(len(groups), bool))
    for cut in optimal_segments(prices, weights)[1:]:
        assert before[cut // 6] if cut % 6 == 0 else inside[cut // 6]
    assert not (inside.all() and before.all())


def test_search_by_ranges_finds_the_same_tiers(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [(branch, f"item{k}", 1.0, round(float(p), 2)) for branch, n in (("A", 3000), ("B", 5), ("C", 2), ("D", 300))
            for k, p in enumerate([*rng.lognormal(10, 1, n), *[7.0] * (n // 10)])]
    lines = spark.createDataFrame(rows, "branch string, menu string, qty double, nett_sales double")
    want = sorted(op.price_tiers(lines, ["branch"]).collect())
    monkeypatch.setattr(pricing, "DIRECT_PRICES", 10)
    assert sorted(op.price_tiers(lines, ["branch"]).collect()) == want
    assert sorted(op.price_tiers(lines.where("branch = 'A'")).collect()) == [r[1:] for r in want if r.branch == "A"]
