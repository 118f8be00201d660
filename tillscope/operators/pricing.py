"""Price tiers: optimal one-dimensional 4-means over item average prices.

Items are split into at most four tiers so that the sum over items of the
squared distance between the item's price and its tier's mean is as small as
possible, each item counting once. In one dimension an optimal split is a set
of contiguous price ranges, so it is found exactly by dynamic programming over
the sorted distinct prices, with a divide-and-conquer search for each layer
(the best split point moves right as the range grows), in O(k m log m) for m
distinct prices.

Spark aggregates lines to items, items to a histogram of distinct prices per
group, and runs the search with ``applyInPandas``. A group with up to
``DIRECT_PRICES`` distinct prices is searched price by price. Larger ones are
searched by ranges of prices. Leaving items out never makes a tier's sum larger,
so the sums over the whole ranges between two cuts bound what any cut inside
a range can reach. Only ranges where a cut could still beat the best cuts between
ranges are split further, until none is left. The result is the same optimum,
and a task sees some hundred or thousand ranges instead of all prices.

The search returns cut points halfway between neighbouring tiers; items are
tagged by comparing their price with the cuts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StringType, StructField, StructType

from tillscope.functions.columns import total
from tillscope.functions.shipping import ship_by_value
from tillscope.operators.keys import attach, finish, keyed
from tillscope.operators.sales import menu_prices
from tillscope.storage import materialize

#: Tier labels, cheapest first.
TIER_LABELS = ("cheapest", "mid", "expensive", "most_expensive")
TIERS = len(TIER_LABELS)
#: Fewer priced items than this give no tiers.
MIN_ITEMS = 4
#: Distinct prices of a group that one task searches directly.
DIRECT_PRICES = 20_000
#: Parts that a range of prices is split into.
SPLIT = 16

ship_by_value(__name__)


def optimal_segments(prices: np.ndarray, weights: np.ndarray, k: int = TIERS, spread: np.ndarray | float = 0.0) -> np.ndarray:
    """Start index of each segment of the best split of sorted distinct prices.

    ``prices`` must be strictly increasing; ``weights`` counts the items at each
    price. Returns the sorted start positions (the first is always 0). With k or
    fewer prices every price is its own segment. Ranges of prices can be given by
    their means, with the squared deviations inside each as ``spread``.
    """
    m = len(prices)
    if m <= k:
        return np.arange(m)
    w = weights.astype(float)
    centre = float(np.dot(w, prices) / w.sum())
    x = prices.astype(float) - centre
    cw = np.concatenate(([0.0], np.cumsum(w)))
    cs = np.concatenate(([0.0], np.cumsum(w * x)))
    cq = np.concatenate(([0.0], np.cumsum(w * x * x + spread)))

    def cost(i: np.ndarray, j: int) -> np.ndarray:
        n = cw[j] - cw[i]
        s = cs[j] - cs[i]
        return (cq[j] - cq[i]) - s * s / n

    idx = np.arange(m + 1)
    best = np.full(m + 1, np.inf)
    best[1:] = cq[1:] - cs[1:] ** 2 / cw[1:]
    choices = []
    for layer in range(2, k + 1):
        cur = np.full(m + 1, np.inf)
        arg = np.zeros(m + 1, dtype=np.int64)
        # Each task: fill cur[j] for j in [jlo, jhi] knowing the split lies in [ilo, ihi].
        stack = [(layer, m, layer - 1, m - 1)]
        while stack:
            jlo, jhi, ilo, ihi = stack.pop()
            if jlo > jhi:
                continue
            mid = (jlo + jhi) // 2
            lo, hi = max(ilo, layer - 1), min(ihi, mid - 1)
            cand = idx[lo:hi + 1]
            vals = best[cand] + cost(cand, mid)
            pick = int(np.argmin(vals))
            cur[mid], arg[mid] = vals[pick], cand[pick]
            stack.append((jlo, mid - 1, ilo, int(cand[pick])))
            stack.append((mid + 1, jhi, int(cand[pick]), ihi))
        choices.append(arg)
        best = cur
    starts = [0] * k
    end = m
    for layer in range(k, 1, -1):
        end = int(choices[layer - 2][end])
        starts[layer - 1] = end
    return np.array(starts)


def tier_cuts(prices: np.ndarray, weights: np.ndarray, k: int = TIERS) -> list[float]:
    """Prices halfway between neighbouring tiers of the best split (ascending)."""
    order = np.argsort(prices, kind="stable")
    prices, weights = prices[order], weights[order]
    starts = optimal_segments(prices, weights, k)
    return [float((prices[s - 1] + prices[s]) / 2.0) for s in starts[1:]]


def possible_cuts(mean: np.ndarray, weights: np.ndarray, spread: np.ndarray, uncut: np.ndarray, k: int = TIERS) -> tuple[np.ndarray, np.ndarray]:
    """Which ranges of prices, in ascending order, the best split may cut inside, and before which it may cut.

    ``uncut`` marks ranges known to hold no cut. A place is ruled out if every
    split with a cut there costs more than the best split between ranges, even
    when the items of all ranges that are cut count nothing.
    """
    m = len(mean)
    if m <= k:
        return ~uncut, np.ones(m, dtype=bool)
    x = mean - np.dot(weights, mean) / weights.sum()
    cw, cs, cq = (np.concatenate(([0.0], np.cumsum(v))) for v in (weights, weights * x, weights * x * x + spread))

    def cost(i: np.ndarray | int, j: np.ndarray | int) -> np.ndarray:
        n, s = cw[j] - cw[i], cs[j] - cs[i]
        return np.maximum(cq[j] - cq[i] - np.divide(s * s, n, out=np.zeros_like(s), where=n > 0), 0.0)

    bounds = np.append(optimal_segments(mean, weights, k, spread), m)
    best = cost(bounds[:-1], bounds[1:]).sum()
    at, free = np.arange(m + 1), np.append(~uncut, False).astype(int)
    ahead, behind = np.full((k, m + 1), np.inf), np.full((k, m + 1), np.inf)  # cost of the ranges before and after a cut, by tiers
    ahead[1], behind[1] = cost(np.zeros_like(at), at), cost(at, np.full_like(at, m))
    for tiers in range(2, k):
        for j in range(m + 1):
            i = at[: j + 1]
            ahead[tiers, j] = (ahead[tiers - 1, : j + 1] + cost(np.minimum(i + free[: j + 1], j), np.full_like(i, j))).min()
            i = at[j:]
            behind[tiers, j] = (behind[tiers - 1, j:] + cost(np.full_like(i, j), np.maximum(i - np.append(0, free[:-1])[j:], j))).min()
    most = best + 1e-9 * cq[-1]
    inside, before = (np.min([ahead[t, :-1] + after[k - t] for t in range(1, k)], axis=0) for after in (behind[:, 1:], behind[:, :-1]))
    return ~uncut & (inside <= most), before <= most


def _cuts_per_group(keys: list[str], min_items: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        if pdf["items"].sum() < min_items:
            return pd.DataFrame({c: pd.Series([], dtype=object) for c in (*keys, "cuts")})
        cuts = tier_cuts(pdf["avg_price"].to_numpy(dtype=float), pdf["items"].to_numpy(dtype=float))
        row = {k: [pdf[k].iloc[0]] for k in keys}
        row["cuts"] = [cuts]
        return pd.DataFrame(row)

    return run


def _search_ranges(keys: list[str], min_items: int):
    """Per group: the cuts, or else its ranges, of which those with a ``node`` must be split further."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("low_price", ignore_index=True)
        weights, low, high = (pdf[c].to_numpy(dtype=float) for c in ("items", "low_price", "high_price"))
        mean, spread = pdf["mean"].to_numpy(dtype=float), pdf["spread"].to_numpy(dtype=float)
        if weights.sum() < min_items:
            return pdf.iloc[:0].assign(cuts=None)
        inside, before = possible_cuts(mean, weights, spread, pdf["uncut"].to_numpy(dtype=bool) | (low == high))
        if not inside.any():
            starts = optimal_segments(mean, weights, TIERS, spread)[1:]
            return pdf.loc[[0]].assign(node=None, cuts=[((high[starts - 1] + low[starts]) / 2.0).tolist()])
        # Ranges without a cut in or between them are one from now on.
        joined = np.cumsum(before | inside | np.append(False, inside[:-1]))
        rest = pdf[~inside].assign(moment=weights[~inside] * mean[~inside], joined=joined[~inside])
        merged = rest.groupby("joined").agg(items=("items", "sum"), low_price=("low_price", "min"), high_price=("high_price", "max"), moment=("moment", "sum"))
        middle = (merged["moment"] / merged["items"]).rename("mean")
        own = rest["items"] * (rest["mean"] - rest["joined"].map(middle)) ** 2 + rest["spread"]
        merged = merged.drop(columns="moment").assign(mean=middle, spread=own.groupby(rest["joined"]).sum(), uncut=True, node=None)
        return pd.concat([pdf[inside], merged.reset_index(drop=True).assign(**{k: pdf[k].iloc[0] for k in keys})], ignore_index=True).assign(cuts=None)

    return run


def _cuts_by_ranges(histogram: DataFrame, keys: list[str], min_items: int) -> DataFrame:
    """Keys and ``cuts`` of every group, found by splitting only ranges of prices that may hold a cut."""
    key_fields = [f for f in histogram.schema.fields if f.name in keys]
    numbers = [StructField(name, DoubleType()) for name in ("low_price", "high_price", "mean", "spread")]
    schema = StructType([*key_fields, StructField("node", StringType()), StructField("items", LongType()), *numbers,
                         StructField("uncut", BooleanType()), StructField("cuts", ArrayType(DoubleType()))])
    rows, closed, found = histogram.withColumn("node", F.lit("")).withColumn("from", F.lit(0.0)), None, []
    offset = F.col("avg_price") - F.col("from")  # small within a range, so squares keep their digits
    while True:
        summed = rows.groupBy(*keys, "node").agg(
            F.sum("items").alias("items"), F.min("avg_price").alias("low_price"), F.max("avg_price").alias("high_price"), F.min("from").alias("from"),
            F.sum(F.col("items") * offset).alias("_s"), F.sum(F.col("items") * offset * offset).alias("_q"))
        ranges = summed.select(*keys, "node", "items", "low_price", "high_price", (F.col("from") + F.col("_s") / F.col("items")).alias("mean"),
                               F.greatest(F.lit(0.0), F.col("_q") - F.col("_s") * F.col("_s") / F.col("items")).alias("spread"), F.lit(False).alias("uncut"))
        ranges = ranges if closed is None else ranges.unionByName(closed)
        decided = materialize(ranges.groupBy(*keys).applyInPandas(_search_ranges(keys, min_items), schema))
        found.append(decided.where("cuts is not null").select(*keys, "cuts"))
        split = decided.where("node is not null").select(*keys, "node", "low_price", "high_price")
        if split.isEmpty():
            return reduce(DataFrame.unionByName, found)
        width = (F.col("high_price") - F.col("low_price")) / SPLIT
        part = F.least(F.floor((F.col("avg_price") - F.col("low_price")) / width), F.lit(SPLIT - 1))
        rows = materialize(rows.join(split, [*keys, "node"]).select(
            *keys, "avg_price", "items", F.concat_ws(".", "node", part).alias("node"), (F.col("low_price") + part * width).alias("from")))
        closed = decided.where("cuts is null and node is null").drop("cuts")


def _tier_of(price: F.Column, cuts: F.Column) -> F.Column:
    return (F.size(F.filter(cuts, lambda c: price > c)) + 1).cast("int")


def tier_label(tier: F.Column) -> F.Column:
    return F.element_at(F.array(*[F.lit(x) for x in TIER_LABELS]), tier)


def priced_items(lines: DataFrame, by: Sequence[str] = (), min_items: int = MIN_ITEMS) -> DataFrame:
    """Items with positive quantity, their totals, average price and tier."""
    df, keys = keyed(lines, by)
    items = materialize(menu_prices(df, keys))
    histogram = items.groupBy(*keys, "avg_price").agg(F.count(F.lit(1)).alias("items"))
    most = histogram.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    if most > DIRECT_PRICES:
        cuts = _cuts_by_ranges(histogram, keys, min_items)
    else:
        key_fields = [f for f in histogram.schema.fields if f.name in keys]
        cut_schema = StructType([*key_fields, StructField("cuts", ArrayType(DoubleType()), False)])
        cuts = histogram.groupBy(*keys).applyInPandas(_cuts_per_group(keys, min_items), cut_schema)
    out = attach(items, cuts, keys).select(
        *keys, "menu", "quantity", "sales", "avg_price",
        _tier_of(F.col("avg_price"), F.col("cuts")).alias("tier"),
    )
    return finish(out, by)


def price_tiers(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per priced item: its average price, tier 1 to 4 and tier label."""
    df, keys = keyed(lines, by)
    return finish(tiers_of_items(priced_items(df, keys), keys), by)


def tiers_of_items(priced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The same from items already priced."""
    return priced.select(*keys, "menu", "avg_price", "tier", tier_label(F.col("tier")).alias("tier_label"))


def with_price_tier(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every line with its item's tier, or null when the item has none."""
    df, keys = keyed(lines, by)
    tiers = priced_items(df, keys).select(*keys, "menu", "tier")
    out = df.join(tiers, [*keys, "menu"], "left").select(
        *keys, "line_id", "upload_id", "menu", "qty", "nett_sales", "tier")
    return finish(out, by)


def price_tier_performance(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per tier: distinct items, quantity and sales, cheapest tier first.

    Summed over item totals rather than over lines tagged one by one: the
    same numbers, without joining every line to its tier.
    """
    df, keys = keyed(lines, by)
    return finish(tier_totals(priced_items(df, keys), keys), by)


def tier_totals(priced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The same from items already priced."""
    return (
        priced.groupBy(*keys, "tier")
        .agg(
            F.count(F.lit(1)).alias("items"),
            total("quantity").alias("quantity"),
            total("sales").alias("sales"),
        )
        .select(*keys, "tier", tier_label(F.col("tier")).alias("tier_label"), "items", "quantity", "sales")
        .orderBy(*keys, "tier")
    )
