"""Menu engineering: quadrants of items by quantity and sales, and their leaders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.columns import exactly, ratio, total
from tillscope.operators.keys import attach, finish, first_by, keyed
from tillscope.operators.sales import menu_performance

#: Fewer items than this give no quadrants.
MIN_ITEMS = 4


def quadrants_of_items(items: DataFrame, keys: Sequence[str], min_items: int = MIN_ITEMS) -> DataFrame:
    """Quadrants from per-item totals (keys, menu, quantity, sales); keys kept as given."""
    totals = (
        items.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_items"), total("quantity").alias("_quantity"), total("sales").alias("_sales"))
        .where(F.col("_items") >= min_items)
    )

    def above_mean(value: str, of_all: str) -> Column:
        """Compared without dividing: ten items of 0.1 are at their mean, not above it."""
        exact = exactly(value) * F.col("_items") > exactly(of_all)
        return F.coalesce(exact, F.col(value) > F.col(of_all) / F.col("_items"))

    high_qty, high_sales = above_mean("quantity", "_quantity"), above_mean("sales", "_sales")
    means = ratio("_quantity", "_items").alias("mean_quantity"), ratio("_sales", "_items").alias("mean_sales")
    return attach(items, totals, keys).select(
        *keys, "menu", "quantity", "sales", *means,
        F.when(high_qty & high_sales, "star")
        .when(high_qty, "workhorse")
        .when(high_sales, "puzzle")
        .otherwise("dog")
        .alias("quadrant"),
    )


def menu_quadrants(lines: DataFrame, by: Sequence[str] = (), min_items: int = MIN_ITEMS) -> DataFrame:
    """Each item as 'star', 'workhorse', 'puzzle' or 'dog' against the item means.

    High means strictly above the plain mean over the group's items. The means
    are one aggregate row per group, joined back to the items; Spark broadcasts
    that side when it is small, so the items are not shuffled again.
    """
    df, keys = keyed(lines, by)
    return finish(quadrants_of_items(menu_performance(df, keys), keys, min_items), by)


def menu_leaders(quadrants: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The star with the most sales and the workhorse with the most quantity.

    Ties go to the smaller menu value; a role without an item has no row.
    """
    df, keys = keyed(quadrants, by)
    role = (F.when(F.col("quadrant") == "star", "top_star").when(F.col("quadrant") == "workhorse", "top_workhorse"))
    measure = F.when(F.col("quadrant") == "star", F.col("sales")).otherwise(F.col("quantity"))
    out = (
        df.withColumn("role", role)
        .where(F.col("role").isNotNull())
        .groupBy(*keys, "role")
        .agg(first_by(F.struct("menu", "quantity", "sales"), -measure, F.col("menu")).alias("_leader"))
        .select(*keys, "role", "_leader.menu", "_leader.quantity", "_leader.sales")
    )
    return finish(out, by)
