"""Waiter performance: sales, bills, discounts given and order value per waiter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.columns import ratio, total
from tillscope.operators.keys import finish, first_by, keyed
from tillscope.operators.sales import distinct_bills


def discount_rate(discount: F.Column, sales: F.Column) -> F.Column:
    """discount / (sales + discount): 0 when both are 0, null when only the denominator is."""
    den = sales + discount
    return F.when(den == 0, F.when(discount == 0, F.lit(0.0))).otherwise(discount / den)


def waiter_performance(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per waiter with at least one bill: sales, bills, item discount, AOV, discount rate.

    Only the item discount counts; the bill-level discount is not a waiter's.
    """
    df, keys = keyed(lines, by)
    out = (
        df.groupBy(*keys, "waiter")
        .agg(
            total("nett_sales").alias("sales"),
            distinct_bills(df).alias("bills"),
            total("discount").alias("discount"),
        )
        .where(F.col("bills") > 0)
        .select(
            *keys, "waiter", "sales", "bills", "discount",
            ratio("sales", "bills").alias("aov"),
            discount_rate(F.col("discount"), F.col("sales")).alias("discount_rate"),
        )
    )
    return finish(out, by)


def waiter_leaders(waiters: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Top waiter by sales, by order value and by discount rate (rates above 0 only)."""
    df, keys = keyed(waiters, by)

    measured = [
        F.when(condition, F.struct(F.lit(name).alias("measure"), F.col(name).cast("double").alias("value")))
        for name, condition in (("sales", F.col("sales").isNotNull()), ("aov", F.col("aov").isNotNull()),
                                ("discount_rate", F.col("discount_rate") > 0))
    ]
    out = (
        df.select(*keys, "waiter", F.explode(F.array_compact(F.array(*measured))).alias("_m"))
        .select(*keys, "waiter", "_m.measure", "_m.value")
        .groupBy(*keys, "measure")
        .agg(first_by(F.struct("waiter", "value"), -F.col("value"), F.col("waiter")).alias("_top"))
        .select(*keys, "measure", "_top.waiter", "_top.value")
    )
    return finish(out, by)
