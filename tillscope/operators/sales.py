"""Sales, bills and order value per month, channel, item and bill.

A bill is a distinct non-null ``bill_number``: null bill numbers add sales but
no bill, and the same number at two branches or days is one bill. Spark plans
each exact distinct count in two phases (first by group and bill number, then
by group), so a branch holding a large share of rows still spreads over many
tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.columns import month_start, ratio, ratio_or_zero, total
from tillscope.operators.keys import finish, keyed, tie_rank, within

#: Relative standard deviation of the approximate distinct bill counts. At
#: 1% a 5% error is five standard deviations away.
APPROX_BILLS_RSD = 0.01
#: A column of day tables: true for a row that is the only one of its bill.
SOLE_ROW = "sole_row"


def distinct_bills(lines: DataFrame) -> F.Column:
    """The number of distinct bills (an aggregate).

    A bill known to have one row is counted without being compared with others,
    so a task only holds the numbers of bills that have several.
    """
    if SOLE_ROW not in lines.columns:
        return F.count_distinct("bill_number")
    return F.count_if(F.col(SOLE_ROW)) + F.count_distinct(F.when(~F.col(SOLE_ROW), F.col("bill_number")))


def monthly_sales(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per calendar month with lines: sales, distinct bills and order value (0 without bills)."""
    df, keys = keyed(lines, by)
    out = (
        df.groupBy(*keys, month_start("sales_date").alias("month"))
        .agg(total("nett_sales").alias("sales"), distinct_bills(df).alias("bills"))
        .select(*keys, "month", "sales", "bills", ratio_or_zero("sales", "bills").alias("aov"))
    )
    return finish(out, by)


def approx_monthly_sales(lines: DataFrame, by: Sequence[str] = (), rsd: float = APPROX_BILLS_RSD) -> DataFrame:
    """Monthly sales with a HyperLogLog++ estimate of distinct bills."""
    df, keys = keyed(lines, by)
    out = (
        df.groupBy(*keys, month_start("sales_date").alias("month"))
        .agg(
            total("nett_sales").alias("sales"),
            F.approx_count_distinct("bill_number", rsd).alias("approx_bills"),
        )
        .select(*keys, "month", "sales", "approx_bills",
                ratio_or_zero("sales", "approx_bills").alias("approx_aov"))
    )
    return finish(out, by)


def channel_performance(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per sales channel: sales, bills, order value, share of sales and two ranks.

    Ranks are unique: ties go to the smaller channel value. The windows run on
    the per-channel aggregate, a handful of rows per group.
    """
    df, keys = keyed(lines, by)
    channels = (
        df.groupBy(*keys, F.col("visit_purpose").alias("channel"))
        .agg(total("nett_sales").alias("sales"), distinct_bills(df).alias("bills"))
        .withColumn("aov", ratio("sales", "bills"))
    )
    out = channels.select(
        *keys, "channel", "sales", "bills", "aov",
        ratio("sales", F.sum("sales").over(within(keys))).alias("sales_share"),
        tie_rank(keys, F.desc("sales"), F.asc("channel")).alias("sales_rank"),
        tie_rank(keys, F.desc_nulls_last("aov"), F.asc("channel")).alias("aov_rank"),
    )
    return finish(out, by)


def channel_leaders(channels: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The channel ranked first by sales ('top_sales') and by order value ('top_aov')."""
    df, keys = keyed(channels, by)
    role = lambda name, value: F.struct(F.lit(name).alias("role"), "channel", F.col(value).alias("value"))
    roles = F.array(
        F.when(F.col("sales_rank") == 1, role("top_sales", "sales")),
        F.when((F.col("aov_rank") == 1) & F.col("aov").isNotNull(), role("top_aov", "aov")))
    return finish(df.select(*keys, F.explode(F.array_compact(roles)).alias("_r")).select(*keys, "_r.*"), by)


def menu_performance(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per menu item: total quantity and sales, refunds and repeated rows included."""
    df, keys = keyed(lines, by)
    out = df.groupBy(*keys, "menu").agg(
        total("qty").alias("quantity"), total("nett_sales").alias("sales"))
    return finish(out, by)


def menu_prices(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per item with positive total quantity: average price = sales / quantity."""
    df, keys = keyed(lines, by)
    out = (
        menu_performance(df, keys)
        .where(F.col("quantity") > 0)
        .withColumn("avg_price", ratio("sales", "quantity"))
    )
    return finish(out, by)


def bill_totals(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per non-null bill number: lines, sales and whether any line was discounted."""
    df, keys = keyed(lines, by)
    out = (
        df.where(F.col("bill_number").isNotNull())
        .groupBy(*keys, "bill_number")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            total("nett_sales").alias("sales"),
            F.bool_or((F.col("discount") + F.col("bill_discount")) > 0).alias("discounted"),
        )
    )
    return finish(out, by)
