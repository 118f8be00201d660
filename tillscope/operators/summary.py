"""Business health score, growth driver, recommended actions and the executive summary.

Scores read the typed findings of the trend analyses (statuses, momentum,
yearly change) rather than any text. Every result is per group, so
``by=["branch"]`` scores every branch in one job.

The recommendations and the executive summary combine several analyses. They
first reduce the lines to the small per-group aggregates those analyses read
(months, items, channels, order hours), write each once to the shared
checkpoint folder, and derive everything else from those tables, so the lines
are scanned once per aggregate and the final plan stays small.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.operators.keys import attach, finish, keyed, within
from tillscope.operators.menu import menu_leaders, quadrants_of_items
from tillscope.operators.optional import missing_columns
from tillscope.operators.sales import (
    channel_leaders,
    channel_performance,
    menu_performance,
    monthly_sales,
)
from tillscope.operators.service import hourly_service, load_correlation, peak_hours
from tillscope.operators.trends import METRICS, MIN_TREND_ROWS, series_facts, summary_from_facts
from tillscope.storage import materialize

#: Yearly sales change bands and their points.
YOY_BANDS = ((0.15, 2), (0.05, 1))
#: Correlation needed before a staffing action is advised.
STAFFING_RHO = 0.3
STAFFING_P = 0.05
COMPONENTS = (*METRICS, "yoy")


def _points(c: Column) -> Column:
    return c.cast("int")


def components_from_facts(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Health components from :func:`series_facts` rows: one pass, no union."""
    status, mom, change = F.col("status"), F.col("momentum"), F.col("change")
    trend_pts = F.when(status == "increasing", 2).when(status == "decreasing", -2).otherwise(0)
    mom_pts = F.when(mom == "positive", 1).when(mom == "slowing", -1).otherwise(0)
    (hi, hi_pts), (lo, lo_pts) = YOY_BANDS
    yoy_pts = (
        F.when(change > hi, hi_pts).when(change > lo, lo_pts)
        .when(change < -hi, -hi_pts).when(change < -lo, -lo_pts).otherwise(0)
    )
    own = F.struct(F.col("metric").alias("component"), _points(trend_pts).alias("trend_points"),
                   _points(mom_pts).alias("momentum_points"))
    yearly = F.struct(F.lit("yoy").alias("component"), _points(yoy_pts).alias("trend_points"),
                      _points(F.lit(0)).alias("momentum_points"))
    rows = F.when(F.col("metric") == "sales", F.array(own, yearly)).otherwise(F.array(own))
    return (
        facts.where(F.col("months") >= MIN_TREND_ROWS)
        .select(*keys, F.explode(rows).alias("_c"))
        .select(*keys, "_c.component", "_c.trend_points", "_c.momentum_points",
                (F.col("_c.trend_points") + F.col("_c.momentum_points")).cast("int").alias("points"))
    )


def health_components(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Trend and momentum points for sales, bills and AOV, and yearly-change points.

    Needs at least three months.
    """
    df, keys = keyed(monthly, by)
    return finish(components_from_facts(series_facts(df, keys), keys), by)


def status_band(score: Column) -> Column:
    return (
        F.when(score > 5, "very_good").when(score >= 2, "good")
        .when(score <= -5, "alert").otherwise("needs_attention")
    )


def health_score(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum of the component points (-11 to 11) and its status band."""
    df, keys = keyed(monthly, by)
    out = (
        health_components(df, keys)
        .groupBy(*keys)
        .agg(F.sum("points").cast("int").alias("score"))
        .withColumn("status", status_band(F.col("score")))
    )
    return finish(out, by)


def breakdown_from_facts(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Score, status and the four component points, one row per group."""
    comp = components_from_facts(facts, keys)
    pts = {c: F.max(F.when(F.col("component") == c, F.col("points"))).cast("int") for c in COMPONENTS}
    return (
        comp.groupBy(*keys)
        .agg(F.sum("points").cast("int").alias("score"), *[pts[c].alias(f"{c}_points") for c in COMPONENTS])
        .select(*keys, "score", status_band(F.col("score")).alias("status"),
                "sales_points", "bills_points", "aov_points", "yoy_points")
    )


def health_breakdown(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Score, status and the four component points in one row per group."""
    df, keys = keyed(monthly, by)
    return finish(breakdown_from_facts(series_facts(df, keys), keys), by)


def health_history(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The health breakdown as it stood at the end of every month, from the third month on.

    Each month row is copied to every later month of its group, and the series
    up to each month is scored like any other. A group has one row per calendar
    month, so the copies stay few however many lines there are.
    """
    df, keys = keyed(monthly, by)
    months = df.withColumn("_months", F.collect_set("month").over(within(keys)))
    so_far = months.select(*df.columns, F.explode(F.filter("_months", lambda m: m >= F.col("month"))).alias("_as_of"))
    out = health_breakdown(so_far, [*keys, "_as_of"]).withColumnRenamed("_as_of", "month")
    return finish(out, by)


def driver_from_facts(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    st = {m: F.max(F.when(F.col("metric") == m, F.col("status"))) for m in METRICS}
    wide = facts.where(F.col("months") >= MIN_TREND_ROWS).groupBy(*keys).agg(
        *[st[m].alias(f"{m}_status") for m in METRICS])
    s, b, a = F.col("sales_status"), F.col("bills_status"), F.col("aov_status")
    driver = (
        F.when((s == "increasing") & (a == "increasing") & (b != "increasing"), "aov_led")
        .when((s == "increasing") & (b == "increasing") & (a == "decreasing"), "volume_led")
        .when((s == "decreasing") & (b == "increasing") & (a == "decreasing"), "aov_erosion")
    )
    return wide.select(*keys, "sales_status", "bills_status", "aov_status", driver.alias("driver"))


def growth_driver(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """What drives sales: higher order values, more bills, or eroding order values."""
    df, keys = keyed(monthly, by)
    return finish(driver_from_facts(series_facts(df, keys), keys), by)


@dataclass(frozen=True)
class Findings:
    """The per-group aggregates the recommendations read, each written once; None where the lines lack a column."""

    items: DataFrame
    channels: DataFrame | None
    hourly: DataFrame | None


def findings(lines: DataFrame, keys: Sequence[str]) -> Findings:
    """Item, channel and hourly aggregates, written at the same time by three Spark jobs."""
    builds = {"items": menu_performance(lines, keys)}
    if not missing_columns(lines, "channel_performance"):
        builds["channels"] = channel_performance(lines, keys)
    if not missing_columns(lines, "hourly_service"):
        builds["hourly"] = hourly_service(lines, keys)
    with ThreadPoolExecutor(max_workers=len(builds)) as pool:
        written = dict(zip(builds, pool.map(inheritable_thread_target(lines.sparkSession)(materialize), builds.values())))
    return Findings(items=written["items"], channels=written.get("channels"), hourly=written.get("hourly"))


def _menu_actions(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    return menu_leaders(quadrants_of_items(items, keys), keys).select(
        *keys,
        F.when(F.col("role") == "top_star", 1).otherwise(2).alias("_order"),
        F.when(F.col("role") == "top_star", "promote_star").otherwise("reprice_workhorse").alias("action"),
        F.col("menu").alias("subject"),
    )


def _channel_actions(channels: DataFrame, keys: Sequence[str]) -> DataFrame:
    ch = channel_leaders(channels, keys)
    wide = ch.groupBy(*keys).agg(
        F.max(F.when(F.col("role") == "top_sales", F.col("channel"))).alias("_top_sales"),
        F.max(F.when(F.col("role") == "top_aov", F.col("channel"))).alias("_top_aov"),
    ).where(F.col("_top_sales").isNotNull())
    same = F.col("_top_aov").isNotNull() & (F.col("_top_sales") == F.col("_top_aov"))
    one = F.array(F.struct(F.lit(3).alias("o"), F.lit("focus_channel").alias("a"), F.col("_top_sales").alias("s")))
    two = F.filter(
        F.array(
            F.struct(F.lit(3).alias("o"), F.lit("keep_top_channel").alias("a"), F.col("_top_sales").alias("s")),
            F.struct(F.lit(4).alias("o"), F.lit("grow_high_aov_channel").alias("a"), F.col("_top_aov").alias("s")),
        ),
        lambda x: x["s"].isNotNull(),
    )
    return wide.select(*keys, F.explode(F.when(same, one).otherwise(two)).alias("_r")).select(
        *keys, F.col("_r.o").alias("_order"), F.col("_r.a").alias("action"), F.col("_r.s").alias("subject"))


def _staff_actions(hourly: DataFrame, keys: Sequence[str]) -> DataFrame:
    busiest = peak_hours(hourly, keys).where(F.col("role") == "busiest").select(*keys, "hour")
    slows = load_correlation(hourly, keys).where(
        (F.col("p_value") < STAFFING_P) & (F.col("rho") > STAFFING_RHO)).select(*keys)
    return attach(busiest, slows, keys, "left_semi").select(
        *keys, F.lit(5).alias("_order"), F.lit("add_staff").alias("action"),
        F.col("hour").cast("string").alias("subject"))


def recommendations_from(found: Findings, keys: Sequence[str]) -> DataFrame:
    rows = _menu_actions(found.items, keys)
    if found.channels is not None:
        rows = rows.unionByName(_channel_actions(found.channels, keys))
    if found.hourly is not None:
        rows = rows.unionByName(_staff_actions(found.hourly, keys))
    return rows.select(
        *keys,
        F.row_number().over(Window.partitionBy(*keys).orderBy("_order")).cast("int").alias("position"),
        "action", "subject",
    )


def recommendations(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Up to five ordered actions from the menu, channel and service findings.

    In order: promote the top star, reprice the top workhorse, one channel
    action when the top-sales and top-AOV channels coincide (else one for each),
    and add staff at the busiest hour when service slows significantly under load.
    Lines without channel or kitchen time columns give no such actions.
    """
    df, keys = keyed(lines, by)
    return finish(recommendations_from(findings(df, keys), keys), by)


def summary_from(facts: DataFrame, found: Findings, keys: Sequence[str]) -> DataFrame:
    """Executive summary rows from series facts and findings (keys kept as given)."""
    health = breakdown_from_facts(facts, keys)
    sales = facts.where(F.col("metric") == "sales")
    sales_trend = summary_from_facts(sales, keys).select(*keys, F.col("summary").alias("sales_trend"))
    yoy = sales.select(*keys, F.col("change").alias("yoy_change"))
    driver = driver_from_facts(facts, keys).select(*keys, "driver")
    recs = recommendations_from(found, keys).groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("position", "action", "subject"))).alias("_recs"))
    empty = F.array().cast("array<string>")
    out = health
    for part in (yoy, sales_trend, driver, recs):
        out = attach(out, part, keys, "left")
    return (
        out.select(
            *keys, "score", "status", "yoy_change", "sales_trend", "driver",
            "sales_points", "bills_points", "aov_points", "yoy_points",
            F.coalesce(F.transform("_recs", lambda r: r["action"]), empty).alias("actions"),
            F.coalesce(F.transform("_recs", lambda r: r["subject"]), empty).alias("subjects"),
        )
    )


def executive_summary(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per group with at least three months: score, status, yearly change,
    sales trend sentence, growth driver, component points and the ordered actions."""
    df, keys = keyed(lines, by)
    with ThreadPoolExecutor(max_workers=1) as pool:
        found = pool.submit(inheritable_thread_target(df.sparkSession)(findings), df, keys)
        facts = materialize(series_facts(materialize(monthly_sales(df, keys)), keys))
        return finish(summary_from(facts, found.result(), keys), by)
