"""Monthly trend analyses of sales, bills and average order value.

The monthly aggregate is read as three series (``metric`` = 'sales', 'bills',
'aov'). Positions count rows, not calendar months: a month without lines is
skipped, so "twelve rows earlier" can lie more than a year back. Windows run on
the monthly aggregate only, partitioned by group and metric, so no sales line
ever moves into one partition.

``series_facts`` computes everything a series needs in one windowed pass and
one aggregate; the public analyses are projections of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.columns import relative_change
from tillscope.functions.stats import correlation_p_value, pearson_from_moments
from tillscope.operators.keys import finish, first_by, keyed, within

METRICS = ("sales", "bills", "aov")
METRIC_LABELS = {"sales": "Sales", "bills": "Bills", "aov": "Average order value"}
#: Fewer rows than these disable the trend test, the moving average and the yearly change.
MIN_TREND_ROWS = 3
MIN_MOMENTUM_ROWS = 4
YEAR_ROWS = 12
SIGNIFICANCE = 0.05


def monthly_series(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The monthly aggregate as long series with positions and per-series context."""
    df, keys = keyed(monthly, by)
    long = df.select(
        *keys, "month",
        F.col("sales").cast("double").alias("sales"),
        F.col("bills").cast("double").alias("bills"),
        F.col("aov").cast("double").alias("aov"),
    ).unpivot([*keys, "month"], list(METRICS), "metric", "value")
    ordered = Window.partitionBy(*keys, "metric").orderBy("month")
    whole = Window.partitionBy(*keys, "metric")
    out = long.select(
        *keys, "metric", "month", "value",
        (F.row_number().over(ordered) - 1).cast("int").alias("position"),
        F.count(F.lit(1)).over(whole).alias("months"),
        (F.min("value").over(whole) == F.max("value").over(whole)).alias("constant"),
        F.avg("value").over(ordered.rowsBetween(-2, 0)).alias("_ma3"),
        F.lag("value", 3).over(ordered).alias("_value_3_back"),
        F.lag("month", YEAR_ROWS).over(ordered).alias("_base_month"),
        F.lag("value", YEAR_ROWS).over(ordered).alias("_base_value"),
    )
    return finish(out, by)


def status_of(months: Column, constant: Column, slope: Column, p_value: Column) -> Column:
    return (
        F.when(months < MIN_TREND_ROWS, "insufficient")
        .when(constant, "constant")
        .when(p_value < SIGNIFICANCE, F.when(slope > 0, "increasing").otherwise("decreasing"))
        .otherwise("stable")
    )


def series_facts(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per group and metric with every finding of that series."""
    df, keys = keyed(monthly, by)
    series = monthly_series(df, keys)
    point = F.struct("month", "value")
    agg = series.groupBy(*keys, "metric").agg(
        F.count(F.lit(1)).alias("months"),
        F.bool_and("constant").alias("constant"),
        F.regr_slope("value", "position").alias("_slope"),
        F.regr_intercept("value", "position").alias("_intercept"),
        F.regr_sxy("value", "position").alias("_sxy"),
        F.regr_sxx("value", "position").alias("_sxx"),
        F.regr_syy("value", "position").alias("_syy"),
        F.max_by(F.struct("month", "value", "_value_3_back", "_base_month", "_base_value"), "position").alias("_last"),
        first_by(point, -F.col("value"), F.col("month")).alias("_best"),
        first_by(point, F.col("value"), F.col("month")).alias("_worst"),
    )
    measurable = (F.col("months") >= MIN_TREND_ROWS) & ~F.col("constant")
    trending = (F.col("months") >= MIN_MOMENTUM_ROWS) & ~F.col("constant")
    agg = agg.withColumn("_r", pearson_from_moments("_sxy", "_sxx", "_syy"))
    p = F.when(measurable, correlation_p_value(F.col("_r"), F.col("months") - 2))
    facts = agg.select(
        *keys, "metric", "months", "constant",
        F.when(measurable, F.col("_slope")).alias("slope"),
        F.when(measurable, F.col("_intercept")).alias("intercept"),
        p.alias("p_value"),
        F.col("_last.month").alias("last_month"),
        F.col("_last.value").alias("last_value"),
        F.col("_last._base_month").alias("base_month"),
        F.col("_last._base_value").alias("base_value"),
        relative_change(F.col("_last.value"), F.col("_last._base_value")).alias("change"),
        F.when(trending, F.when(F.col("_last.value") > F.col("_last._value_3_back"), "positive")
               .otherwise("slowing")).alias("momentum"),
        F.when(measurable, F.col("_best.month")).alias("best_month"),
        F.when(measurable, F.col("_best.value")).alias("best_value"),
        F.when(measurable, F.col("_worst.month")).alias("worst_month"),
        F.when(measurable, F.col("_worst.value")).alias("worst_value"),
    )
    out = facts.withColumn(
        "status", status_of(F.col("months"), F.col("constant"), F.col("slope"), F.col("p_value")))
    return finish(out, by)


def trend_test(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Least-squares slope of each series on its positions and the two-sided t-test p."""
    df, keys = keyed(monthly, by)
    out = series_facts(df, keys).select(
        *keys, "metric", "months", "slope", "intercept", "p_value", "status")
    return finish(out, by)


def latest_month_kpis(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The last month's sales, bills and order value with the change from the row before.

    A window over the months of a group, a few dozen rows, finds the row before.
    """
    df, keys = keyed(monthly, by)
    row = F.struct("month", "sales", "bills", "aov")
    before = F.lag(row).over(within(keys).orderBy("month"))
    last = df.select(*keys, row.alias("_l"), before.alias("_p")).groupBy(*keys).agg(
        F.max_by(F.struct("_l", "_p"), "_l.month").alias("_m"))
    out = last.select(*keys, "_m.*").select(
        *keys,
        F.col("_l.month").alias("month"),
        F.col("_p.month").alias("prev_month"),
        F.col("_l.sales").alias("sales"),
        F.col("_l.bills").alias("bills"),
        F.col("_l.aov").alias("aov"),
        relative_change(F.col("_l.sales"), F.col("_p.sales")).alias("sales_change"),
        relative_change(F.col("_l.bills").cast("double"), F.col("_p.bills").cast("double")).alias("bills_change"),
        relative_change(F.col("_l.aov"), F.col("_p.aov")).alias("aov_change"),
    )
    return finish(out, by)


def year_over_year(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Change of the last row against the row twelve rows earlier, per metric."""
    df, keys = keyed(monthly, by)
    out = series_facts(df, keys).select(
        *keys, "metric", "last_month", "last_value", "base_month", "base_value", "change")
    return finish(out, by)


def moving_average(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Trailing three-row mean per series; null for short or constant series."""
    df, keys = keyed(monthly, by)
    usable = (F.col("months") >= MIN_MOMENTUM_ROWS) & ~F.col("constant")
    out = monthly_series(df, keys).select(
        *keys, "metric", "month", "value", F.when(usable, F.col("_ma3")).alias("ma3"))
    return finish(out, by)


def momentum(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """'positive' when the last moving average beats the one before, else 'slowing'.

    The two moving averages share two values, so the test is whether the last
    value exceeds the value three rows earlier, which is free of rounding.
    """
    df, keys = keyed(monthly, by)
    return finish(series_facts(df, keys).select(*keys, "metric", "momentum"), by)


def trend_line(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fitted straight-line value at every month of each series."""
    df, keys = keyed(monthly, by)
    fit = series_facts(df, keys).select(*keys, "metric", "slope", "intercept")
    out = monthly_series(df, keys).join(fit, [*keys, "metric"], "inner").select(
        *keys, "metric", "month", "position", "value",
        (F.col("slope") * F.col("position") + F.col("intercept")).alias("fitted"),
    )
    return finish(out, by)


def best_worst_month(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Months with the highest and lowest value per series, ties to the earliest."""
    df, keys = keyed(monthly, by)
    out = series_facts(df, keys).select(
        *keys, "metric", "best_month", "best_value", "worst_month", "worst_value")
    return finish(out, by)


_STATUS_TEXT = {
    "increasing": "is rising significantly",
    "decreasing": "is falling significantly",
    "stable": "is stable or fluctuating, with no significant trend",
    "constant": "is constant",
    "insufficient": "cannot be tested: fewer than three months of data",
}


def _summary_sentence(metric: Column, status: Column, momentum_: Column, change: Column,
                      best: Column, worst: Column) -> Column:
    label = F.coalesce(*[F.when(metric == m, F.lit(t)) for m, t in METRIC_LABELS.items()], metric)
    status_text = F.coalesce(*[F.when(status == s, F.lit(t)) for s, t in _STATUS_TEXT.items()], status)
    trend = F.concat(label, F.lit(" "), status_text, F.lit("."))
    mom = F.when(momentum_ == "positive", F.lit("Short-term momentum is positive.")).when(
        momentum_ == "slowing", F.lit("Short-term momentum is slowing."))
    pct = F.format_string("%.1f%%", F.abs(change) * 100)
    yoy = F.when(change.isNotNull(), F.concat(
        F.lit("The latest month is "), F.when(change > 0, F.lit("up ")).otherwise(F.lit("down ")),
        pct, F.lit(" on the month twelve rows earlier.")))
    extremes = F.when(best.isNotNull() & worst.isNotNull(), F.concat(
        F.lit("Best month: "), F.date_format(best, "MMMM yyyy"),
        F.lit("; worst month: "), F.date_format(worst, "MMMM yyyy"), F.lit(".")))
    return F.concat_ws(" ", trend, mom, yoy, extremes)


def summary_from_facts(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trend summary rows from the rows of :func:`series_facts` (keys kept as given)."""
    measurable = (F.col("months") >= MIN_TREND_ROWS) & ~F.col("constant")
    yoy = F.when(measurable, F.col("change"))
    return facts.select(
        *keys, "metric", "status", "momentum", yoy.alias("yoy_change"), "best_month", "worst_month",
        _summary_sentence(F.col("metric"), F.col("status"), F.col("momentum"), yoy,
                          F.col("best_month"), F.col("worst_month")).alias("summary"),
    )


def trend_summary(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per series: status, momentum, yearly change, best and worst month and a sentence."""
    df, keys = keyed(monthly, by)
    return finish(summary_from_facts(series_facts(df, keys), keys), by)
