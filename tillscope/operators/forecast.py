"""Bills to expect per branch, day and opening hour, for planning staff."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.operators.service import OPENING_HOURS

#: Weeks that are averaged. One week alone is half noise, and many weeks lag behind a branch's trend.
WEEKS = 8


def hourly_bills(lines: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct bills per branch, sales day and order hour from ``first`` to ``last``, both included; slots without bills have no row."""
    day = F.to_date("sales_date")
    return (
        lines.where((F.col("sales_date") >= F.lit(first)) & (F.col("sales_date") < F.lit(last + dt.timedelta(days=1))))
        .where(F.col("order_time").isNotNull() & F.hour("order_time").between(*OPENING_HOURS))
        .groupBy("branch", day.alias("day"), F.hour("order_time").cast("int").alias("hour")).agg(F.count_distinct("bill_number").alias("bills"))
    )


def staffing_forecast(lines: DataFrame, made_on: dt.date, days: int, active_days: int = 30, weeks: int = WEEKS) -> DataFrame:
    """``expected_bills`` of every branch, day and opening hour for the ``days`` after ``made_on``.

    They are the mean bills of that weekday and hour over the last ``weeks``
    weeks; weeks before a branch opened, or in which it was closed, do not count. Forecast are
    branches with a line in the last ``active_days`` days. Later lines, and lines with impossible dates, are never read.
    """
    since = lambda n: made_on - dt.timedelta(days=n - 1)
    week = F.floor(F.date_diff(F.lit(made_on), F.col("day")) / 7)
    past = hourly_bills(lines, since(7 * weeks), made_on)
    open_weeks = past.groupBy("branch").agg(F.count_distinct(week).alias("_weeks"))
    usual = past.groupBy("branch", F.weekday("day").alias("_weekday"), "hour").agg(F.sum("bills").alias("_bills"))
    active = lines.where((F.col("sales_date") >= F.lit(since(active_days))) & (F.col("sales_date") < F.lit(made_on + dt.timedelta(days=1)))).select("branch").distinct()
    slots = active.select("branch", F.explode(F.sequence(F.lit(made_on + dt.timedelta(days=1)), F.lit(made_on + dt.timedelta(days=days)))).alias("day"))
    slots = slots.select("branch", "day", F.weekday("day").alias("_weekday"), F.explode(F.sequence(*map(F.lit, OPENING_HOURS))).alias("hour"))
    found = slots.join(usual, ["branch", "_weekday", "hour"], "left").join(open_weeks, "branch", "left")
    return found.select("branch", "day", "hour", F.coalesce(F.col("_bills") / F.col("_weeks"), F.lit(0.0)).alias("expected_bills"))


def forecast_error(lines: DataFrame, forecast: DataFrame, made_on: dt.date, days: int) -> DataFrame:
    """Sums of squared errors of ``forecast`` and of repeating the last week, weekday by weekday, once the days have passed."""
    actual = hourly_bills(lines, made_on + dt.timedelta(days=1), made_on + dt.timedelta(days=days)).withColumnRenamed("bills", "_actual")
    last_week = hourly_bills(lines, made_on - dt.timedelta(days=6), made_on).select("branch", F.weekday("day").alias("_weekday"), "hour", F.col("bills").alias("_repeated"))
    joined = forecast.withColumn("_weekday", F.weekday("day")).join(actual, ["branch", "day", "hour"], "left").join(last_week, ["branch", "_weekday", "hour"], "left").fillna(0, ["_actual", "_repeated"])
    squared = lambda c: F.sum((F.col(c) - F.col("_actual")) ** 2)
    return joined.agg(F.count(F.lit(1)).alias("slots"), squared("expected_bills").alias("forecast_error"), squared("_repeated").alias("last_week_error"))
