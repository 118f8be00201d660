"""Kitchen service: preparation times per order hour and how they react to load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.columns import seconds_between
from tillscope.functions.stats import correlation_p_value, pearson_from_moments
from tillscope.operators.keys import finish, first_by, keyed

#: Opening hours, inclusive: orders from 09:00:00 to 21:59:59.
OPENING_HOURS = (9, 21)
#: Longest plausible preparation time, seconds (inclusive).
MAX_PREP_SECONDS = 3600.0
#: Fewer hours than this give no correlation.
MIN_HOURS = 3


def prep_lines(
    lines: DataFrame,
    hours: tuple[int, int] | None = OPENING_HOURS,
    max_seconds: float = MAX_PREP_SECONDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Lines with all three kitchen times, their order hour and preparation seconds.

    Keeps hours inside ``hours`` (both ends included; ``None`` keeps every
    hour) and preparation times from 0 to ``max_seconds`` inclusive, measured
    to the microsecond.
    """
    timed = lines.where(
        F.col("sales_date_in").isNotNull()
        & F.col("sales_date_out").isNotNull()
        & F.col("order_time").isNotNull()
    )
    base = [c for c in ("line_id", "upload_id", "branch", "bill_number") if c in lines.columns]
    extra = [c for c in keep if c not in base]
    out = timed.select(
        *extra, *base,
        F.hour("order_time").cast("int").alias("hour"),
        seconds_between("sales_date_in", "sales_date_out").alias("prep_seconds"),
    )
    cond = F.col("prep_seconds").between(0.0, max_seconds)
    if hours is not None:
        cond = cond & F.col("hour").between(hours[0], hours[1])
    return out.where(cond)


def hourly_service(
    lines: DataFrame, by: Sequence[str] = (), hours: tuple[int, int] | None = OPENING_HOURS,
    approx_rsd: float | None = None,
) -> DataFrame:
    """Per order hour: prep lines, mean prep seconds per line and distinct bills.

    With ``approx_rsd`` the bill count is a HyperLogLog++ estimate
    (``approx_bills``) instead of an exact count.
    """
    df, keys = keyed(lines, by)
    bills = (
        F.approx_count_distinct("bill_number", approx_rsd).alias("approx_bills")
        if approx_rsd is not None else F.count_distinct("bill_number").alias("bills")
    )
    out = (
        prep_lines(df, hours, keep=keys)
        .groupBy(*keys, "hour")
        .agg(F.count(F.lit(1)).alias("lines"), F.avg("prep_seconds").alias("avg_prep_seconds"), bills)
    )
    return finish(out, by)


def prep_time_kpis(lines: DataFrame, by: Sequence[str] = (), hours: tuple[int, int] | None = OPENING_HOURS) -> DataFrame:
    """Number of prep lines and their mean, shortest and longest preparation time."""
    df, keys = keyed(lines, by)
    out = (
        prep_lines(df, hours, keep=keys)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg("prep_seconds").alias("mean_seconds"),
            F.min("prep_seconds").alias("min_seconds"),
            F.max("prep_seconds").alias("max_seconds"),
        )
    )
    return finish(out, by)


def peak_hours(hourly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The hour with the most bills ('busiest') and with the longest mean prep ('slowest')."""
    df, keys = keyed(hourly, by)

    def peak(role: str, measure: str) -> Column:
        pick = F.struct(F.col("hour"), F.col(measure).cast("double").alias("value"))
        return first_by(pick, -F.col(measure), F.col("hour")).alias(role)

    wide = df.groupBy(*keys).agg(peak("busiest", "bills"), peak("slowest", "avg_prep_seconds"))
    out = wide.select(
        *keys,
        F.explode(F.array(
            F.struct(F.lit("busiest").alias("role"), F.col("busiest.hour").alias("hour"),
                     F.col("busiest.value").alias("value")),
            F.struct(F.lit("slowest").alias("role"), F.col("slowest.hour").alias("hour"),
                     F.col("slowest.value").alias("value")),
        )).alias("_peak"),
    ).select(*keys, "_peak.role", "_peak.hour", "_peak.value")
    return finish(out, by)


def _average_ranks(rows: Column, field: str) -> Column:
    """Rank of each element's ``field`` within the array, ties sharing their mean rank."""
    return F.transform(rows, lambda e: (
        F.size(F.filter(rows, lambda o: o[field] < e[field]))
        + (F.size(F.filter(rows, lambda o: o[field] == e[field])) + 1) / 2.0
    ))


def strength_of(rho: Column) -> Column:
    a = F.abs(rho)
    return (
        F.when(rho.isNull(), F.lit(None).cast("string"))
        .when(a >= 0.7, "very_strong")
        .when(a >= 0.5, "strong")
        .when(a >= 0.3, "moderate")
        .otherwise("weak")
    )


def load_correlation(hourly: DataFrame, by: Sequence[str] = (), min_hours: int = MIN_HOURS) -> DataFrame:
    """Spearman correlation between bills and mean prep time across order hours.

    Each group's hours (at most 24) are gathered into one array by an
    aggregate and ranked there with higher-order functions (ties share their
    mean rank); the ranks are exploded back to rows and Pearson's r of the
    ranks comes from one more aggregate. No window and no join.
    """
    df, keys = keyed(hourly, by)
    hours = df.groupBy(*keys).agg(
        F.collect_list(F.struct(F.col("bills").cast("double").alias("b"),
                                F.col("avg_prep_seconds").cast("double").alias("p"))).alias("_h"))
    ranks = hours.select(
        *keys,
        _average_ranks(F.col("_h"), "b").alias("_rb"),
        _average_ranks(F.col("_h"), "p").alias("_rp"),
    ).select(*keys, F.explode(F.arrays_zip("_rb", "_rp")).alias("_r"))
    moments = ranks.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("hours"),
        F.regr_sxy("_r._rp", "_r._rb").alias("_sxy"),
        F.regr_sxx("_r._rp", "_r._rb").alias("_sxx"),
        F.regr_syy("_r._rp", "_r._rb").alias("_syy"),
    ).where(F.col("hours") >= min_hours)
    with_rho = moments.select(*keys, "hours", pearson_from_moments("_sxy", "_sxx", "_syy").alias("rho"))
    p = correlation_p_value(F.col("rho"), F.col("hours") - 2)
    out = with_rho.select(
        *keys, "hours", "rho", p.alias("p_value"), strength_of(F.col("rho")).alias("strength"),
    ).withColumn("significant", F.coalesce(F.col("p_value") < 0.05, F.lit(False)))
    return finish(out, by)
