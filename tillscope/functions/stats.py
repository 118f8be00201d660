"""Statistics as Spark column expressions.

Spark has no Student's t distribution, so the two-sided p-value of a
correlation test is computed from the exact finite series for integer degrees
of freedom (Abramowitz and Stegun, 26.7.3 and 26.7.4). With ``a = |r|``,
``c = 1 - a^2`` and ``nu`` degrees of freedom, ``t^2 / (nu + t^2) = r^2``, so
the p-value depends on ``r`` and ``nu`` only:

    t_0 = 1,  t_k = t_{k-1} * c * (2k - 1 + o) / (2k + o),  o = nu mod 2
    S   = t_0 + ... + t_{m-1},  m = floor(nu / 2)

    nu = 1        p = 1 - (2/pi) * asin(a)
    nu even       p = 1 - a * S
    nu odd, > 1   p = 1 - (2/pi) * (asin(a) + a * sqrt(c) * S)

Close to ``a = 1`` these differences cancel. Continued without end, each series
makes p exactly 0, so p is also the sum of the terms left out:

    nu even  p = a * (t_m + t_{m+1} + ...)
    nu odd   p = (2/pi) * a * sqrt(c) * (t_m + t_{m+1} + ...)

Terms shrink at least by the factor c, and this form is used for c under one half.
The sums are ``aggregate`` calls over a ``sequence``, evaluated per row in the JVM.
"""

from __future__ import annotations

import math

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.columns import col_of


def _series_sum(c: Column, nu: Column, odd: Column) -> Column:
    terms = F.floor(nu / 2).cast("int")
    start = F.struct(F.lit(1.0).alias("t"), F.lit(1.0).alias("s"))

    def step(acc: Column, k: Column) -> Column:
        k = k.cast("double")
        t = acc["t"] * c * (2 * k - 1 + odd) / (2 * k + odd)
        return F.struct(t.alias("t"), (acc["s"] + t).alias("s"))

    summed = F.aggregate(F.sequence(F.lit(1), terms - 1), start, step, lambda acc: acc["s"])
    return F.when(terms >= 2, summed).otherwise(F.lit(1.0))


#: Terms after which a series that halves at least has no more effect.
TAIL_TERMS = 60
#: Rounding alone leaves up to this much of 1 - r^2 in a perfect fit.
ROUNDING = 1e-14


def _tail_sum(c: Column, nu: Column, odd: Column) -> Column:
    first = F.floor(nu / 2).cast("int")
    start = F.struct(F.lit(1.0).alias("t"), F.when(first == 0, 1.0).otherwise(0.0).alias("s"))

    def step(acc: Column, k: Column) -> Column:
        t = acc["t"] * c * (2 * k - 1 + odd) / (2 * k + odd)
        return F.struct(t.alias("t"), (acc["s"] + F.when(k >= first, t).otherwise(0.0)).alias("s"))

    return F.aggregate(F.sequence(F.lit(1), first + TAIL_TERMS), start, step, lambda acc: acc["s"])


def correlation_p_value(r: str | Column, dof: str | Column) -> Column:
    """Two-sided p of Student's t test that a correlation ``r`` is zero.

    ``dof`` is the degrees of freedom (n - 2). Null when r is null or dof < 1;
    0 when |r| = 1.
    """
    r, nu = col_of(r).cast("double"), col_of(dof).cast("int")
    a = F.when(F.abs(r) > 1.0, F.lit(1.0)).otherwise(F.abs(r))
    c = (1.0 - a) * (1.0 + a)
    odd = (nu % 2).cast("double")
    s = _series_sum(c, nu.cast("double"), odd)
    two_over_pi = 2.0 / math.pi
    p = (
        F.when(nu == 1, 1.0 - two_over_pi * F.asin(a))
        .when(nu % 2 == 0, 1.0 - a * s)
        .otherwise(1.0 - two_over_pi * (F.asin(a) + a * F.sqrt(c) * s))
    )
    tail = a * _tail_sum(c, nu.cast("double"), odd) * F.when(nu % 2 == 0, 1.0).otherwise(two_over_pi * F.sqrt(c))
    p = F.when(c <= ROUNDING, F.lit(0.0)).when(c < 0.5, tail).otherwise(p)
    return F.when(r.isNotNull() & ~F.isnan(r) & (nu >= 1), F.when(a >= 1.0, F.lit(0.0)).otherwise(p))


def pearson_from_moments(sxy: str | Column, sxx: str | Column, syy: str | Column) -> Column:
    """Pearson r from centred sums of products; null when either side is constant."""
    sxy, sxx, syy = col_of(sxy), col_of(sxx), col_of(syy)
    r = F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
    return F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)


def exact_median(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The median of ``value`` per group, nulls left out; of two middle values their mean.

    Rows are counted by distinct value first, so a group with very many rows is as
    small as its list of values; running counts over that list find its middle.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)
    placed = counts.select(*keys, value, F.sum("_n").over(group.orderBy(value)).alias("_upto"), F.sum("_n").over(group).alias("_all"))
    middle = lambda at: F.min(F.when(F.col("_upto") >= at, F.col(value)))
    return placed.groupBy(*keys).agg(((middle(F.ceil(F.col("_all") / 2)) + middle(F.floor(F.col("_all") / 2) + 1)) / 2).alias(value))
