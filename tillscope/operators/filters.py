"""Selections over the clean lines: dates, branches, and the values to choose from."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.columns import month_start
from tillscope.operators.keys import finish, keyed


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def filter_dates(lines: DataFrame, start: str | dt.date | None, end: str | dt.date | None) -> DataFrame:
    """Lines whose calendar sales date lies in [start, end], both ends included; ``None`` leaves an end open.

    Written as a range on the timestamp itself, so the comparison reaches the
    Parquet scan as a pushed filter.
    """
    if start is not None:
        first = F.lit(f"{_as_date(start).isoformat()} 00:00:00").cast("timestamp_ntz")
        lines = lines.where(F.col("sales_date") >= first)
    if end is not None:
        last = F.lit(f"{_as_date(end).isoformat()} 23:59:59.999999").cast("timestamp_ntz")
        lines = lines.where(F.col("sales_date") <= last)
    return lines


def filter_branches(lines: DataFrame, branches: Sequence[str] | None) -> DataFrame:
    """Lines of the listed branches, compared exactly; ``None`` keeps every branch."""
    if branches is None:
        return lines
    names = list(branches)
    if not names:
        return lines.where(F.lit(False))
    return lines.where(F.col("branch").isin(names))


def dimension_values(lines: DataFrame, column: str = "branch") -> DataFrame:
    """Distinct values of a column, ascending in code-point order."""
    return lines.select(column).distinct().orderBy(column)


def date_bounds(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """First and last sales date, and their calendar days."""
    df, keys = keyed(lines, by)
    out = (
        df.groupBy(*keys)
        .agg(F.min("sales_date").alias("first_sale"), F.max("sales_date").alias("last_sale"))
        .select(*keys, "first_sale", "last_sale",
                F.to_date("first_sale").alias("first_day"), F.to_date("last_sale").alias("last_day"))
    )
    return finish(out, by)


def branch_date_bounds(lines: DataFrame) -> DataFrame:
    """Per branch: first and last sales date and the number of months with lines."""
    return lines.groupBy("branch").agg(
        F.min("sales_date").alias("first_sale"),
        F.max("sales_date").alias("last_sale"),
        F.count_distinct(month_start("sales_date")).alias("months"),
    )
