"""Grouping keys shared by every analysis.

Each analysis takes ``by``: extra grouping columns. ``by=()`` answers for the
whole business; ``by=["branch"]`` answers for every branch in one job. To keep
one code path, an empty ``by`` is run as a grouping on a constant scope
column, which has the semantics of a grouped aggregate (no group, no row), and
the column is dropped from the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SCOPE = "_scope"


def keyed(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """The frame and the grouping keys to use for it."""
    keys = list(by)
    if keys:
        return df, keys
    if SCOPE not in df.columns:
        df = df.withColumn(SCOPE, F.lit(0))
    return df, [SCOPE]


def finish(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Drop the scope column again when the caller asked for the whole business."""
    return df if list(by) else df.drop(SCOPE)


def within(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys)


def first_by(value: Column, *order: Column) -> Column:
    """The ``value`` of the row that sorts first by ``order`` (an aggregate)."""
    return F.min_by(value, F.struct(*order))


def tie_rank(keys: Sequence[str], *order: Column) -> Column:
    """1, 2, ... within each group in the given order; used on small aggregates."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("int")


def attach(left: DataFrame, per_group: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``per_group`` (at most one row per group) to ``left`` on the group keys.

    For the whole business there is one group, so the single row is attached
    as an uncorrelated scalar subquery: no join, no shuffle of ``left``.
    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'.
    """
    keys = list(keys)
    if keys != [SCOPE]:
        return left.join(per_group, keys, how)
    values = [c for c in per_group.columns if c != SCOPE]
    packed = per_group.select(F.struct(F.lit(True).alias("_found"), *values).alias("_row")).scalar()
    out = left.withColumn("_attached", packed)
    found = F.col("_attached._found").isNotNull()
    if how in ("inner", "left_semi"):
        out = out.where(found)
    elif how == "left_anti":
        out = out.where(~found)
    if how in ("left_semi", "left_anti"):
        return out.drop("_attached")
    return out.select(*left.columns, *[F.col("_attached")[v].alias(v) for v in values])
