"""Names and typical prices travel to the lines; the lines of a frequent value never meet in one task."""

from __future__ import annotations

from contextlib import contextmanager

from fixtures import twelve_lines
from pyspark.sql import functions as F

from tillscope import operators as op


@contextmanager
def large_tables(spark):
    """Spark plans joins as for tables too large to broadcast unasked."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.set(name, old)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def noted_lines(spark):
    """Made-up lines: each Rice has a kitchen note of its own, one Tea is in capitals, and a name holds a bracket."""
    menu = (F.when(F.col("menu") == "Rice", F.concat(F.lit("Rice  (no. "), F.col("line_id"), F.lit(") ")))
            .when((F.col("menu") == "Tea") & (F.col("qty") == F.lit(1)), "TEA")
            .when(F.col("menu") == "Soup", " Soup (hot)  bowl").otherwise(F.col("menu")))
    return twelve_lines(spark).withColumn("menu", menu)


def test_lines_get_the_names_of_their_values_without_a_shuffle(spark):
    lines = noted_lines(spark)
    with large_tables(spark):
        names = op.unify_names(lines)
        named = op.with_names(lines, names)
        assert "Exchange hashpartitioning" not in plan(named)
        got = {(r.line_id, r.menu) for r in named.select("line_id", "menu").collect()}
    name_of = {r.value: r.name for r in names.where("role = 'menu'").collect()}
    assert got == {(r.line_id, name_of[r.menu]) for r in lines.collect()}
    assert {"Rice", "Soup (hot) bowl"} <= {menu for _, menu in got}


def test_prices_are_judged_where_the_lines_are(spark):
    lines = twelve_lines(spark)
    with large_tables(spark):
        judged = op.judge_prices(lines, most_times=1.0)
        assert "Exchange hashpartitioning" not in plan(judged)
        got = {r.menu: r.typical_price for r in judged.collect()}
    assert got["Rice"] == 50.0 and judged.count() == lines.count()
