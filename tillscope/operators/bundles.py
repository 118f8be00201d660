"""Menu items that are bought together with a branch's workhorses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.operators.menu import menu_quadrants
from tillscope.storage import materialize


def menu_bundles(lines: DataFrame) -> DataFrame:
    """Per branch, workhorse and partner on a common bill: their bills, common bills and lift.

    Lines are gathered to one set of items a bill. Each bill then counts itself,
    its items and its pairs with a workhorse in one aggregate, so lines are shuffled once.
    A lift above 1 means bought together more often than by chance.
    """
    work = menu_quadrants(lines, ["branch"]).where("quadrant = 'workhorse'").groupBy("branch").agg(F.collect_set("menu").alias("_work"))
    bills = lines.where("bill_number is not null").groupBy("branch", "bill_number").agg(F.collect_set("menu").alias("_items"))
    pair = lambda w, p: F.struct(w.alias("workhorse"), p.alias("partner"))
    none = F.lit(None).cast("string")
    own = F.transform("_items", lambda i: pair(none, i))
    common = F.flatten(F.transform(F.array_intersect("_items", "_work"), lambda w: F.transform(F.filter("_items", lambda i: i != w), lambda i: pair(w, i))))
    counted = bills.join(work, "branch").select("branch", F.inline(F.concat(F.array(pair(none, none)), own, common)))
    counts = materialize(counted.groupBy("branch", "workhorse", "partner").agg(F.count(F.lit(1)).alias("n")))
    items = counts.where("workhorse is null and partner is not null")
    found = (
        counts.where("workhorse is not null").withColumnRenamed("n", "bills_together")
        .join(items.select("branch", F.col("partner").alias("workhorse"), F.col("n").alias("workhorse_bills")), ["branch", "workhorse"])
        .join(items.select("branch", "partner", F.col("n").alias("partner_bills")), ["branch", "partner"])
        .join(counts.where("partner is null").select("branch", F.col("n").alias("_bills")), "branch")
    )
    lift = F.col("bills_together").cast("double") * F.col("_bills") / (F.col("workhorse_bills").cast("double") * F.col("partner_bills"))
    return found.select("branch", "workhorse", "partner", "workhorse_bills", "partner_bills", "bills_together", lift.alias("lift"))
