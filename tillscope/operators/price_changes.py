"""What happened to an item's quantity each time a branch changed its price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.columns import month_start, total
from tillscope.functions.stats import exact_median

#: Smaller differences between two months' prices are no change, in rupiah.
LEAST_CHANGE = 1.0
#: Calendar months compared on either side of a change.
MONTHS = 3


def price_change_effects(lines: DataFrame) -> DataFrame:
    """Per branch, item and month with a new price: both prices and the quantities of the item and the branch around it.

    A month's price is the median price before discount of its lines with sales; it is
    compared with the latest earlier month that has one. ``*_before`` sums the three
    calendar months before the change, ``*_after`` its own month and the next two.
    """
    dated = lines.select("branch", "menu", month_start("sales_date").alias("month"), "qty", "nett_sales", "discount")
    sold = dated.where((F.col("nett_sales") > 0) & (F.col("qty") > 0))
    prices = exact_median(sold.select("branch", "menu", "month", ((F.col("nett_sales") + F.col("discount")) / F.col("qty")).alias("price")), ["branch", "menu", "month"], "price")
    earlier = F.lag("price").over(Window.partitionBy("branch", "menu").orderBy("month"))
    changes = prices.select("branch", "menu", "month", earlier.alias("old_price"), F.col("price").alias("new_price")).where(F.abs(F.col("new_price") - F.col("old_price")) >= LEAST_CHANGE)

    items = dated.groupBy("branch", "menu", "month").agg(total("qty").alias("_qty"))
    number = F.year("month") * 12 + F.month("month")

    def around(monthly: DataFrame, keys: list[str], name: str) -> DataFrame:
        ordered = Window.partitionBy(*keys).orderBy(number)
        before, after = (F.coalesce(F.sum("_qty").over(ordered.rangeBetween(*span)), F.lit(0.0)) for span in ((-MONTHS, -1), (0, MONTHS - 1)))
        return monthly.select(*keys, "month", before.alias(f"{name}_before"), after.alias(f"{name}_after"))

    of_branch = items.groupBy("branch", "month").agg(total("_qty").alias("_qty"))
    return changes.join(around(items, ["branch", "menu"], "quantity"), ["branch", "menu", "month"]).join(around(of_branch, ["branch"], "branch"), ["branch", "month"]).select(
        "branch", "menu", "month", "old_price", "new_price", "quantity_before", "quantity_after", "branch_before", "branch_after")
