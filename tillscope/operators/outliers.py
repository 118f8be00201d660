"""Lines keyed in with an amount far above what their item costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.columns import month_start, total
from tillscope.functions.stats import exact_median
from tillscope.storage import materialize

#: A unit price above this many times the item's typical one is implausible.
MOST_TIMES = 10.0
#: Up to this many items' prices are sent whole to every executor (some 100 bytes each).
BROADCAST_ITEMS = 1_000_000


def _unit_price() -> F.Column:
    return F.when((F.col("qty") != 0) & (F.col("nett_sales") != 0), F.abs(F.col("nett_sales") / F.col("qty")))


def typical_prices(lines: DataFrame) -> DataFrame:
    """Per menu item: the median unit price of its lines."""
    return exact_median(lines.select("menu", _unit_price().alias("typical_price")), ["menu"], "typical_price")


def judge_prices(lines: DataFrame, most_times: float = MOST_TIMES) -> DataFrame:
    """``lines`` with their item's ``typical_price`` and whether their own price is ``implausible``.

    The prices go to the lines: brought together by item, the lines of a best-seller would all meet in one task.
    """
    typical = materialize(typical_prices(lines))
    if typical.count() <= BROADCAST_ITEMS:
        typical = F.broadcast(typical)
    judged = lines.join(typical, "menu", "left")
    return judged.select(*lines.columns, "typical_price", F.coalesce(_unit_price() > most_times * F.col("typical_price"), F.lit(False)).alias("implausible"))


def implausible_sales(judged: DataFrame) -> DataFrame:
    """The implausible lines, each with the sales to expect at the typical price."""
    return judged.where("implausible").select(
        "line_id", "upload_id", "sales_date", "branch", "menu", "qty", "nett_sales", "typical_price",
        (F.col("typical_price") * F.col("qty")).alias("expected_sales"))


def sales_with_and_without(judged: DataFrame) -> DataFrame:
    """Each branch's monthly sales over all lines and over the plausible ones."""
    return judged.groupBy("branch", month_start("sales_date").alias("month")).agg(
        total("nett_sales").alias("sales"), F.coalesce(total(F.when(~F.col("implausible"), F.col("nett_sales"))), F.lit(0.0)).alias("plausible_sales"))
