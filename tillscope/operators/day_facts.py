"""Lines summed up per day, so that any choice of dates and branches is answered without reading them again.

Three tables are stored, each from one scan of the lines:

- ``bills``: sales, discounts and lines per day, branch and bill. Bill numbers are kept, so a bill
  with lines on several days of a period still counts once;
- ``items``: quantity and sales per day, branch, city and menu item;
- ``service``: preparation times per day, branch, order hour and bill.

Their columns are named like those of lines, with the day as ``sales_date``. Analyses that add up
amounts or count distinct bills therefore read these tables as if they were lines; the functions
below serve the analyses that count lines.

Tables kept for many selections also say which rows are the only one of their bill. Most are, and
whatever days and branches are chosen, they count as one bill each without comparing bill numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions.columns import total
from tillscope.operators.filters import date_bounds
from tillscope.operators.keys import finish, keyed
from tillscope.operators.optional import missing_columns, skipped_analyses
from tillscope.operators.sales import SOLE_ROW, distinct_bills
from tillscope.operators.service import OPENING_HOURS, prep_lines

MICROSECONDS = 1_000_000


@dataclass(frozen=True)
class DayFacts:
    """The stored day tables of some lines; ``service`` is None if the lines lack kitchen times."""

    bills: DataFrame
    items: DataFrame
    service: DataFrame | None
    skipped: DataFrame

    def each(self, change: Callable[[DataFrame], DataFrame]) -> DayFacts:
        """The same facts with ``change``, such as a filter on days or branches, made to every table."""
        service = None if self.service is None else change(self.service)
        return DayFacts(change(self.bills), change(self.items), service, self.skipped)


def _by_day(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_moment", F.col("sales_date")).withColumn(
        "sales_date", F.to_date("sales_date").cast("timestamp_ntz"))


def _bills(lines: DataFrame) -> DataFrame:
    traits = [c for c in ("visit_purpose", "waiter", "city") if c in lines.columns]
    sums = [
        F.count(F.lit(1)).alias("lines"),
        total("nett_sales").alias("nett_sales"),
        F.min("_moment").alias("first_sale"),
        F.max("_moment").alias("last_sale"),
    ]
    if "discount" in lines.columns:
        sums.append(total("discount").alias("discount"))
    if not missing_columns(lines, "bill_totals"):
        sums.append(F.bool_or((F.col("discount") + F.col("bill_discount")) > 0).alias("discounted"))
    return _by_day(lines).groupBy("sales_date", "branch", "bill_number", *traits).agg(*sums)


def _items(lines: DataFrame) -> DataFrame:
    places = [c for c in ("city",) if c in lines.columns]
    return _by_day(lines).groupBy("sales_date", "branch", *places, "menu").agg(
        total("qty").alias("qty"), total("nett_sales").alias("nett_sales"))


def _service(lines: DataFrame) -> DataFrame:
    timed = prep_lines(lines, hours=None, keep=["sales_date"])
    return _by_day(timed).groupBy("sales_date", "branch", "hour", "bill_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.rint(F.col("prep_seconds") * MICROSECONDS).cast("bigint")).alias("prep_microseconds"),
        F.min("prep_seconds").alias("min_seconds"),
        F.max("prep_seconds").alias("max_seconds"),
    )


def _with_sole_rows(table: DataFrame) -> DataFrame:
    """``table`` with a column that is true for the only row of a bill; rows without a bill number have false."""
    several = table.groupBy("bill_number").agg(F.count(F.lit(1)).alias("_rows")).where(
        F.col("bill_number").isNotNull() & (F.col("_rows") > 1)).select("bill_number", F.lit(False).alias(SOLE_ROW))
    # Only the few numbers of ``several`` are held; the table streams past them without being sorted.
    return table.join(several.hint("shuffle_hash"), "bill_number", "left").withColumn(
        SOLE_ROW, F.coalesce(SOLE_ROW, F.col("bill_number").isNotNull()))


def store_day_facts(lines: DataFrame, folder: str, by_day: bool = True) -> DayFacts:
    """Sum up ``lines`` per day into tables under ``folder``, a new folder, and return them.

    ``by_day`` prepares the tables for many selections: rows are laid out by day, so a
    period reads only its own part of each table, and the only rows of bills are marked.
    It costs more shuffles, which tables that are read whole and once don't need.
    """
    tables = {"bills": _bills(lines), "items": _items(lines)}
    if not missing_columns(lines, "hourly_service"):
        tables["service"] = _service(lines)
    spread = {"bills": "bill_number", "items": "menu", "service": "bill_number"}

    def store(name: str) -> None:
        if not by_day:
            tables[name].write.parquet(f"{folder}/{name}")
            return
        # Marking rows and finding the bounds of the days both read the sums before they are written.
        sums = tables[name].persist(StorageLevel.DISK_ONLY)
        marked = _with_sole_rows(sums) if "bill_number" in sums.columns else sums
        try:
            marked.repartitionByRange("sales_date", "branch", spread[name]).write.parquet(f"{folder}/{name}")
        finally:
            sums.unpersist()

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(inheritable_thread_target(lines.sparkSession)(store), tables))
    skipped_analyses(lines).write.parquet(f"{folder}/skipped")
    return open_day_facts(lines.sparkSession, folder)


def open_day_facts(spark: SparkSession, folder: str) -> DayFacts:
    """The tables that :func:`store_day_facts` wrote to ``folder``."""
    skipped = spark.read.parquet(f"{folder}/skipped")
    timed = skipped.where("analysis = 'hourly_service'").isEmpty()
    bills, items = (spark.read.parquet(f"{folder}/{name}") for name in ("bills", "items"))
    return DayFacts(bills, items, spark.read.parquet(f"{folder}/service") if timed else None, skipped)


def date_bounds_of_days(bills: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """As :func:`date_bounds`, from the bills of each day."""
    df, keys = keyed(bills, by)
    ends = df.select(*keys, F.explode(F.array("first_sale", "last_sale")).alias("sales_date"))
    return finish(date_bounds(ends, keys), by)


def bill_totals_of_days(bills: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per non-null bill number: lines, sales and whether any line was discounted, over all days."""
    df, keys = keyed(bills, by)
    numbered = df.where(F.col("bill_number").isNotNull())
    summed = lambda rows: rows.groupBy(*keys, "bill_number").agg(
        F.sum("lines").alias("lines"), total("nett_sales").alias("sales"), F.bool_or("discounted").alias("discounted"))
    if SOLE_ROW not in df.columns:
        return finish(summed(numbered), by)
    sole = numbered.where(SOLE_ROW).select(*keys, "bill_number", "lines", F.col("nett_sales").alias("sales"), "discounted")
    return finish(sole.unionByName(summed(numbered.where(~F.col(SOLE_ROW)))), by)


def _mean_seconds() -> F.Column:
    return F.sum("prep_microseconds") / F.lit(float(MICROSECONDS)) / F.sum("lines")


def _open(service: DataFrame, hours: tuple[int, int] | None) -> DataFrame:
    return service if hours is None else service.where(F.col("hour").between(*hours))


def hourly_service_of_days(
    service: DataFrame, by: Sequence[str] = (), hours: tuple[int, int] | None = OPENING_HOURS
) -> DataFrame:
    """Per order hour: prep lines, mean prep seconds per line and distinct bills, over all days."""
    df, keys = keyed(service, by)
    out = _open(df, hours).groupBy(*keys, "hour").agg(
        F.sum("lines").alias("lines"), _mean_seconds().alias("avg_prep_seconds"),
        distinct_bills(df).alias("bills"))
    return finish(out, by)


def prep_time_kpis_of_days(
    service: DataFrame, by: Sequence[str] = (), hours: tuple[int, int] | None = OPENING_HOURS
) -> DataFrame:
    """Number of prep lines and their mean, shortest and longest preparation time, over all days."""
    df, keys = keyed(service, by)
    out = _open(df, hours).groupBy(*keys).agg(
        F.sum("lines").alias("lines"), _mean_seconds().alias("mean_seconds"),
        F.min("min_seconds").alias("min_seconds"), F.max("max_seconds").alias("max_seconds"))
    return finish(out, by)
