"""The whole dashboard as one job: select lines, then compute and store every result.

The selected lines are read three times, to sum up bills, items and preparation
times per day. Every panel is derived from these day tables or from results
already stored. The selection is a lazy filter over the clean lines, so its date
range reaches the Parquet scan, and each of the three scans reads only the columns
it needs.

Panels are independent, so their tables are written by concurrent Spark jobs
from a small pool of driver threads; Spark's scheduler interleaves their tasks
on the cluster. Analyses whose columns the lines lack are left out and listed in
``skipped_analyses``.

Every refresh writes a folder of its own, so readers of an earlier one are not
disturbed and all its tables belong together.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope import operators as op
from tillscope.operators.day_facts import (
    DayFacts,
    bill_totals_of_days,
    date_bounds_of_days,
    hourly_service_of_days,
    prep_time_kpis_of_days,
    store_day_facts,
)
from tillscope.operators.discounts import effectiveness_of_bills
from tillscope.operators.keys import finish, keyed
from tillscope.operators.menu import quadrants_of_items
from tillscope.operators.pricing import tier_totals, tiers_of_items
from tillscope.operators.regions import items_of_cities
from tillscope.operators.summary import (
    Findings,
    breakdown_from_facts,
    components_from_facts,
    driver_from_facts,
    recommendations_from,
    summary_from,
)
from tillscope.operators.trends import summary_from_facts
from tillscope.sources.tables import current_lines
from tillscope.storage import table_path

#: Result tables written at the same time.
CONCURRENT_WRITES = 4


def _base(facts: DayFacts, keys: list[str]) -> dict[str, Callable[[], DataFrame]]:
    bills, service = facts.bills, facts.service
    builds = {
        "monthly_sales": lambda: op.monthly_sales(bills, keys),
        "menu_performance": lambda: op.menu_performance(facts.items, keys),
        "channel_performance": lambda: op.channel_performance(bills, keys),
        "hourly_service": lambda: hourly_service_of_days(service, keys),
        "waiter_performance": lambda: op.waiter_performance(bills, keys),
        "city_performance": lambda: op.city_performance(bills, keys),
        "date_bounds": lambda: date_bounds_of_days(bills, keys),
        "bill_totals": lambda: bill_totals_of_days(bills, keys),
    }
    absent = {row.analysis for row in facts.skipped.select("analysis").distinct().collect()}
    return {name: build for name, build in builds.items() if name not in absent}


def _derived(base: dict[str, DataFrame], keys: list[str]) -> dict[str, Callable[[], DataFrame]]:
    """Tables that several panels start from."""
    items = base["menu_performance"].withColumnsRenamed({"quantity": "qty", "sales": "nett_sales"})
    return {
        "series_facts": lambda: op.series_facts(base["monthly_sales"], keys),
        "priced_items": lambda: op.priced_items(items, keys),
        "menu_prices": lambda: op.menu_prices(items, keys),
    }


def _panels(facts: DayFacts, base: dict[str, DataFrame], keys: list[str]) -> dict[str, Callable[[], DataFrame]]:
    monthly, series, priced = base["monthly_sales"], base["series_facts"], base["priced_items"]
    found = Findings(items=base["menu_performance"], channels=base.get("channel_performance"),
                     hourly=base.get("hourly_service"))
    branches = list(dict.fromkeys([*keys, "branch"]))
    panels = {
        "trend_test": lambda: series.select(*keys, "metric", "months", "slope", "intercept", "p_value", "status"),
        "latest_month_kpis": lambda: op.latest_month_kpis(monthly, keys),
        "year_over_year": lambda: series.select(
            *keys, "metric", "last_month", "last_value", "base_month", "base_value", "change"),
        "moving_average": lambda: op.moving_average(monthly, keys),
        "momentum": lambda: series.select(*keys, "metric", "momentum"),
        "trend_line": lambda: op.trend_line(monthly, keys),
        "best_worst_month": lambda: series.select(
            *keys, "metric", "best_month", "best_value", "worst_month", "worst_value"),
        "trend_summary": lambda: summary_from_facts(series, keys),
        "health_components": lambda: components_from_facts(series, keys),
        "health_score": lambda: breakdown_from_facts(series, keys).select(*keys, "score", "status"),
        "growth_driver": lambda: driver_from_facts(series, keys),
        "menu_quadrants": lambda: quadrants_of_items(found.items, keys),
        "menu_leaders": lambda: op.menu_leaders(quadrants_of_items(found.items, keys), keys),
        "dimension_values": lambda: facts.bills.select(*branches).distinct().orderBy(*branches),
        "price_tiers": lambda: tiers_of_items(priced, keys),
        "price_tier_performance": lambda: tier_totals(priced, keys),
        "recommendations": lambda: recommendations_from(found, keys),
        "executive_summary": lambda: summary_from(series, found, keys),
    }
    if found.channels is not None:
        panels["channel_leaders"] = lambda: op.channel_leaders(found.channels, keys)
    if found.hourly is not None:
        panels |= {
            "hourly_service_all_day": lambda: hourly_service_of_days(facts.service, keys, hours=None),
            "prep_time_kpis": lambda: prep_time_kpis_of_days(facts.service, keys),
            "peak_hours": lambda: op.peak_hours(found.hourly, keys),
            "load_correlation": lambda: op.load_correlation(found.hourly, keys),
        }
    if "waiter_performance" in base:
        panels["waiter_leaders"] = lambda: op.waiter_leaders(base["waiter_performance"], keys)
    if "bill_totals" in base:
        panels["discount_effectiveness"] = lambda: effectiveness_of_bills(base["bill_totals"], keys)
    if "city_performance" in base:
        panels |= {
            "top_cities": lambda: op.top_cities(base["city_performance"], keys),
            "city_top_items": lambda: items_of_cities(facts.items, base["city_performance"], keys),
        }
    return panels


def store_panels(
    facts: DayFacts, folder: str, by: Sequence[str] = (), concurrency: int = CONCURRENT_WRITES
) -> dict[str, DataFrame]:
    """Compute every analysis of the lines behind ``facts``, per group of ``by``, and store each as ``<folder>/<name>``."""
    spark = facts.bills.sparkSession
    keys = keyed(facts.bills, by)[1]
    facts = facts.each(lambda table: keyed(table, by)[0])
    written: dict[str, DataFrame] = {}

    def store(item: tuple[str, Callable[[], DataFrame]]) -> tuple[str, DataFrame]:
        # Tables are stored without the scope column; it comes back on reading.
        name, build = item
        finish(build(), by).write.parquet(f"{folder}/{name}")
        return name, keyed(spark.read.parquet(f"{folder}/{name}"), by)[0]

    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        for builds in (lambda: _base(facts, keys), lambda: _derived(written, keys), lambda: _panels(facts, written, keys)):
            written.update(pool.map(inheritable_thread_target(spark)(store), builds().items()))
    written.update([store(("skipped_analyses", lambda: facts.skipped))])
    return {name: finish(df, by) for name, df in written.items()}


def refresh(
    lines: DataFrame,
    out_dir: str,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    branches: Sequence[str] | None = None,
    concurrency: int = CONCURRENT_WRITES,
) -> DataFrame:
    """Compute and store every analysis for the selection in a new folder under ``out_dir``.

    Returns one row per stored table: its name, rows and path.
    """
    folder = f"{out_dir}/{uuid.uuid4().hex}"
    selection = op.filter_branches(op.filter_dates(lines, start, end), branches)
    facts = store_day_facts(selection, f"{folder}/day_facts", by_day=False)
    counts = [
        df.groupBy().count().select(F.lit(name).alias("table"), F.col("count").alias("rows"),
                                    F.lit(f"{folder}/{name}").alias("path"))
        for name, df in store_panels(facts, folder, concurrency=concurrency).items()
    ]
    manifest = counts[0]
    for c in counts[1:]:
        manifest = manifest.unionByName(c)
    return lines.sparkSession.createDataFrame(manifest.collect(), manifest.schema)


def branch_summaries(lines: DataFrame, out_dir: str) -> DataFrame:
    """The executive summary of every branch from lines that may lack optional columns.

    Analyses that need a missing column are left out of the advice and written
    to ``<out_dir>/skipped_analyses`` with that column's name.
    """
    op.skipped_analyses(lines).write.parquet(f"{out_dir}/skipped_analyses")
    return op.executive_summary(lines, ["branch"])


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    branches: Sequence[str] | None = None,
) -> DataFrame:
    """Refresh the dashboard for the chosen dates and branches, by default all lines of ``data_dir``."""
    return refresh(current_lines(spark, data_dir), table_path(spark, "dashboard"), start, end, branches)
