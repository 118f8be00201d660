"""Ready-to-run jobs: each reads the till tables in ``data_dir`` and returns a DataFrame.

``data_dir`` holds one Parquet table per name: ``pos_lines`` (typed lines of
the current tills), ``pos_export_raw`` (text exports of older tills) and
``uploads`` (one row per export file). Jobs that produce a table someone keeps
(clean lines, quarantine, combined lines) write it under the session's shared
folder (``spark.checkpoint.dir``) and return the written table.

Every job is lazy except those writes; the caller decides when to act.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillscope import operators as op
from tillscope.sources import raw_export
from tillscope.sources.combined import combine_sources
from tillscope.sources.tables import current_lines as clean_current_lines
from tillscope.sources.tables import read_table
from tillscope.sources.uploads import upload_audit as audit_uploads
from tillscope.sources.uploads import upload_corrections as compare_resent_files
from tillscope.storage import materialize, table_path, write_table

TYPED_LINES = "pos_lines"
TEXT_EXPORT = "pos_export_raw"
UPLOADS = "uploads"

#: The default date selection of the dashboard: the first half of 2024.
DEFAULT_PERIOD = ("2024-01-01", "2024-06-30")
#: The default branch selection: the chain's head-office branch.
DEFAULT_BRANCHES = ("Dapur Senja Karangsari Pusat #00000",)
BRANCH = ["branch"]
#: The day after whose sales the staffing forecast is made by default.
FORECAST_MADE_ON = "2024-11-30"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_current_lines(spark, data_dir)


def _export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TEXT_EXPORT)


def _monthly(spark: SparkSession, data_dir: str, by=()) -> DataFrame:
    return op.monthly_sales(_lines(spark, data_dir), by)


def _hourly(spark: SparkSession, data_dir: str, by=()) -> DataFrame:
    return op.hourly_service(_lines(spark, data_dir), by)


# -- clean lines and selections ------------------------------------------------

def current_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean till line table (replacing it) and return it."""
    return write_table(_lines(spark, data_dir), table_path(spark, "current_lines"))


def filter_dates(spark: SparkSession, data_dir: str, start: str = DEFAULT_PERIOD[0],
                 end: str = DEFAULT_PERIOD[1]) -> DataFrame:
    """Current lines whose calendar sales date lies in [start, end], both ends included."""
    return op.filter_dates(_lines(spark, data_dir), start, end)


def filter_branches(spark: SparkSession, data_dir: str, branches=DEFAULT_BRANCHES) -> DataFrame:
    """Current lines of the listed branches, compared exactly."""
    return op.filter_branches(_lines(spark, data_dir), branches)


def prep_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prep lines: kitchen preparation seconds and order hour, within opening hours and 0 to 3600 s."""
    return op.prep_lines(_lines(spark, data_dir))


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct branch names of the current lines, ascending, for choosing branches."""
    return op.dimension_values(_lines(spark, data_dir), "branch")


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sales date of the current lines and their calendar days."""
    return op.date_bounds(_lines(spark, data_dir))


def branch_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch: first and last sales date and the number of months with lines."""
    return op.branch_date_bounds(_lines(spark, data_dir))


# -- sales, channels, menu ----------------------------------------------------

def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month: sales, distinct bills and average order value."""
    return _monthly(spark, data_dir)


def branch_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch and calendar month: sales, distinct bills and average order value."""
    return _monthly(spark, data_dir, BRANCH)


def approx_monthly_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales with an approximate (HyperLogLog++) count of distinct bills."""
    return op.approx_monthly_sales(_lines(spark, data_dir))


def approx_branch_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch and month: sales with an approximate count of distinct bills."""
    return op.approx_monthly_sales(_lines(spark, data_dir), BRANCH)


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sales channel: sales, bills, order value, share of sales and ranks."""
    return op.channel_performance(_lines(spark, data_dir))


def branch_channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch and channel: sales, bills, order value, share of the branch's sales and ranks."""
    return op.channel_performance(_lines(spark, data_dir), BRANCH)


def channel_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel with the most sales and the one with the highest order value."""
    return op.channel_leaders(op.channel_performance(_lines(spark, data_dir)))


def branch_channel_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch: its top channel by sales and by order value."""
    return op.channel_leaders(op.channel_performance(_lines(spark, data_dir), BRANCH), BRANCH)


def menu_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per menu item: total quantity and sales."""
    return op.menu_performance(_lines(spark, data_dir))


def menu_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item with positive total quantity: average selling price."""
    return op.menu_prices(_lines(spark, data_dir))


def menu_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item as star, workhorse, puzzle or dog against the item means."""
    return op.menu_quadrants(_lines(spark, data_dir))


def branch_menu_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu quadrants of every branch against its own item means."""
    return op.menu_quadrants(_lines(spark, data_dir), BRANCH)


def menu_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top star by sales and the top workhorse by quantity."""
    return op.menu_leaders(op.menu_quadrants(_lines(spark, data_dir)))


def branch_menu_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch: its top star by sales and top workhorse by quantity."""
    return op.menu_leaders(op.menu_quadrants(_lines(spark, data_dir), BRANCH), BRANCH)


def bill_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bill number: lines, sales and whether any line was discounted."""
    return op.bill_totals(_lines(spark, data_dir))


# -- price tiers ----------------------------------------------------------------

def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four price tiers of the priced items by optimal one-dimensional 4-means."""
    return op.price_tiers(_lines(spark, data_dir))


def branch_price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price tiers of every branch's items from that branch's own average prices."""
    return op.price_tiers(_lines(spark, data_dir), BRANCH)


def with_price_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current line tagged with its item's price tier (null without one)."""
    return op.with_price_tier(_lines(spark, data_dir))


def price_tier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per price tier: distinct items, quantity and sales, cheapest first."""
    return op.price_tier_performance(_lines(spark, data_dir))


def branch_price_tier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and quantity per price tier of every branch, each from its own tiers."""
    return op.price_tier_performance(_lines(spark, data_dir), BRANCH)


# -- kitchen service ------------------------------------------------------------

def hourly_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order hour in opening hours: prep lines, mean prep seconds per line, distinct bills."""
    return _hourly(spark, data_dir)


def hourly_service_all_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly service profile over all 24 order hours."""
    return op.hourly_service(_lines(spark, data_dir), hours=None)


def branch_hourly_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch and order hour: prep lines, mean prep seconds and distinct bills."""
    return _hourly(spark, data_dir, BRANCH)


def approx_hourly_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly service profile with an approximate count of distinct bills."""
    return op.hourly_service(_lines(spark, data_dir), approx_rsd=op.sales.APPROX_BILLS_RSD)


def branch_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest and slowest order hour of every branch."""
    return op.peak_hours(_hourly(spark, data_dir, BRANCH), BRANCH)


def prep_time_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of prep lines and their mean, shortest and longest preparation time."""
    return op.prep_time_kpis(_lines(spark, data_dir))


def branch_prep_time_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch: prep lines and their mean, shortest and longest preparation time."""
    return op.prep_time_kpis(_lines(spark, data_dir), BRANCH)


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order hour with the most bills and the one with the longest mean preparation."""
    return op.peak_hours(_hourly(spark, data_dir))


def load_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman correlation between bills and mean prep time across order hours, with its p-value."""
    return op.load_correlation(_hourly(spark, data_dir))


def branch_load_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load correlation of every branch over its own order hours."""
    return op.load_correlation(_hourly(spark, data_dir, BRANCH), BRANCH)


# -- staff, discounts, regions -------------------------------------------------

def waiter_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per waiter: sales, bills, item discount, order value and discount rate."""
    return op.waiter_performance(_lines(spark, data_dir))


def branch_waiter_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch and waiter: sales, bills, item discount, order value and discount rate."""
    return op.waiter_performance(_lines(spark, data_dir), BRANCH)


def waiter_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top waiter by sales, by order value and by discount rate."""
    return op.waiter_leaders(op.waiter_performance(_lines(spark, data_dir)))


def branch_waiter_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top waiter by sales, order value and discount rate within every branch."""
    return op.waiter_leaders(op.waiter_performance(_lines(spark, data_dir), BRANCH), BRANCH)


def discount_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean bill value with and without a discount, the uplift and a verdict."""
    return op.discount_effectiveness(_lines(spark, data_dir))


def branch_discount_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount effectiveness of every branch over its own bills."""
    return op.discount_effectiveness(_lines(spark, data_dir), BRANCH)


def city_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: sales, bills and order value, when the lines span at least two cities."""
    return op.city_performance(_lines(spark, data_dir))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three cities with the highest sales."""
    return op.top_cities(op.city_performance(_lines(spark, data_dir)))


def city_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five items with the highest quantity in each of the three top cities."""
    return op.city_top_items(_lines(spark, data_dir))


# -- monthly trends -------------------------------------------------------------

def latest_month_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last month's sales, bills and order value with the change from the month row before."""
    return op.latest_month_kpis(_monthly(spark, data_dir))


def branch_latest_month_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch: its latest month's figures and their change from its previous month row."""
    return op.latest_month_kpis(_monthly(spark, data_dir, BRANCH), BRANCH)


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric: the change of the last month against the month row twelve rows earlier."""
    return op.year_over_year(_monthly(spark, data_dir))


def branch_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch and metric: the change against the month row twelve rows earlier."""
    return op.year_over_year(_monthly(spark, data_dir, BRANCH), BRANCH)


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing three-row moving average of sales, bills and order value."""
    return op.moving_average(_monthly(spark, data_dir))


def branch_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing three-row moving averages of every branch's monthly series."""
    return op.moving_average(_monthly(spark, data_dir, BRANCH), BRANCH)


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric: 'positive' when the last moving average beats the previous one, else 'slowing'."""
    return op.momentum(_monthly(spark, data_dir))


def trend_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric: least-squares slope over months and the two-sided t-test of a zero slope."""
    return op.trend_test(_monthly(spark, data_dir))


def branch_trend_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend test of every branch's monthly series."""
    return op.trend_test(_monthly(spark, data_dir, BRANCH), BRANCH)


def trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted straight-line value of each monthly series at every month."""
    return op.trend_line(_monthly(spark, data_dir))


def best_worst_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric: the months with the highest and the lowest value."""
    return op.best_worst_month(_monthly(spark, data_dir))


def trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric: status, momentum, yearly change, best and worst month and a sentence."""
    return op.trend_summary(_monthly(spark, data_dir))


def branch_trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend summary of every branch's monthly series."""
    return op.trend_summary(_monthly(spark, data_dir, BRANCH), BRANCH)


# -- health and summary ---------------------------------------------------------

def health_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, momentum and yearly-change points of the business health score."""
    return op.health_components(_monthly(spark, data_dir))


def health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The business health score (-11 to 11) and its status band."""
    return op.health_score(_monthly(spark, data_dir))


def branch_health_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health score, status and component points of every branch."""
    return op.health_breakdown(_monthly(spark, data_dir, BRANCH), BRANCH)


def branch_health_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The health score of every branch as it stood at the end of each month, from its third month on."""
    return op.health_history(_monthly(spark, data_dir, BRANCH), BRANCH)


def growth_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """What drives the sales trend: order value, bill volume or eroding order value."""
    return op.growth_driver(_monthly(spark, data_dir))


def branch_growth_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The growth driver of every branch."""
    return op.growth_driver(_monthly(spark, data_dir, BRANCH), BRANCH)


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five ordered actions from the menu, channel and service findings."""
    return op.recommendations(_lines(spark, data_dir))


def branch_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five ordered actions for every branch from its own findings."""
    return op.recommendations(_lines(spark, data_dir), BRANCH)


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: health score and status, yearly change, sales trend, driver, points and actions."""
    return op.executive_summary(_lines(spark, data_dir))


def branch_executive_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The executive summary of every branch with at least three months."""
    return op.executive_summary(_lines(spark, data_dir), BRANCH)


# -- text exports of older tills --------------------------------------------------

def map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which header of the text export plays each canonical role."""
    export = _export(spark, data_dir)
    return raw_export.role_table(spark, raw_export.resolve_roles(export.columns))


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export row: parsed sales, kitchen-in and kitchen-out times and the order hour."""
    export = _export(spark, data_dir)
    return raw_export.coerce_timestamps(export, raw_export.resolve_roles(export.columns))


def coerce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export row: quantity, nett sales and discounts, 0 when the text is not a number."""
    export = _export(spark, data_dir)
    return raw_export.coerce_measures(export, raw_export.resolve_roles(export.columns))


def fill_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export row: the text roles with null as 'N/A'."""
    export = _export(spark, data_dir)
    return raw_export.fill_dimensions(export, raw_export.resolve_roles(export.columns))


def ingest_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parsed export lines and the quarantine; return the parsed lines."""
    export = _export(spark, data_dir)
    mapping = raw_export.resolve_roles(export.columns)
    write_table(raw_export.quarantined_rows(export, mapping), table_path(spark, "export_quarantine"))
    return write_table(raw_export.clean_export(export, mapping), table_path(spark, "export_lines"))


def upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: rows delivered, rows without a valid sales date, sales span and replacement."""
    return audit_uploads(read_table(spark, data_dir, TYPED_LINES), _export(spark, data_dir),
                         read_table(spark, data_dir, UPLOADS))


def upload_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that a re-sent till file added, removed or changed against the file it replaces."""
    return compare_resent_files(read_table(spark, data_dir, TYPED_LINES), read_table(spark, data_dir, UPLOADS))


# -- both till generations ---------------------------------------------------------

def _all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    export = _export(spark, data_dir)
    return combine_sources(_lines(spark, data_dir), raw_export.clean_export(export))


def all_sources_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the combined clean line table of both till generations and return it."""
    return write_table(_all_lines(spark, data_dir), table_path(spark, "all_sources_lines"))


def all_sources_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales, bills and order value over both till generations."""
    return op.monthly_sales(_all_lines(spark, data_dir))


def all_sources_branch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health score and status of every branch of either till generation."""
    return op.health_breakdown(op.monthly_sales(_all_lines(spark, data_dir), BRANCH), BRANCH)


def all_sources_executive_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The executive summary of every branch of either till generation, from both sources' lines."""
    return op.executive_summary(_all_lines(spark, data_dir), BRANCH)


def all_sources_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five ordered actions for every branch of either till generation."""
    return op.recommendations(_all_lines(spark, data_dir), BRANCH)


def all_sources_city_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """City sales, bills and order value over both till generations."""
    return op.city_performance(_all_lines(spark, data_dir))


# -- names, keying errors, prices and bundles ----------------------------------

def unify_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one name of every spelling in the lines; also stores the lines with their names as ``unified_lines``."""
    lines = _lines(spark, data_dir)
    names = materialize(op.unify_names(lines))
    write_table(op.with_names(lines, names), table_path(spark, "unified_lines"))
    return names


def implausible_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines keyed in far above their item's price.

    Also stores the other lines as ``plausible_lines`` and each branch's monthly
    sales with and without the reported ones as ``plausible_monthly_sales``.
    """
    lines = _lines(spark, data_dir)
    named = op.with_names(lines, op.unify_names(lines, ["menu"]), ["menu"])
    judged = write_table(op.judge_prices(named), table_path(spark, "judged_lines"))
    write_table(judged.where("not implausible").select(lines.columns), table_path(spark, "plausible_lines"))
    write_table(op.sales_with_and_without(judged), table_path(spark, "plausible_monthly_sales"))
    return op.implausible_sales(judged)


def price_change_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantities before and after every price change of an item in a branch, keying errors left out."""
    lines, roles = _lines(spark, data_dir), ["branch", "menu"]
    named = op.with_names(lines, op.unify_names(lines, roles), roles)
    return op.price_change_effects(op.judge_prices(named).where("not implausible"))


def staffing_forecast(spark: SparkSession, data_dir: str, made_on: str = FORECAST_MADE_ON, days: int = 31) -> DataFrame:
    """Bills to expect in every branch, day and opening hour of the month after ``made_on``.

    Also stores its error on those days beside that of repeating the last week, as ``staffing_forecast_error``.
    """
    lines, date = _lines(spark, data_dir), dt.date.fromisoformat(made_on)
    named = op.with_names(lines, materialize(op.unify_names(lines, BRANCH)), BRANCH)
    forecast = materialize(op.staffing_forecast(named, date, days))
    write_table(op.forecast_error(named, forecast, date, days), table_path(spark, "staffing_forecast_error"))
    return forecast


def menu_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items bought together with each branch's workhorses."""
    return op.menu_bundles(_lines(spark, data_dir))


__all__ = [name for name, value in dict(globals()).items()
           if callable(value) and not name.startswith("_") and getattr(value, "__module__", "") == __name__]
