"""Analyses over clean sales lines. Each takes ``by``: extra grouping keys."""

from tillscope.operators.bundles import menu_bundles
from tillscope.operators.filters import (
    branch_date_bounds,
    date_bounds,
    dimension_values,
    filter_branches,
    filter_dates,
)
from tillscope.operators.forecast import forecast_error, staffing_forecast
from tillscope.operators.menu import menu_leaders, menu_quadrants
from tillscope.operators.names import unify_names, with_names
from tillscope.operators.optional import skipped_analyses
from tillscope.operators.outliers import implausible_sales, judge_prices, sales_with_and_without
from tillscope.operators.price_changes import price_change_effects
from tillscope.operators.pricing import (
    price_tier_performance,
    price_tiers,
    priced_items,
    with_price_tier,
)
from tillscope.operators.sales import (
    approx_monthly_sales,
    bill_totals,
    channel_leaders,
    channel_performance,
    menu_performance,
    menu_prices,
    monthly_sales,
)
from tillscope.operators.service import (
    hourly_service,
    load_correlation,
    peak_hours,
    prep_lines,
    prep_time_kpis,
)
from tillscope.operators.staff import waiter_leaders, waiter_performance
from tillscope.operators.summary import (
    executive_summary,
    growth_driver,
    health_breakdown,
    health_components,
    health_history,
    health_score,
    recommendations,
)
from tillscope.operators.trends import (
    best_worst_month,
    latest_month_kpis,
    momentum,
    monthly_series,
    moving_average,
    series_facts,
    trend_line,
    trend_summary,
    trend_test,
    year_over_year,
)

__all__ = [
    "forecast_error", "staffing_forecast",
    "implausible_sales", "judge_prices", "menu_bundles", "price_change_effects", "sales_with_and_without", "unify_names", "with_names",
    "approx_monthly_sales", "best_worst_month", "bill_totals", "branch_date_bounds",
    "channel_leaders", "channel_performance",
    "date_bounds", "dimension_values", "executive_summary",
    "filter_branches", "filter_dates", "growth_driver", "health_breakdown",
    "health_components", "health_history", "health_score", "hourly_service", "latest_month_kpis",
    "load_correlation", "menu_leaders", "menu_performance", "menu_prices",
    "menu_quadrants", "momentum", "monthly_sales", "monthly_series", "moving_average",
    "peak_hours", "prep_lines", "prep_time_kpis", "price_tier_performance", "price_tiers",
    "priced_items", "recommendations", "series_facts", "skipped_analyses", "trend_line",
    "trend_summary", "trend_test", "waiter_leaders", "waiter_performance",
    "with_price_tier", "year_over_year",
]
