"""Analyses that need columns an export may lack.

An absent column is not a column of nulls: filling it would give advice on
filler values. Composite reports therefore leave out every analysis whose
columns are missing, and ``skipped_analyses`` says which ones and why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

OPTIONAL_COLUMNS = {
    "channel_performance": ("visit_purpose",),
    "hourly_service": ("sales_date_in", "sales_date_out", "order_time"),
    "waiter_performance": ("waiter", "discount"),
    "bill_totals": ("discount", "bill_discount"),
    "city_performance": ("city",),
}


def missing_columns(lines: DataFrame, analysis: str) -> list[str]:
    """Columns that ``analysis`` needs and ``lines`` lacks."""
    return [c for c in OPTIONAL_COLUMNS.get(analysis, ()) if c not in lines.columns]


def skipped_analyses(lines: DataFrame) -> DataFrame:
    """One row per analysis that ``lines`` cannot support and column it misses."""
    rows = [(analysis, column) for analysis in OPTIONAL_COLUMNS for column in missing_columns(lines, analysis)]
    return lines.sparkSession.createDataFrame(rows, "analysis string, missing_column string")
