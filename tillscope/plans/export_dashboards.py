"""From a text export to finished dashboards, for all branches together and for each one.

The steps a user of the dashboard takes by hand run as one job: map the export's
columns to roles, parse its lines, set undated rows aside, choose dates and
branches, then compute and store every analysis. Optional roles without a column
are dropped, not filled, so no analysis reads filler values.

The cleaned lines are summed up per day and stored. Further choices of dates and
branches are answered from these day tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillscope import operators as op
from tillscope.operators.day_facts import DayFacts, store_day_facts
from tillscope.plans.dashboard import store_panels
from tillscope.sources.raw_export import clean_export, quarantined_rows, resolve_roles

#: The dashboard's name for all branches together.
ALL_BRANCHES = "Semua Cabang (Gabungan)"
#: The analyses whose figures are listed, with the column that names their rows.
LISTED = {
    "monthly_sales": "month",
    "channel_performance": "channel",
    "menu_quadrants": "menu",
    "hourly_service": "hour",
    "waiter_performance": "waiter",
    "discount_effectiveness": None,
    "city_performance": "city",
    "executive_summary": None,
}


#: The columns that tell apart the selections of one answer.
SELECTION = ("range_start", "range_end", "together", "selection")


def figures(tables: Mapping[str, DataFrame], by: Sequence[Column]) -> DataFrame:
    """The numeric results of stored analyses as rows (columns of ``by``, analysis, item, measure, value)."""
    parts = []
    for analysis, key in LISTED.items():
        if analysis not in tables:
            continue
        table = tables[analysis]
        item = F.lit("") if key is None else F.col(key).cast("string")
        measures = [f.name for f in table.schema if isinstance(f.dataType, NumericType) and f.name != key]
        values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        parts.append(table.select(*by, F.lit(analysis).alias("analysis"), item.alias("item"), F.inline(values)))
    return reduce(DataFrame.unionByName, parts)


def prepare_export(
    export: DataFrame, folder: str, mapping: Mapping[str, str | None] | None = None, formats: Sequence[str] = ()
) -> DayFacts:
    """Clean ``export`` once and store what later selections need under ``folder``, a new folder.

    ``mapping`` overrides the suggested column of any role (None leaves a role
    out), and ``formats`` are date patterns to accept besides the usual ones. A
    required role without a column, or a column with two roles, is an error.
    Written are ``lines``, ``quarantine`` (rows without a valid sales date) and
    ``day_facts``.
    """
    roles = resolve_roles(export.columns, mapping)
    quarantined_rows(export, roles, formats).write.parquet(f"{folder}/quarantine")
    absent = [role for role, column in roles.items() if column is None]
    clean_export(export, roles, formats).drop(*absent).write.parquet(f"{folder}/lines")
    return store_day_facts(export.sparkSession.read.parquet(f"{folder}/lines"), f"{folder}/day_facts")


def export_dashboards(
    export: DataFrame,
    out_dir: str,
    mapping: Mapping[str, str | None] | None = None,
    formats: Sequence[str] = (),
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    branches: Sequence[str] | None = None,
) -> DataFrame:
    """Store the dashboards of ``export`` under ``out_dir``, a new folder, and return their figures.

    Besides the tables of :func:`prepare_export`, which says what ``mapping`` and
    ``formats`` do, ``all`` and ``branch`` are written: every analysis, for all
    lines and for each branch.
    """
    facts = prepare_export(export, out_dir, mapping, formats).each(
        lambda days: op.filter_branches(op.filter_dates(days, start, end), branches))
    together = store_panels(facts, f"{out_dir}/all")
    each = store_panels(facts, f"{out_dir}/branch", by=["branch"])
    return figures(together, [F.lit(ALL_BRANCHES).alias("selection")]).unionByName(
        figures(each, [F.col("branch").alias("selection")]))


def _in_selections(days: DataFrame, ranges: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Every day row once for each selection it belongs to: all branches and its own, in every range that holds its day."""
    day = F.to_date("sales_date")
    holding = [
        F.when(day.between(F.lit(start), F.lit(end)),
               F.struct(F.lit(start).alias("range_start"), F.lit(end).alias("range_end")))
        for start, end in ranges
    ]
    branches = F.array(
        F.struct(F.lit(True).alias("together"), F.lit(ALL_BRANCHES).alias("selection")),
        F.struct(F.lit(False).alias("together"), F.col("branch").alias("selection")))
    return days.select("*", F.inline(F.array_compact(F.array(*holding)))).select("*", F.inline(branches))


def selection_dashboards(
    facts: DayFacts,
    out_dir: str,
    ranges: Sequence[tuple[str | dt.date, str | dt.date]],
    branches: Sequence[str] | None = None,
) -> DataFrame:
    """The dashboards of several date ranges, for all branches together and for each one, from stored day tables.

    ``ranges`` are pairs of first and last day, both included; they may overlap,
    and a range given twice is answered once. ``branches`` limits the lines to
    some branches. Every analysis is stored as a table under ``out_dir``, a new
    folder, with the selection in the columns ``range_start``, ``range_end``,
    ``together`` (true for all branches) and ``selection``. All selections are
    answered by the same jobs, and none reads the lines. Returns the figures; a
    range without lines has none.
    """
    spans = sorted({tuple(dt.date.fromisoformat(str(day)) for day in span) for span in ranges})
    if not spans:
        raise ValueError("at least one date range is needed")
    first, last = min(start for start, _ in spans), max(end for _, end in spans)
    chosen = facts.each(
        lambda days: _in_selections(op.filter_branches(op.filter_dates(days, first, last), branches), spans))
    tables = store_panels(chosen, out_dir, by=SELECTION)
    by = [F.col("range_start").alias("first_day"), F.col("range_end").alias("last_day"), F.col("selection")]
    return figures(tables, by)
