"""The staffing forecast covers every slot, ignores later lines and beats repeating the last week."""

from __future__ import annotations

import datetime as dt

from tillscope import operators as op
from tillscope.plans import jobs

MADE_ON = dt.date(2024, 11, 30)


def test_weeks_since_opening_are_averaged(spark):
    # Made-up bills at 10 o'clock on Saturdays: A was open for two weeks, B closed in October.
    rows = [("A", dt.date(2024, 11, 30), n) for n in range(4)] + [("A", dt.date(2024, 11, 23), n) for n in range(2)] + [("B", dt.date(2024, 10, 12), 1)]
    rows += [("A", dt.date(1970, 1, 3), 1), ("A", dt.date(2024, 12, 7), 99), ("A", dt.date(2024, 12, 7), 98)]
    lines = spark.createDataFrame([(b, f"{b}{d}{n}", dt.datetime(d.year, d.month, d.day, 10)) for b, d, n in rows], "branch string, bill_number string, sales_date timestamp_ntz").selectExpr("*", "sales_date as order_time")
    found = op.staffing_forecast(lines, MADE_ON, 31)
    got = {(r.branch, r.day, r.hour): r.expected_bills for r in found.collect()}
    assert len(got) == 31 * 13 and {b for b, _, _ in got} == {"A"}
    assert {k[1:]: v for k, v in got.items() if v} == {(dt.date(2024, 12, d), 10): 3.0 for d in (7, 14, 21, 28)}
    error = op.forecast_error(lines, found, MADE_ON, 31).first()
    assert (error.slots, error.forecast_error, error.last_week_error) == (403, 1 + 3 * 9, 4 + 3 * 16)


def test_forecast_beats_repeating_the_last_week(spark, tables_root):
    from tillscope.storage import newest_table, table_path

    for folder in ("sf0.01", "sf0.1"):
        jobs.staffing_forecast(spark, f"{tables_root}/{folder}")
        error = newest_table(spark, table_path(spark, "staffing_forecast_error")).first()
        print(folder, error.forecast_error / error.last_week_error)
        assert error.forecast_error <= 0.75 * error.last_week_error
