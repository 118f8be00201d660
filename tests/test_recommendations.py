"""Recommended actions, worked out by hand for a made-up day of one branch."""

from __future__ import annotations

import datetime as dt

from till_rows import POS_LINES_SCHEMA

from tillscope import operators as op

# One, two, ... six dine-in bills in the hours 10 to 15, each hour five minutes slower than the one before.
HOURS = [hour for k, hour in enumerate(range(10, 16), 1) for _ in range(k)]
MENUS = [("Star", 20.0)] * 9 + [("Work", 2.0)] * 9 + [("Dog", 1.0)] * 3


def lines(spark, same_prep: bool = False):
    sold = [(h, m, s, "Dine In") for h, (m, s) in zip(HOURS, MENUS, strict=True)] + [(15, "Puzzle", 150.0, "Delivery")]
    rows = []
    for k, (hour, menu, sales, channel) in enumerate(sold):
        at = dt.datetime(2024, 1, 5, hour)
        out = at + dt.timedelta(minutes=5 if same_prep else 5 * (hour - 9))
        rows.append((k, 1, at, at, "A", f"B{k}", sales, menu, 1.0, channel, "Cash", at, out, at, "Ani", 0.0, 0.0, "Jakarta"))
    return spark.createDataFrame(rows, POS_LINES_SCHEMA)


def actions(df) -> list[tuple]:
    return [tuple(r) for r in op.recommendations(df).orderBy("position").collect()]


def test_all_separate_actions(spark):
    assert actions(lines(spark)) == [
        (1, "promote_star", "Star"), (2, "reprice_workhorse", "Work"), (3, "keep_top_channel", "Dine In"),
        (4, "grow_high_aov_channel", "Delivery"), (5, "add_staff", "15")]


def test_one_channel_and_steady_service(spark):
    assert actions(lines(spark, same_prep=True).where("visit_purpose = 'Dine In'"))[-1] == (1, "focus_channel", "Dine In")
