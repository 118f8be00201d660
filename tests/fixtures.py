"""Small hand-made tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillscope.schema import CURRENT_LINE_COLUMNS

LINE_SCHEMA = (
    "line_id bigint, upload_id bigint, sales_date timestamp_ntz, branch string, bill_number string, "
    "nett_sales double, menu string, qty double, visit_purpose string, payment_method string, "
    "sales_date_in timestamp_ntz, sales_date_out timestamp_ntz, order_time timestamp_ntz, waiter string, "
    "discount double, bill_discount double, city string"
)

# Twelve made-up sales lines: order and kitchen-in times equal the sales date,
# the kitchen-out time is `prep` seconds later; one bill number is null.
TWELVE_LINES = [
    # sales_date, branch, city, bill, channel, waiter, menu, qty, sales, discount, bill_discount, prep
    ("2024-01-05 09:00:00", "A", "Jakarta", "B1", "Dine In", "Ani", "Rice", 4, 200, 0, 0, 300),
    ("2024-01-05 09:00:00", "A", "Jakarta", "B1", "Dine In", "Ani", "Tea", 4, 40, 0, 0, 100),
    ("2024-01-31 08:59:00", "B", "Bandung", "B2", "Delivery", "Budi", "Steak", 1, 180, 20, 0, 900),
    ("2024-02-10 12:10:00", "A", "Jakarta", "B3", "Dine In", "Ani", "Rice", 3, 150, 0, 10, 600),
    ("2024-02-10 12:10:00", "A", "Jakarta", "B3", "Dine In", "Ani", "Soup", 1, 30, 0, 0, 400),
    ("2024-02-29 12:30:00", "B", "Bandung", "B4", "Take Away", "Budi", "Tea", 6, 60, 0, 0, 3600),
    ("2024-03-01 12:45:00", "A", "Jakarta", "B5", "Delivery", "Citra", "Steak", 2, 400, 0, 0, 0),
    ("2024-03-15 21:59:00", "B", "Bandung", "B6", "Dine In", "Budi", "Rice", 2, 100, 0, 0, 500),
    ("2024-03-20 21:00:00", "A", "Jakarta", "B7", "Take Away", "Citra", "Tea", 2, 20, 0, 0, 700),
    ("2024-03-25 18:00:00", "A", "Jakarta", "B8", "Dine In", "Ani", "Soup", 1, 30, 0, 0, 3601),
    ("2024-03-31 18:30:00", "B", "Bandung", None, "Dine In", "Budi", "Tea", 1, 10, 0, 0, 250),
    ("2024-03-31 22:00:00", "B", "Bandung", "B9", "Delivery", "Citra", "Rice", 1, 50, 0, 0, -5),
]


def twelve_lines(spark: SparkSession) -> DataFrame:
    rows = []
    for i, (ts, branch, city, bill, channel, waiter, menu, qty, sales, disc, bdisc, prep) in enumerate(TWELVE_LINES):
        at = dt.datetime.fromisoformat(ts)
        out = at + dt.timedelta(seconds=prep)
        rows.append((i + 1, 1, at, branch, bill, float(sales), menu, float(qty), channel, "Cash",
                     at, out, at, waiter, float(disc), float(bdisc), city))
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    return df.select(*CURRENT_LINE_COLUMNS)


def monthly_series(spark: SparkSession, series: dict[str, list[float]], skip_month: int | None = None) -> DataFrame:
    """A monthly frame (series, month, sales, bills, aov) with every metric equal to the values."""
    rows = []
    for name, values in series.items():
        month = dt.date(2022, 1, 1)
        for i, v in enumerate(values):
            if skip_month is not None and i == skip_month:
                month = _next_month(month)
            rows.append((name, month, float(v), int(v) if float(v).is_integer() else 0, float(v)))
            month = _next_month(month)
    return spark.createDataFrame(rows, "series string, month date, sales double, bills bigint, aov double")


def _next_month(d: dt.date) -> dt.date:
    return dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
