"""Made-up till uploads for loading and streaming tests, including a replacement file."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

POS_LINES_SCHEMA = (
    "line_id bigint, upload_id bigint, exported_at timestamp_ntz, sales_date timestamp_ntz, branch string, "
    "bill_number string, nett_sales double, menu string, qty double, visit_purpose string, "
    "payment_method string, sales_date_in timestamp_ntz, sales_date_out timestamp_ntz, "
    "order_time timestamp_ntz, waiter string, discount double, bill_discount double, city string"
)
UPLOADS_SCHEMA = (
    "upload_id bigint, uploaded_at timestamp_ntz, source_system string, file_name string, "
    "uploaded_by string, replaces_upload_id bigint, note string"
)


def _t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def _line(line_id, upload, sale, branch, bill, sales, prep=300.0, hour_shift=0):
    at = _t(sale) + dt.timedelta(hours=hour_shift) if sale else None
    out = at + dt.timedelta(seconds=prep) if at else None
    return (line_id, upload, _t("2025-01-01 00:00:00"), at, branch, bill, sales, "Rice", 1.0, "Dine In",
            "Cash", at, out, at, "Ani", 0.0, 0.0, "Jakarta")


# Upload 3 replaces upload 1: line 1 is corrected and line 2 is gone. Upload 4
# brings a line sold months earlier; upload 2 repeats a row and has an undated row.
LINES = [
    _line(1, 1, "2024-01-05 10:00:00", "A", "B1", 100.0),
    _line(2, 1, "2024-01-06 11:00:00", "A", "B2", 50.0),
    _line(3, 2, "2024-02-01 12:00:00", "B", "B3", 70.0, prep=600.0),
    _line(3, 2, "2024-02-01 12:00:00", "B", "B3", 70.0, prep=600.0),
    _line(4, 2, None, "B", "B4", 20.0),
    _line(1, 3, "2024-01-05 10:00:00", "A", "B1", 120.0),
    _line(5, 4, "2023-11-20 13:00:00", "A", None, 30.0, prep=900.0),
    _line(6, 4, "2024-03-02 09:30:00", "C", "B1", 40.0, prep=100.0),
]

UPLOADS = [
    (1, _t("2024-01-31 05:00:00"), "till_v2", "export_1.feather", "spv", None, None),
    (2, _t("2024-02-28 05:00:00"), "till_v2", "export_2.feather", None, None, None),
    (3, _t("2024-03-01 05:00:00"), "till_v2", "export_3.feather", "adm", 1, "resent after a correction"),
    (4, _t("2024-03-31 05:00:00"), "till_v2", "export_4.feather", "spv", None, None),
]


def pos_lines(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(LINES, POS_LINES_SCHEMA)


def uploads(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(UPLOADS, UPLOADS_SCHEMA)
