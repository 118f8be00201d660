"""The command line runs one job with the user's choices and never overwrites an existing output."""

from __future__ import annotations

import tempfile

import pyarrow as pa
import pyarrow.feather as feather
import pytest

from tillscope.__main__ import main
from tillscope.sources.raw_export import RoleMappingError


def test_writes_a_job_result_once(spark, tables_root):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/monthly"
    main(["monthly_sales", f"{tables_root}/sf0.001", out])
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception, match="already exists"):
        main(["monthly_sales", f"{tables_root}/sf0.001", out])


# Made-up lines of an export with its own column names and date format.
EXPORT = {"Day": ["05.01.2024", "06.02.2024", "07.02.2024"], "Branch": ["A", "A", "B"], "Bill Number": ["B1", "B2", "B3"],
          "Nett Sales": ["100", "40", "10"], "Menu": ["Rice", "Tea", "Tea"], "Qty": ["2", "4", "1"]}
CHOICES = ["--column", "sales_date=Day", "--date-format", "dd.MM.yyyy"]


def _sales(spark, out):
    rows = spark.read.parquet(f"{out}/figures").where("analysis = 'monthly_sales' and measure = 'sales'").collect()
    return sorted((r.selection, r.item, r.value) for r in rows)


def test_dashboards_from_an_export_and_then_another_selection(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feather.write_feather(pa.table(EXPORT), f"{folder}/export.feather")
    main(["export_dashboards", f"{folder}/export.feather", f"{folder}/one", *CHOICES, "--dates", "2024-01-01:2024-12-31", "--branch", "A"])
    everything = "Semua Cabang (Gabungan)"
    assert _sales(spark, f"{folder}/one") == [
        ("A", "2024-01-01", 100.0), ("A", "2024-02-01", 40.0), (everything, "2024-01-01", 100.0), (everything, "2024-02-01", 40.0)]
    main(["more_dashboards", f"{folder}/one/prepared", f"{folder}/two", "--dates", "2024-02-07:2024-02-29"])
    assert _sales(spark, f"{folder}/two") == [("B", "2024-02-01", 10.0), (everything, "2024-02-01", 10.0)]


def test_choices_that_make_no_sense_stop_the_job(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feather.write_feather(pa.table(EXPORT), f"{folder}/export.feather")
    dates = ["--dates", "2024-01-01:2024-12-31"]
    with pytest.raises(RoleMappingError, match="two roles"):
        main(["export_dashboards", f"{folder}/export.feather", f"{folder}/out", *CHOICES, "--column", "waiter=Menu", *dates])
    with pytest.raises(RoleMappingError, match="has no column"):
        main(["export_dashboards", f"{folder}/export.feather", f"{folder}/out", *dates, "--column", "sales_date="])
    for wrong in (["monthly_sales", folder, "out", *dates], ["export_dashboards", folder, "out"],
                  ["export_dashboards", folder, "out", *dates, "--column", "cook=Menu"]):
        with pytest.raises(SystemExit):
            main(wrong)
