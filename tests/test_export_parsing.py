"""Header roles and strict parsing of text exports."""

from __future__ import annotations

import datetime as dt

import pytest

from tillscope.sources.raw_export import (
    RoleMappingError,
    clean_export,
    coerce_measures,
    coerce_timestamps,
    fill_dimensions,
    quarantined_rows,
    resolve_roles,
)

REQUIRED = ["Sales Date", "Branch", "Bill Number", "Nett Sales", "Menu", "Qty"]


def test_exact_names_and_aliases():
    m = resolve_roles(["NETT_SALES", "Branch Name", "Kuantitas", "Tgl. Transaksi", "No. Struk/Bill", "Menu"])
    assert (m["nett_sales"], m["branch"], m["qty"]) == ("NETT_SALES", "Branch Name", "Kuantitas")
    assert (m["sales_date"], m["bill_number"]) == ("Tgl. Transaksi", "No. Struk/Bill")


def test_missing_required_role_is_named():
    with pytest.raises(RoleMappingError, match="'qty'"):
        resolve_roles(["Sales Date", "Branch", "Bill Number", "Nett Sales", "Menu", "Quantity"])


def test_exact_match_beats_a_longer_header():
    m = resolve_roles(["Sales Date In", "Sales Date", "Branch", "Bill Number", "Nett Sales", "Menu", "Qty"])
    assert (m["sales_date"], m["sales_date_in"]) == ("Sales Date", "Sales Date In")


def test_one_column_cannot_take_two_roles():
    headers = [*REQUIRED, "Bill Discount"]
    with pytest.raises(RoleMappingError, match="two roles"):
        resolve_roles(headers)
    assert resolve_roles(headers, {"discount": None})["bill_discount"] == "Bill Discount"


def test_export_headers():
    headers = ["row_id", "upload_id", "sales_date_in", "tgl_transaksi", "nama_cabang", "no_struk_bill",
               "menu_category", "nama_item_menu", "kuantitas", "penjualan_bersih", "saluran_penjualan",
               "metode_pembayaran", "sales_date_out", "jam_pesanan", "waiter", "diskon_per_item",
               "bill_discount", "kota"]
    m = resolve_roles(headers)
    assert m["sales_date"] == "tgl_transaksi" and m["menu"] == "nama_item_menu"
    assert m["order_time"] == "jam_pesanan" and m["discount"] == "diskon_per_item"
    assert "menu_category" not in m.values()


@pytest.fixture(scope="module")
def dirty(spark):
    # Made-up export rows with the dirt older tills produce.
    cols = ["row_id", "Sales Date", "Branch", "Bill Number", "Nett Sales", "Menu", "Qty",
            "Sales Date Out", "Order Time"]
    rows = [
        (1, "2024-02-30 10:00:00", "A", "B1", "abc", None, "1", "junk", "12:30:00"),
        (2, "junk", "A", "B1", "1,000", "", "1", None, "24:00:00"),
        (3, None, None, None, "NaN", "x", "1", None, None),
        (4, "2024-02-29 10:00:00", None, None, None, "x", "1e3", "2024-02-29 10:05:00", "12:30:00"),
        (5, "31/12/2024 10:30", "B", "B2", "-5", "y", "15.000", None, "09:00:00"),
        (6, "2024-01-01 10:00:00 ", "B", "B3", "Infinity", "z", "4.5e+04", None, "x"),
        (7, "00/00/0000 00:00", "B", "B3", "1e999", "z", ".5", None, None),
    ]
    return spark.createDataFrame(rows, ", ".join(f"`{c}` {'bigint' if c == 'row_id' else 'string'}" for c in cols))


def test_measures(dirty):
    m = resolve_roles(dirty.columns)
    got = {r.row_id: (r.nett_sales, r.qty) for r in coerce_measures(dirty, m).collect()}
    assert got == {1: (0.0, 1.0), 2: (0.0, 1.0), 3: (0.0, 1.0), 4: (0.0, 1000.0), 5: (-5.0, 15.0),
                   6: (0.0, 45000.0), 7: (0.0, 0.5)}


def test_timestamps(dirty):
    m = resolve_roles(dirty.columns)
    got = {r.row_id: (r.sales_date, r.sales_date_out, r.order_hour) for r in coerce_timestamps(dirty, m).collect()}
    assert got[1] == (None, None, 12)
    assert got[2] == (None, None, None)
    assert got[4] == (dt.datetime(2024, 2, 29, 10), dt.datetime(2024, 2, 29, 10, 5), 12)
    assert got[5][0] == dt.datetime(2024, 12, 31, 10, 30)
    assert got[6][0] is None and got[7][0] is None


def test_dimensions(dirty):
    m = resolve_roles(dirty.columns)
    got = {r.row_id: (r.branch, r.bill_number, r.menu) for r in fill_dimensions(dirty, m).collect()}
    assert got[1] == ("A", "B1", "N/A") and got[2] == ("A", "B1", "") and got[3] == ("N/A", None, "x")


def test_clean_and_quarantine_split_every_row(dirty):
    clean = clean_export(dirty)
    bad = quarantined_rows(dirty)
    assert sorted(r.row_id for r in clean.collect()) == [4, 5]
    assert sorted(r.row_id for r in bad.collect()) == [1, 2, 3, 6, 7]
    assert bad.columns == dirty.columns
    r = {x.row_id: x for x in clean.collect()}
    assert r[4].order_time == dt.datetime(2024, 2, 29, 12, 30) and r[5].order_time == dt.datetime(2024, 12, 31, 9)
