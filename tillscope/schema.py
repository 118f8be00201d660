"""The canonical sales-line schema and the header roles that feed it."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Role:
    """One canonical column: its name, the English header and the Indonesian alias."""

    column: str
    header: str
    alias: str
    required: bool
    kind: str  # "timestamp", "number" or "text"


# Header names and aliases the tills use for each role; the same words a user
# of the dashboard would see. Required roles first, in this order.
ROLES: tuple[Role, ...] = (
    Role("sales_date", "Sales Date", "Tgl. Transaksi", True, "timestamp"),
    Role("branch", "Branch", "Nama Cabang", True, "text"),
    Role("bill_number", "Bill Number", "No. Struk/Bill", True, "text"),
    Role("nett_sales", "Nett Sales", "Penjualan Bersih", True, "number"),
    Role("menu", "Menu", "Nama Item/Menu", True, "text"),
    Role("qty", "Qty", "Kuantitas", True, "number"),
    Role("visit_purpose", "Visit Purpose", "Saluran Penjualan", False, "text"),
    Role("payment_method", "Payment Method", "Metode Pembayaran", False, "text"),
    Role("sales_date_in", "Sales Date In", "Waktu Pesanan Masuk", False, "timestamp"),
    Role("sales_date_out", "Sales Date Out", "Waktu Pesanan Selesai", False, "timestamp"),
    Role("order_time", "Order Time", "Jam Pesanan", False, "timestamp"),
    Role("waiter", "Waiter", "Nama Pramusaji/Waiter", False, "text"),
    Role("discount", "Discount", "Diskon per Item", False, "number"),
    Role("bill_discount", "Bill Discount", "Diskon per Struk/Bill", False, "number"),
    Role("city", "City", "Kota", False, "text"),
)

ROLE_BY_COLUMN = {r.column: r for r in ROLES}

#: Text roles: null becomes 'N/A'. bill_number is text too but keeps its nulls.
DIMENSIONS = ("branch", "menu", "visit_purpose", "payment_method", "waiter", "city")
MEASURES = ("nett_sales", "qty", "discount", "bill_discount")
KITCHEN_TIMES = ("sales_date_in", "sales_date_out", "order_time")

#: Columns of a clean line after the id columns, in canonical order.
LINE_FIELDS = (
    "sales_date", "branch", "bill_number", "nett_sales", "menu", "qty",
    "visit_purpose", "payment_method", "sales_date_in", "sales_date_out",
    "order_time", "waiter", "discount", "bill_discount", "city",
)

LINE_TYPES = {
    "sales_date": "timestamp_ntz",
    "branch": "string",
    "bill_number": "string",
    "nett_sales": "double",
    "menu": "string",
    "qty": "double",
    "visit_purpose": "string",
    "payment_method": "string",
    "sales_date_in": "timestamp_ntz",
    "sales_date_out": "timestamp_ntz",
    "order_time": "timestamp_ntz",
    "waiter": "string",
    "discount": "double",
    "bill_discount": "double",
    "city": "string",
}

#: Columns of the clean till line table.
CURRENT_LINE_COLUMNS = ("line_id", "upload_id", *LINE_FIELDS)
