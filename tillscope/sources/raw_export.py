"""Text exports from older tills: header roles, strict parsing and quarantine.

An export names its columns in the till's own words. ``resolve_roles`` maps
each canonical role to a header: a header whose normalised form (lower case,
letters and digits only) equals the role's normalised name or alias wins;
failing that, the first header, in table order, that contains either. A
mapping can be overridden per role. Resolution reads only the header list.

Values are then parsed with the strict column expressions of
:mod:`tillscope.functions.parsing`; rows whose sales date does not parse go to
quarantine unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from tillscope.functions.columns import MISSING_TEXT
from tillscope.functions.parsing import (
    order_hour_value,
    to_number_value,
    to_order_time_value,
    to_timestamp_value,
)
from tillscope.schema import LINE_FIELDS, LINE_TYPES, ROLE_BY_COLUMN, ROLES

EXPORT_ID_COLUMNS = ("row_id", "upload_id")


class RoleMappingError(ValueError):
    """A required role has no column, or one column would take two roles."""


def normalise_header(name: str) -> str:
    return "".join(ch for ch in name.lower() if ch.isalnum())


def resolve_roles(headers: list[str], overrides: Mapping[str, str | None] | None = None) -> dict[str, str | None]:
    """Role -> source header (or None for an unmapped optional role).

    Raises :class:`RoleMappingError` naming the role when a required role has
    no column, or naming the column when it would take two roles.
    """
    overrides = dict(overrides or {})
    normalised = [(h, normalise_header(h)) for h in headers if isinstance(h, str) and h]
    mapping: dict[str, str | None] = {}
    for role in ROLES:
        if role.column in overrides:
            mapping[role.column] = overrides[role.column]
            if mapping[role.column] not in (None, *headers):
                raise RoleMappingError(f"role '{role.column}' is mapped to '{mapping[role.column]}', which is no column")
            continue
        words = {normalise_header(role.header), normalise_header(role.alias)}
        exact = next((h for h, n in normalised if n in words), None)
        loose = next((h for h, n in normalised if any(w in n for w in words)), None)
        mapping[role.column] = exact or loose
    for role in ROLES:
        if role.required and not mapping[role.column]:
            raise RoleMappingError(f"required role '{role.column}' has no column")
    taken: dict[str, str] = {}
    for column, header in mapping.items():
        if header is None:
            continue
        if header in taken:
            raise RoleMappingError(f"column '{header}' would take two roles: '{taken[header]}' and '{column}'")
        taken[header] = column
    return mapping


def role_table(spark: SparkSession, mapping: Mapping[str, str | None]) -> DataFrame:
    """The mapping as rows (role, source_column, required), in canonical role order."""
    schema = StructType([
        StructField("role", StringType(), False),
        StructField("source_column", StringType(), True),
        StructField("required", BooleanType(), False),
    ])
    rows = [(r.column, mapping.get(r.column), r.required) for r in ROLES]
    return spark.createDataFrame(rows, schema)


def _source(raw: DataFrame, mapping: Mapping[str, str | None], role: str) -> tuple[Column, object] | None:
    header = mapping.get(role)
    if header is None:
        return None
    return F.col(f"`{header}`"), raw.schema[header].dataType


def _timestamp(raw: DataFrame, mapping: Mapping[str, str | None], role: str, formats: Sequence[str] = ()) -> Column:
    src = _source(raw, mapping, role)
    return F.lit(None).cast("timestamp_ntz") if src is None else to_timestamp_value(*src, formats)


def _number(raw: DataFrame, mapping: Mapping[str, str | None], role: str) -> Column:
    src = _source(raw, mapping, role)
    return F.lit(0.0) if src is None else to_number_value(*src)


def _text(raw: DataFrame, mapping: Mapping[str, str | None], role: str) -> Column:
    src = _source(raw, mapping, role)
    value = F.lit(None).cast("string") if src is None else src[0].cast("string")
    return value if role == "bill_number" else F.coalesce(value, F.lit(MISSING_TEXT))


def _ids(raw: DataFrame) -> list[Column]:
    return [F.col(c) for c in EXPORT_ID_COLUMNS if c in raw.columns]


def sales_date_of(raw: DataFrame, mapping: Mapping[str, str | None], formats: Sequence[str] = ()) -> Column:
    return _timestamp(raw, mapping, "sales_date", formats)


def coerce_timestamps(raw: DataFrame, mapping: Mapping[str, str | None]) -> DataFrame:
    """Per export row: the parsed sales, kitchen-in and kitchen-out times and the order hour."""
    src = _source(raw, mapping, "order_time")
    hour = F.lit(None).cast("int") if src is None else order_hour_value(*src)
    return raw.select(
        *[F.col(c) for c in ("row_id",) if c in raw.columns],
        _timestamp(raw, mapping, "sales_date").alias("sales_date"),
        _timestamp(raw, mapping, "sales_date_in").alias("sales_date_in"),
        _timestamp(raw, mapping, "sales_date_out").alias("sales_date_out"),
        hour.alias("order_hour"),
    )


def coerce_measures(raw: DataFrame, mapping: Mapping[str, str | None]) -> DataFrame:
    """Per export row: quantity, nett sales and both discounts; unparseable text is 0."""
    return raw.select(
        *[F.col(c) for c in ("row_id",) if c in raw.columns],
        *[_number(raw, mapping, r).alias(r) for r in ("qty", "nett_sales", "discount", "bill_discount")],
    )


def fill_dimensions(raw: DataFrame, mapping: Mapping[str, str | None]) -> DataFrame:
    """Per export row: the text roles, null as 'N/A' (bill numbers keep their nulls)."""
    roles = ("branch", "bill_number", "menu", "visit_purpose", "payment_method", "waiter", "city")
    return raw.select(
        *[F.col(c) for c in ("row_id",) if c in raw.columns],
        *[_text(raw, mapping, r).alias(r) for r in roles],
    )


def parse_export(raw: DataFrame, mapping: Mapping[str, str | None], formats: Sequence[str] = ()) -> DataFrame:
    """Every export row in canonical form (the sales date may be null)."""
    sales_date = _timestamp(raw, mapping, "sales_date", formats)
    exprs: list[Column] = []
    for name in LINE_FIELDS:
        kind = ROLE_BY_COLUMN[name].kind
        if name == "sales_date":
            value = sales_date
        elif name == "order_time":
            src = _source(raw, mapping, name)
            value = F.lit(None).cast("timestamp_ntz") if src is None else to_order_time_value(*src, sales_date)
        elif kind == "timestamp":
            value = _timestamp(raw, mapping, name, formats)
        elif kind == "number":
            value = _number(raw, mapping, name)
        else:
            value = _text(raw, mapping, name)
        exprs.append(value.cast(LINE_TYPES[name]).alias(name))
    return raw.select(*_ids(raw), *exprs)


def clean_export(
    raw: DataFrame, mapping: Mapping[str, str | None] | None = None, formats: Sequence[str] = ()
) -> DataFrame:
    """Canonical lines of the export rows whose sales date parses; ``formats`` adds date patterns."""
    mapping = mapping or resolve_roles(raw.columns)
    return parse_export(raw, mapping, formats).where(F.col("sales_date").isNotNull())


def quarantined_rows(
    raw: DataFrame, mapping: Mapping[str, str | None] | None = None, formats: Sequence[str] = ()
) -> DataFrame:
    """Export rows, unchanged, whose sales date does not parse."""
    mapping = mapping or resolve_roles(raw.columns)
    return raw.where(sales_date_of(raw, mapping, formats).isNull())
