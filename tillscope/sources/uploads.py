"""Upload bookkeeping: what each export file delivered and whether it still counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.schema import LINE_FIELDS
from tillscope.sources.raw_export import resolve_roles, sales_date_of


def _per_upload(rows: DataFrame) -> DataFrame:
    return rows.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("sales_date").isNull()).alias("undated_rows"),
        F.min("sales_date").alias("first_sale"),
        F.max("sales_date").alias("last_sale"),
    )


def replacement_of(uploads: DataFrame) -> DataFrame:
    """Per replaced upload: the smallest id of the uploads that replace it."""
    return (
        uploads.where(F.col("replaces_upload_id").isNotNull())
        .groupBy(F.col("replaces_upload_id").alias("upload_id"))
        .agg(F.min("upload_id").alias("replaced_by"))
    )


def upload_audit(
    pos_lines: DataFrame,
    raw_export: DataFrame,
    uploads: DataFrame,
    mapping: Mapping[str, str | None] | None = None,
) -> DataFrame:
    """Per upload: rows delivered, rows without a valid sales date, sales span, replacement.

    Each source is reduced to one row per upload before the union, so the
    joins with the uploads table carry one small row per file.
    """
    mapping = mapping or resolve_roles(raw_export.columns)
    typed = _per_upload(pos_lines.select("upload_id", "sales_date"))
    text = _per_upload(raw_export.select("upload_id", sales_date_of(raw_export, mapping).alias("sales_date")))
    delivered = typed.unionByName(text).groupBy("upload_id").agg(
        F.sum("rows").alias("rows"),
        F.sum("undated_rows").alias("undated_rows"),
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
    )
    return (
        uploads.select("upload_id", "source_system", "uploaded_at")
        .join(delivered, "upload_id", "left")
        .join(replacement_of(uploads), "upload_id", "left")
        .select(
            "upload_id", "source_system", "uploaded_at",
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce("undated_rows", F.lit(0)).cast("bigint").alias("undated_rows"),
            "first_sale", "last_sale", "replaced_by",
            F.col("replaced_by").isNull().alias("current"),
        )
    )


def upload_corrections(pos_lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """What each re-sent file changed: its lines added, removed or changed against the file it replaces.

    Lines are matched by ``line_id``, and copies of a line within a file count
    once. Only rows of files that replace or are replaced take part, each once
    per comparison, so both files meet in one shuffle on upload and line.
    """
    pair = uploads.where(F.col("replaces_upload_id").isNotNull()).select("upload_id", "replaces_upload_id").distinct()
    sides = pair.select("*", F.explode(F.array(
        F.struct(F.col("upload_id").alias("file"), F.lit(True).alias("new")),
        F.struct(F.col("replaces_upload_id").alias("file"), F.lit(False).alias("new")),
    )).alias("_side")).select("upload_id", "replaces_upload_id", "_side.*")
    content = F.struct(*LINE_FIELDS)
    both = (
        pos_lines.withColumnRenamed("upload_id", "file").join(sides, "file")
        .groupBy("upload_id", "replaces_upload_id", "line_id")
        .agg(F.max(F.when(F.col("new"), content)).alias("_new"), F.max(F.when(~F.col("new"), content)).alias("_old"))
    )
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("_new").eqNullSafe(F.col("_old"))).select(
        "upload_id", "replaces_upload_id", "line_id", change.alias("change"),
        F.col("_old.qty").alias("old_qty"), F.col("_new.qty").alias("new_qty"),
        F.col("_old.nett_sales").alias("old_nett_sales"), F.col("_new.nett_sales").alias("new_nett_sales"),
    )
