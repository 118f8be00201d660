"""Reading the till tables and cleaning typed till lines.

``clean_lines`` turns the rows of the current tills (``pos_lines``) into the
canonical line table every analysis reads: rows of a replaced upload drop out
whole, rows without a sales date are dropped, null or NaN measures become 0
and null text becomes 'N/A'. Nothing is trimmed, case-folded or de-duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions.columns import dimension, measure
from tillscope.schema import CURRENT_LINE_COLUMNS, DIMENSIONS, MEASURES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def replaced_uploads(uploads: DataFrame) -> DataFrame:
    """Ids of uploads that a later file replaces (one column, ``upload_id``)."""
    return uploads.where(F.col("replaces_upload_id").isNotNull()).select(
        F.col("replaces_upload_id").alias("upload_id")
    )


def canonical_line(
    df: DataFrame, id_columns: tuple[str, ...] = ("line_id", "upload_id"), keep: tuple[str, ...] = ()
) -> DataFrame:
    """Project typed line rows onto the canonical columns (plus ``keep``), filling measures and text."""
    exprs = []
    for name in (*id_columns, *CURRENT_LINE_COLUMNS[2:]):
        if name in MEASURES:
            exprs.append(measure(name).alias(name))
        elif name in DIMENSIONS:
            exprs.append(dimension(name).alias(name))
        else:
            exprs.append(F.col(name))
    return df.select(*exprs, *keep)


def clean_lines(pos_lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """The current lines: dated rows of uploads that no later file replaced.

    The replaced-upload list is the small side of a left anti join; Spark
    broadcasts it when its measured size is under the broadcast threshold and
    falls back to a shuffle join beyond it.
    """
    dated = pos_lines.where(F.col("sales_date").isNotNull())
    live = dated.join(replaced_uploads(uploads), "upload_id", "left_anti")
    return canonical_line(live)


def current_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines of the tables in ``data_dir`` (lazy; nothing is written)."""
    return clean_lines(read_table(spark, data_dir, "pos_lines"), read_table(spark, data_dir, "uploads"))
