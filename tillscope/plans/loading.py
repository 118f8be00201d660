"""Incremental loading of till export files into the clean line table.

Files count in order of arrival: ``uploaded_at``, then ``upload_id``; files that
the uploads table does not list come first. Each load writes the rows of every
file that is not in the table yet in one Spark job, however many files there are.
The state folder holds, partitioned by load:

* ``lines/``: cleaned rows with their file's arrival time;
* ``files/``: the files whose rows were written;
* ``uploads/``: the uploads seen, each with the file it replaces;
* ``loads/``: one row per finished load.

A load counts once its ``loads/`` row exists. What a stopped load left behind is
never read, and the next load starts again with the first file not in the table,
so no file is applied twice or skipped. Rows are never rewritten or deleted: a
replaced file's rows are filtered out on reading, whichever of the two files
arrived first, and the table as it was after any one file is a filter as well.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.schema import CURRENT_LINE_COLUMNS, LINE_FIELDS, LINE_TYPES
from tillscope.sources.tables import canonical_line, read_table, replaced_uploads
from tillscope.storage import table_path

LOAD = "load_id"
#: Version of the state layout; a new layout starts a new state folder.
LAYOUT = "v3"
_SCHEMAS = {
    "lines": ("line_id bigint, upload_id bigint, " + ", ".join(f"{c} {LINE_TYPES[c]}" for c in LINE_FIELDS)
              + f", uploaded_at timestamp_ntz, {LOAD} string"),
    "files": f"upload_id bigint, {LOAD} string",
    "uploads": f"upload_id bigint, replaces_upload_id bigint, uploaded_at timestamp_ntz, {LOAD} string",
    "loads": f"{LOAD} string",
}


def _read(spark: SparkSession, state_dir: str, table: str) -> DataFrame:
    try:
        return spark.read.schema(_SCHEMAS[table]).parquet(f"{state_dir}/{table}")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":  # nothing has been written yet
            return spark.createDataFrame([], _SCHEMAS[table])
        raise


def _finished(spark: SparkSession, state_dir: str, table: str) -> DataFrame:
    """Rows of a state table that belong to finished loads."""
    return _read(spark, state_dir, table).join(_read(spark, state_dir, "loads"), LOAD, "left_semi")


def _arrived_by(uploaded_at: dt.datetime | None, upload_id: int | None = None) -> Column:
    """Whether a file arrived up to that time; of the files of that very moment, those up to ``upload_id``."""
    if uploaded_at is None:
        return F.lit(True)
    moment = F.lit(uploaded_at.isoformat(" ")).cast("timestamp_ntz")
    same = (F.col("uploaded_at") == moment) & (F.lit(True) if upload_id is None else F.col("upload_id") <= upload_id)
    return F.col("uploaded_at").isNull() | (F.col("uploaded_at") < moment) | same


def loaded_lines(
    spark: SparkSession, state_dir: str, uploaded_at: dt.datetime | None = None, upload_id: int | None = None
) -> DataFrame:
    """The clean line table after the last load, or as it was once the file of that arrival time and id was applied."""
    known = _arrived_by(uploaded_at, upload_id)
    lines = _finished(spark, state_dir, "lines").where(known)
    uploads = _finished(spark, state_dir, "uploads").where(known)
    return lines.join(replaced_uploads(uploads), "upload_id", "left_anti").select(*CURRENT_LINE_COLUMNS)


def write_load(
    pos_lines: DataFrame, uploads: DataFrame, state_dir: str, until: dt.datetime | None = None
) -> str:
    """Write the rows of all files not in the table yet; they count after :func:`finish_load`. Returns the load's id."""
    spark, load = pos_lines.sparkSession, uuid.uuid4().hex
    listed = uploads.select("upload_id", "replaces_upload_id", "uploaded_at").where(_arrived_by(until))
    late = uploads.where(~_arrived_by(until)).select("upload_id")
    seen = _finished(spark, state_dir, "uploads").select("upload_id")
    listed.join(seen, "upload_id", "left_anti").write.parquet(f"{state_dir}/uploads/{LOAD}={load}")

    loaded = _finished(spark, state_dir, "files").select("upload_id")
    arrival = listed.groupBy("upload_id").agg(F.min("uploaded_at").alias("uploaded_at"))
    new = (
        pos_lines.where(F.col("sales_date").isNotNull())
        .join(loaded.unionByName(late), "upload_id", "left_anti")
        .join(arrival, "upload_id", "left")
    )
    lines = f"{state_dir}/lines/{LOAD}={load}"
    canonical_line(new, keep=("uploaded_at",)).write.parquet(lines)
    spark.read.parquet(lines).select("upload_id").distinct().write.parquet(f"{state_dir}/files/{LOAD}={load}")
    return load


def finish_load(spark: SparkSession, state_dir: str, load: str) -> None:
    """Make the rows of a written load part of the table."""
    spark.createDataFrame([(load,)], _SCHEMAS["loads"]).coalesce(1).write.mode("append").parquet(f"{state_dir}/loads")


def load_uploads(
    spark: SparkSession, pos_lines: DataFrame, uploads: DataFrame, state_dir: str, until: dt.datetime | None = None
) -> int:
    """Apply every file not in the table yet, or those that arrived up to ``until``; returns how many had rows."""
    load = write_load(pos_lines, uploads, state_dir, until)
    finish_load(spark, state_dir, load)
    return spark.read.parquet(f"{state_dir}/files/{LOAD}={load}").count()


def incremental_load_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every pending till upload of ``data_dir`` and return the resulting table."""
    source = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    state_dir = table_path(spark, "incremental_lines", LAYOUT, source)
    load_uploads(spark, read_table(spark, data_dir, "pos_lines"), read_table(spark, data_dir, "uploads"), state_dir)
    return loaded_lines(spark, state_dir)
