"""Keeping sales results current while till files stream in.

Two streaming queries share a state folder:

1. ``record_changes`` reads the landing folder in arrival order and reduces
   each batch of files to its *changes*: one row per group, bill and upload, with
   the amounts it adds. When a replacement is registered, the rows the replaced
   upload once added are written again with the opposite sign.
2. ``count_lines`` keeps one number per group and bill: how many of its lines
   count. Compared with the changes of the batch, it tells which bills start or stop
   counting, so distinct bills stay exact. ``add_to_result`` adds both to the
   last result, which has one row a group.

A batch therefore reads its own files and changes, the last result, and the changes of
the batches that brought an upload withdrawn just now; never the rest of the history.
Besides, it reads a log with one row per upload.

After a stop both queries resume with the first batch not committed. The changes of a
batch appear all at once, under its number, and are never written again, so nothing
counts twice. Late rows have no cut-off. Amounts are added up as integers, so what
is withdrawn leaves no remainder; only amounts too large to be sales (``HUGE``) are added
as floating-point numbers.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tillscope.functions.columns import HUGE, UNITS, month_start, ratio_or_zero
from tillscope.operators.service import prep_lines
from tillscope.sources.tables import canonical_line, replaced_uploads
from tillscope.storage import filesystem, materialize, newest_table, write_table

BATCH = "batch_id"
#: Most bytes of till files in a micro-batch. A batch has a fixed cost of a few seconds, so a long
#: backlog is taken in few large batches; files that arrive one by one never wait for it.
BYTES_PER_TRIGGER = 512 << 20
LOG_SCHEMA = f"upload_id bigint, withdrawn boolean, {BATCH} bigint"
#: Keeps the state of bills on the executors' disks instead of in their memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class KeptResult:
    """A result kept current: its groups, the integer or double ``amounts`` added up per group, and its final columns.

    ``select`` turns clean lines into rows with the group keys, ``bill_number`` and ``upload_id``.
    ``finish`` gets the group keys, ``lines``, ``bills`` and the amounts.
    """

    group_keys: tuple[str, ...]
    select: Callable[[DataFrame], DataFrame]
    amounts: Callable[[], dict[str, Column]]
    finish: Callable[[DataFrame], DataFrame]


def _additions(kept: KeptResult, rows: DataFrame) -> DataFrame:
    """What the till rows add: one row per group, bill and upload."""
    lines = kept.select(canonical_line(rows.where(F.col("sales_date").isNotNull())))
    sums = [F.sum(amount).alias(name) for name, amount in kept.amounts().items()]
    return lines.groupBy(*kept.group_keys, "bill_number", "upload_id").agg(F.count(F.lit(1)).alias("lines"), *sums)


def _log(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame:
    """Uploads that arrived or were withdrawn up to a batch."""
    path = f"{state_dir}/uploads"
    fs, local = filesystem(path)
    fs.create_dir(local, recursive=True)
    return spark.read.schema(LOG_SCHEMA).parquet(path).where(F.col(BATCH) <= batch_id)


def _add_to_log(upload_ids: DataFrame, withdrawn: bool, state_dir: str, batch_id: int) -> None:
    """Log uploads in one file, so that they are there either all or not at all."""
    rows = upload_ids.select("upload_id", F.lit(withdrawn).alias("withdrawn"), F.lit(batch_id).cast("bigint").alias(BATCH))
    rows.coalesce(1).write.mode("append").parquet(f"{state_dir}/uploads")


def record_changes(kept: KeptResult, uploads: Callable[[], DataFrame], state_dir: str, rows: DataFrame, batch_id: int) -> None:
    """Write the changes that a batch of till rows, and replacements registered since the last one, make."""
    spark, folder = rows.sparkSession, f"{state_dir}/changes/{BATCH}={batch_id}"
    fs, local = filesystem(folder)
    if fs.get_file_info(local).type == pafs.FileType.Directory:  # a replay
        return
    log = _log(spark, state_dir, batch_id)
    if log.where(F.col(BATCH) == batch_id).isEmpty():
        replaced = replaced_uploads(uploads()).distinct().join(log.where("withdrawn"), "upload_id", "left_anti")
        _add_to_log(replaced, True, state_dir, batch_id)
        log = _log(spark, state_dir, batch_id)
    withdrawn = log.where("withdrawn").select("upload_id", F.col(BATCH).alias("since")).distinct()
    changes = _additions(kept, rows.join(withdrawn, "upload_id", "left_anti"))
    now = withdrawn.where(F.col("since") == batch_id).select("upload_id")
    brought = log.where(~F.col("withdrawn") & (F.col(BATCH) < batch_id)).join(now, "upload_id", "left_semi")
    folders = [f"{state_dir}/changes/{BATCH}={r[0]}" for r in brought.select(BATCH).distinct().collect()]
    if folders:
        negated = [(-F.col(c)).alias(c) for c in ("lines", *kept.amounts())]
        keys = [*kept.group_keys, "bill_number", "upload_id"]
        added = spark.read.option("basePath", f"{state_dir}/changes").schema(_with_batch(changes.schema)).parquet(*folders)
        added = added.where("lines > 0").join(now, "upload_id", "left_semi")
        changes = changes.unionByName(added.select(*keys, *negated))
    written = f"{state_dir}/unfinished/{batch_id}-{uuid.uuid4().hex}"
    changes.write.parquet(written)
    # Which uploads arrived is read from their changes, which is much less than reading every till file twice.
    arrived = spark.read.schema(changes.schema).parquet(written).where("lines > 0").select("upload_id").distinct()
    _add_to_log(arrived, False, state_dir, batch_id)
    fs.create_dir(local.rsplit("/", 1)[0], recursive=True)
    fs.move(filesystem(written)[1], local)  # readers see all changes of a batch or none


def _with_batch(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(BATCH, LongType())])


def count_lines(kept: KeptResult, changes: DataFrame) -> DataFrame:
    """Stream of the changed bills of each group: how many lines count now, and the last batch that changed it."""
    return changes.groupBy(*kept.group_keys, "bill_number").agg(F.sum("lines").alias("now"), F.max(BATCH).alias("upto"))


def add_to_result(kept: KeptResult, changes: Callable[[], DataFrame], path: str, counted: DataFrame, batch_id: int) -> None:
    """Write the result after a batch: the one before it plus what the changes of the ``counted`` bills add.

    A group's ``upto`` is the last recorded batch it holds; later ones are new. Only distinct bills
    are worked out bill by bill; amounts are added up per group.
    """
    try:
        last = newest_table(counted.sparkSession, path, before=batch_id)
        done = last.agg(F.max("upto")).first()[0]
    except FileNotFoundError:  # the first batch
        last, done = None, None
    keys = [*kept.group_keys, "bill_number"]
    new = changes() if done is None else changes().where(F.col(BATCH) > done)
    if done is None:  # nothing counted before, so there are no earlier lines to tell apart
        bills = counted.withColumn("lines", F.col("now"))
    else:
        same = [new[k].eqNullSafe(counted[k]) for k in keys]
        bills = new.join(counted, [*same, new[BATCH] <= counted["upto"]]).groupBy(*(new[k] for k in keys)).agg(
            F.sum("lines").alias("lines"), F.max("now").alias("now"), F.max("upto").alias("upto"))
    counts = lambda lines: F.when(F.col("bill_number").isNotNull() & (lines > 0), 1).otherwise(0)
    started = materialize(bills.groupBy(*kept.group_keys).agg(
        F.sum(counts(F.col("now")) - counts(F.col("now") - F.col("lines"))).alias("bills"), F.max("upto").alias("upto")))
    # A batch recorded meanwhile is left to the next run.
    upto = F.lit(started.agg(F.max("upto")).first()[0]).cast("bigint")
    summed = ["lines", *kept.amounts()]
    parts = [new.where(F.col(BATCH) <= upto).groupBy(*kept.group_keys).agg(*(F.sum(c).alias(c) for c in summed)), started]
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts if last is None else [*parts, last])
    write_table(both.groupBy(*kept.group_keys).agg(*(F.sum(c).alias(c) for c in ("bills", *summed)), F.max("upto").alias("upto")), path, number=batch_id)


@contextmanager
def _settings(spark: SparkSession, **values: str) -> Iterator[None]:
    """Session settings for a query started inside; a stream keeps those it starts with."""
    names = {k: k.replace("__", ".") for k in values}
    old = {name: spark.conf.get(name, None) for name in names.values()}
    for k, name in names.items():
        spark.conf.set(name, values[k])
    try:
        yield
    finally:
        for name, value in old.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _partitions(spark: SparkSession, partitions: int | None) -> int:
    return partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))


def start_recording(
    spark: SparkSession, kept: KeptResult, landing_dir: str, uploads: Callable[[], DataFrame], state_dir: str,
    schema: StructType | None = None, files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start turning the till files in ``landing_dir`` into changes.

    ``uploads`` reads the uploads table; it is called in every batch, so
    replacements registered while the stream runs take effect with the next file.
    A batch takes ``files_per_trigger`` files if given, else up to ``BYTES_PER_TRIGGER``.
    """
    limit = {"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {"maxBytesPerTrigger": BYTES_PER_TRIGGER}
    files = _files(spark, landing_dir, schema or spark.read.parquet(landing_dir).schema, **limit)
    return _start(files, lambda df, bid: record_changes(kept, uploads, state_dir, df, bid), f"{state_dir}/recorded", available_now)


def start_applying(
    spark: SparkSession, kept: KeptResult, state_dir: str, schema: StructType, partitions: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start applying recorded changes to the result; ``schema`` is that of the till files.

    The bills are spread over ``partitions`` (by default the session's shuffle
    partitions). Another number than before reads all changes once more and goes on from there.
    """
    parts = _partitions(spark, partitions)
    folder = f"{state_dir}/changes"
    fs, local = filesystem(folder)
    fs.create_dir(local, recursive=True)
    columns = _with_batch(_additions(kept, spark.createDataFrame([], schema)).schema)
    recorded = lambda: spark.read.schema(columns).parquet(folder)
    own = f"{state_dir}/applied-{parts}"
    with _settings(spark, spark__sql__shuffle__partitions=str(parts), spark__sql__streaming__stateStore__providerClass=STATE_STORE,
                   spark__sql__streaming__stateStore__rocksdb__trackTotalNumberOfRows="false"):  # counting costs a look-up per bill
        return _start(count_lines(kept, _files(spark, folder, columns)),
                      lambda df, bid: add_to_result(kept, recorded, f"{own}/result", df, bid), f"{own}/checkpoint", available_now)


def _files(spark: SparkSession, folder: str, schema: StructType, **limit: str | int) -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")  # a century: files are never too old to count
    return reader.options(**limit).parquet(folder)


def _start(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def current_result(spark: SparkSession, kept: KeptResult, state_dir: str, partitions: int | None = None) -> DataFrame:
    """The kept result as it stands after the last applied batch."""
    return kept.finish(newest_table(spark, f"{state_dir}/applied-{_partitions(spark, partitions)}/result").where("lines > 0"))


def keep_current(
    spark: SparkSession, kept: KeptResult, landing_dir: str, uploads: Callable[[], DataFrame], state_dir: str,
    schema: StructType | None = None, files_per_trigger: int | None = None, partitions: int | None = None,
) -> DataFrame:
    """Apply every till file present now, then return the kept result."""
    schema = schema or spark.read.parquet(landing_dir).schema
    # By default Spark looks up each of a backlog's files in a task of its own.
    with _settings(spark, spark__sql__sources__parallelPartitionDiscovery__parallelism=str(spark.sparkContext.defaultParallelism)):
        start_recording(spark, kept, landing_dir, uploads, state_dir, schema, files_per_trigger).awaitTermination()
    start_applying(spark, kept, state_dir, schema, partitions).awaitTermination()
    return current_result(spark, kept, state_dir, partitions)


def _sales_amounts() -> dict[str, Column]:
    usual = F.when(F.abs("nett_sales") < HUGE, F.col("nett_sales")).otherwise(0.0)
    return {
        "whole": F.floor(usual),
        "parts": F.rint((usual - F.floor(usual)) * UNITS).cast("bigint"),
        "huge": F.when(F.abs("nett_sales") >= HUGE, F.col("nett_sales")).otherwise(0.0),
    }


def _finish_sales(groups: DataFrame) -> DataFrame:
    exact = F.col("whole").cast("decimal(20,0)") + F.col("parts").cast("decimal(20,0)") * F.lit(Decimal(1) / UNITS)
    out = groups.withColumn("sales", exact.cast("double") + F.col("huge"))
    return out.select("branch", "month", "sales", "bills", ratio_or_zero("sales", "bills").alias("aov"))


BRANCH_MONTHLY_SALES = KeptResult(
    group_keys=("branch", "month"),
    select=lambda lines: lines.select("branch", month_start("sales_date").alias("month"), "bill_number", "upload_id", "nett_sales"),
    amounts=_sales_amounts,
    finish=_finish_sales,
)

HOURLY_SERVICE = KeptResult(
    group_keys=("hour",),
    select=prep_lines,
    amounts=lambda: {"prep_micros": F.rint(F.col("prep_seconds") * 1_000_000).cast("bigint")},
    finish=lambda groups: groups.select(
        "hour", "lines", (F.col("prep_micros") / F.lit(1_000_000.0) / F.col("lines")).alias("avg_prep_seconds"), "bills"),
)
