"""Parsing the older tills' text exports as they stream in.

Header roles are resolved once from the stream's schema, before the first row.
Each micro-batch appends its parsed lines under ``lines/`` and its rows without
a valid sales date, unchanged, under ``quarantine/``; both are partitioned by
batch id and written with dynamic partition overwrite, so a batch replayed
after a failure replaces its own files and every row lands exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillscope.sources.raw_export import clean_export, quarantined_rows, resolve_roles

BATCH = "_batch_id"


#: Till files per micro-batch; a file is never split across batches.
FILES_PER_TRIGGER = 64


def _append(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))


def start_export_ingest(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    schema: StructType | None = None,
    files_per_trigger: int = FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Start parsing export files from ``landing_dir`` into ``state_dir``."""
    schema = schema or spark.read.parquet(landing_dir).schema
    mapping = resolve_roles(schema.fieldNames())

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Both outputs read the same rows: keep them for the second write.
        batch = batch.persist()
        try:
            _append(clean_export(batch, mapping), f"{state_dir}/lines", batch_id)
            _append(quarantined_rows(batch, mapping), f"{state_dir}/quarantine", batch_id)
        finally:
            batch.unpersist()

    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", "36500d")
        .parquet(landing_dir)
    )
    writer = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def parsed_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """The clean export lines appended so far."""
    return spark.read.parquet(f"{state_dir}/lines").drop(BATCH)


def quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    """The export rows without a valid sales date appended so far, unchanged."""
    return spark.read.parquet(f"{state_dir}/quarantine").drop(BATCH)


def ingest_export_stream(
    spark: SparkSession, landing_dir: str, state_dir: str, schema: StructType | None = None,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Parse every export file present now, then return the clean lines."""
    query = start_export_ingest(spark, landing_dir, state_dir, schema, files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return parsed_lines(spark, state_dir)
