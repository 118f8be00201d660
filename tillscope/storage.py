"""Where jobs keep the tables they write.

Jobs write under the shared folder named by ``spark.checkpoint.dir``, so every
executor of a cluster sees the same files and a written table can cut a long
lineage. The setting is read from the session. Only a local session (master
``local[...]``, one machine) that names no folder gets a fresh scratch folder;
on a cluster a missing setting is an error.
"""

from __future__ import annotations

import tempfile
import time
import uuid

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
ROOT_NAME = "tillscope"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises on a cluster that names none."""
    path = spark.conf.get(CHECKPOINT_SETTING, None)
    sc = spark.sparkContext
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return qualified(spark, path)
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_SETTING} is not set: name a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillscope-"))
    return sc.getCheckpointDir().rstrip("/")


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system: one without a scheme lies on the cluster's default file system, as for Spark itself."""
    context = spark.sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(place).toString().rstrip("/")


def table_path(spark: SparkSession, *parts: str) -> str:
    """Path of a table this library writes, under the shared folder."""
    return "/".join([shared_dir(spark), ROOT_NAME, *parts])


def write_table(df: DataFrame, path: str, number: int = 0) -> DataFrame:
    """Write ``df`` as the newest version of the table at ``path`` and return it.

    Earlier versions stay as they are, so a failed write leaves the last one
    current and nobody's reading is disturbed. Remove old versions when no job
    uses them any more. Versions are in order of ``number``, then of time.
    """
    version = f"{path}/{number:012d}-{time.time_ns():020d}-{uuid.uuid4().hex}"
    df.write.parquet(version)
    return df.sparkSession.read.parquet(version)


def newest_table(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The newest completely written version of the table at ``path``, of those numbered below ``before`` if given."""
    fs, root = filesystem(path)
    versions = sorted(f.base_name for f in fs.get_file_info(pafs.FileSelector(root, allow_not_found=True)))
    if before is not None:
        versions = [v for v in versions if int(v.split("-")[0]) < before]
    done = [v for v in versions if fs.get_file_info(f"{root}/{v}/_SUCCESS").type == pafs.FileType.File]
    if not done:
        raise FileNotFoundError(f"no complete version of {path}")
    return spark.read.parquet(f"{path}/{done[-1]}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder now and continue from the written copy.

    Used for the small aggregates a report reads several times: the report's
    plan then starts from those tables instead of repeating their lineage.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """The Arrow filesystem of ``path`` (local paths, file: URIs, hdfs://, s3:// and so on)."""
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)
