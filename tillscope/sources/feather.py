"""Parallel reader for till exports delivered as Feather (Arrow IPC) files.

A Python data source: the driver lists the files of a folder and reads only
their footers. A large file is split by record batch, and small files share a
task, so the number of tasks follows the size of the folder. Inside the task, each batch is
converted to plain Spark types: dictionary-encoded text becomes plain strings,
nanosecond timestamps become microseconds (wall-clock time stays wall-clock
time), and unsigned integers widen. Files are matched by column name: the table has
the columns of all files, in the widest type any of them uses, and a file without a
column gives nulls. An unreadable file, or a value that does not fit, is an error that
names the file.

    spark.dataSource.register(FeatherDataSource)
    spark.read.format("feather").load("/landing/tills")
"""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.feather as feather
import pyarrow.fs as pafs
import pyarrow.ipc as ipc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillscope.functions.shipping import ship_by_value
from tillscope.storage import filesystem

FORMAT_NAME = "feather"
#: Default bytes of file per task, as for Spark's own file sources.
DEFAULT_TARGET_BYTES = 128 * 1024 * 1024
#: Opening a file counts as much as reading this many bytes.
FILE_COST = 256 * 1024
#: Footers read at the same time while planning a scan.
FOOTER_READERS = 16


class FeatherReadError(ValueError):
    """A file of the folder is not a readable Feather file."""


def _plain_type(t: pa.DataType) -> pa.DataType:
    if pa.types.is_dictionary(t):
        return _plain_type(t.value_type)
    if pa.types.is_large_string(t) or pa.types.is_string_view(t):
        return pa.string()
    if pa.types.is_timestamp(t):
        return pa.timestamp("us", tz=t.tz)
    if pa.types.is_unsigned_integer(t):
        return pa.int64()
    if pa.types.is_int8(t):
        return pa.int16()
    if pa.types.is_float16(t):
        return pa.float32()
    if pa.types.is_date64(t):
        return pa.date32()
    if pa.types.is_large_binary(t):
        return pa.binary()
    return t


def _spark_type(t: pa.DataType) -> DataType:
    t = _plain_type(t)
    mapping = [
        (pa.types.is_string, StringType()),
        (pa.types.is_int64, LongType()),
        (pa.types.is_int32, IntegerType()),
        (pa.types.is_int16, ShortType()),
        (pa.types.is_float64, DoubleType()),
        (pa.types.is_float32, FloatType()),
        (pa.types.is_boolean, BooleanType()),
        (pa.types.is_date32, DateType()),
        (pa.types.is_binary, BinaryType()),
    ]
    for test, spark_type in mapping:
        if test(t):
            return spark_type
    if pa.types.is_timestamp(t):
        return TimestampType() if t.tz else TimestampNTZType()
    raise FeatherReadError(f"unsupported Arrow type {t}")


def _wider(a: pa.DataType, b: pa.DataType) -> pa.DataType:
    """The type that holds the values of both; raises when there is none."""
    if a == b or pa.types.is_null(b):
        return a
    if pa.types.is_null(a):
        return b
    number = lambda t: pa.types.is_integer(t) or pa.types.is_floating(t)
    if number(a) and number(b):
        if pa.types.is_integer(a) != pa.types.is_integer(b):
            return pa.float64()
        return max(a, b, key=lambda t: t.bit_width)
    raise FeatherReadError(f"types {a} and {b} do not agree")


def merge_schemas(schemas: dict[str, pa.Schema]) -> pa.Schema:
    """The columns of all files (path -> schema) by name, in order of first appearance; all-null ones are text."""
    types: dict[str, pa.DataType] = {}
    for path, schema in schemas.items():
        for field in schema:
            try:
                types[field.name] = _wider(types.get(field.name, pa.null()), _plain_type(field.type))
            except FeatherReadError as exc:
                raise FeatherReadError(f"column {field.name} of {path}: {exc}") from exc
    return pa.schema([(name, pa.string() if pa.types.is_null(t) else t) for name, t in types.items()])


def plain_batch(batch: pa.RecordBatch, target: pa.Schema) -> pa.RecordBatch:
    """The columns of ``target`` by name, converted to its types; only parts of a microsecond may be lost."""
    arrays = []
    for field in target:
        at = batch.schema.get_field_index(field.name)
        arr = pa.nulls(batch.num_rows, field.type) if at < 0 else batch.column(at)
        if pa.types.is_dictionary(arr.type):
            arr = arr.dictionary_decode()
        if arr.type != field.type:
            arr = pc.cast(arr, field.type, safe=not pa.types.is_timestamp(arr.type))
        arrays.append(arr)
    return pa.RecordBatch.from_arrays(arrays, schema=target)


def list_feather_files(path: str) -> list[str]:
    """The Feather files under a folder (sorted), or the path itself if it is a file."""
    fs, root = filesystem(path)
    info = fs.get_file_info(root)
    if info.type == pafs.FileType.NotFound:
        raise FeatherReadError(f"no such file or folder: {path}")
    if info.type == pafs.FileType.File:
        return [path]
    found = fs.get_file_info(pafs.FileSelector(root, recursive=True))
    files = sorted(
        f.path for f in found
        if f.type == pafs.FileType.File and not f.base_name.startswith((".", "_"))
    )
    prefix = path[: len(path) - len(root)] if "://" in path and not path.startswith("file:") else ""
    return [prefix + f for f in files]


def _open(path: str):
    fs, local = filesystem(path)
    return fs.open_input_file(local)


@dataclass
class FeatherSlice(InputPartition):
    """Record batches [first, last) of one file; ``legacy`` files are read whole."""

    path: str
    first: int
    last: int
    legacy: bool = False

    @property
    def slices(self) -> list[FeatherSlice]:
        return [self]


@dataclass
class FeatherSlices(InputPartition):
    """Slices of several files that one task reads."""

    slices: list[FeatherSlice]


def _legacy_schema(f: pa.NativeFile) -> pa.Schema:
    """The schema of a V1 file, which has no footer to read: columns are looked at one after another, so only one is in memory."""
    feather.read_table(f, columns=[])
    fields: list[pa.Field] = []
    while True:
        f.seek(0)
        try:
            fields.append(feather.read_table(f, columns=[len(fields)]).schema.field(0))
        except pa.ArrowInvalid as exc:
            if "out of bounds" not in str(exc):
                raise
            f.seek(0)
            return pa.schema(fields)


Footer = tuple[pa.Schema, int, int, bool]


def _footer(path: str) -> Footer:
    """Schema, record batch count and size of a file (V1 files count as one batch)."""
    try:
        with _open(path) as f:
            size = f.size()
            try:
                reader = ipc.open_file(f)
                return reader.schema, reader.num_record_batches, size, False
            except pa.ArrowInvalid:
                f.seek(0)
                return _legacy_schema(f), 1, size, True
    except FeatherReadError:
        raise
    except Exception as exc:
        raise FeatherReadError(f"cannot read Feather file {path}: {exc}") from exc


def _footers(files: list[str]) -> dict[str, Footer]:
    """All footers; they are small, so many are read at once."""
    with ThreadPoolExecutor(max_workers=FOOTER_READERS) as pool:
        return dict(zip(files, pool.map(_footer, files)))


class FeatherReader(DataSourceReader):
    """Reads ``files`` as ``target``, in at least ``tasks`` tasks if there is enough to read."""

    def __init__(self, files: dict[str, Footer] | list[str], target: pa.Schema, target_bytes: int, tasks: int = 1):
        self.files = files
        self.target = target
        self.target_bytes = target_bytes
        self.tasks = tasks

    def __getstate__(self) -> dict:
        return {**self.__dict__, "files": []}  # every task gets a copy, which must not grow with the number of files

    def partitions(self) -> list[FeatherSlices]:
        footers = self.files if isinstance(self.files, dict) else _footers(self.files)
        share = sum(size + FILE_COST for _, _, size, _ in footers.values()) / self.tasks
        most = min(self.target_bytes, max(FILE_COST, share))
        runs: list[FeatherSlices] = []
        room = 0.0
        for path, (_, batches, size, legacy) in footers.items():
            per_batch = size / max(1, batches)
            per_slice = max(1, batches) if legacy else max(1, math.floor(most / max(1.0, per_batch)))
            for first in range(0, max(1, batches), per_slice):
                last = min(max(1, batches), first + per_slice)
                cost = per_batch * (last - first) + FILE_COST
                if not runs or cost > room:
                    runs.append(FeatherSlices([]))
                    room = max(most, cost)
                runs[-1].slices.append(FeatherSlice(path, first, last, legacy))
                room -= cost
        return runs

    def read(self, partition: FeatherSlice | FeatherSlices):
        for part in partition.slices:
            yield from self._read_slice(part)

    def _read_slice(self, partition: FeatherSlice):
        try:
            with _open(partition.path) as f:
                if partition.legacy:
                    names = set(_legacy_schema(f).names)
                    for batch in feather.read_table(f, columns=[n for n in self.target.names if n in names]).to_batches():
                        yield plain_batch(batch, self.target)
                    return
                names = ipc.open_file(f).schema.names
                wanted = [k for k, name in enumerate(names) if name in self.target.names]
                # With no column in common, one is read for its number of rows.
                reader = ipc.open_file(f, options=ipc.IpcReadOptions(included_fields=wanted or [0]))
                for i in range(partition.first, partition.last):
                    yield plain_batch(reader.get_batch(i), self.target)
        except Exception as exc:
            raise FeatherReadError(f"cannot read Feather file {partition.path}: {exc}") from exc


class FeatherDataSource(DataSource):
    """``spark.read.format("feather").load(path)``; ``targetBytes`` sizes tasks, ``tasks`` is how many there should be at least, ``columns`` (a JSON list) selects columns."""

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def _files(self) -> dict[str, Footer]:
        path = self.options.get("path")
        if not path:
            raise FeatherReadError("a path is required")
        files = list_feather_files(path)
        if not files:
            raise FeatherReadError(f"no Feather files under {path}")
        return _footers(files)

    def _merged(self, files: dict[str, Footer]) -> pa.Schema:
        merged = merge_schemas({path: footer[0] for path, footer in files.items()})
        wanted = self.options.get("columns")
        if not wanted:
            return merged
        if missing := set(json.loads(wanted)) - set(merged.names):
            raise FeatherReadError(f"no file has the columns {sorted(missing)}")
        return pa.schema([merged.field(name) for name in json.loads(wanted)])

    def schema(self) -> StructType:
        return StructType([StructField(f.name, _spark_type(f.type), True) for f in self._merged(self._files())])

    def reader(self, schema: StructType) -> FeatherReader:
        files = self._files()
        return FeatherReader(files, self._merged(files), int(self.options.get("targetBytes", DEFAULT_TARGET_BYTES)),
                             int(self.options.get("tasks", 1)))


ship_by_value(__name__)
ship_by_value("tillscope.storage")


def read_feather(
    spark: SparkSession, path: str, target_bytes: int | None = None, columns: list[str] | None = None
) -> DataFrame:
    """Read every Feather file under ``path`` into one DataFrame, in parallel; ``columns`` selects and orders columns."""
    spark.dataSource.register(FeatherDataSource)
    reader = spark.read.format(FORMAT_NAME).option("tasks", str(2 * spark.sparkContext.defaultParallelism))
    if target_bytes is not None:
        reader = reader.option("targetBytes", str(target_bytes))
    if columns is not None:
        reader = reader.option("columns", json.dumps(columns))
    return reader.load(path)


def merge_exports(spark: SparkSession, path: str, out_path: str, columns: list[str]) -> DataFrame:
    """Store ``columns`` of all Feather files under ``path`` as one table at ``out_path``, a new folder.

    Columns are matched by name, whatever their order and number type in each
    file. A column that no file has, or whose types do not agree, is an error.
    """
    read_feather(spark, path, columns=columns).write.parquet(out_path)
    return spark.read.parquet(out_path)
