"""Web pages in WARC archives: one gzip member a record, read back in parallel byte ranges.

Writing keeps the first of all pages with the same payload; the others become revisit
records that refer to it. A reader can start anywhere in a file. It looks for the
mark that gzip members begin with, decodes what follows as far as the record's
headers to see whether it is one, and reads every record that starts in its range to the
end, wherever that lies.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.storage import filesystem, materialize

MAGIC, STEP, BATCH_BYTES, BROADCAST_PAYLOADS = b"\x1f\x8b\x08", 1 << 18, 1 << 24, 500_000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "file string, offset long, record_type string, record_id string, url string, refers_to string, payload_bytes long, payload_digest string, payload binary, intact boolean"


def _record(fields: dict[str, str | None], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def record_id(page_id: object) -> str:
    """The record id of a page, from which its own id can be read."""
    return f"<urn:page:{'' if page_id is None else quote(str(page_id), safe='')}>"


def _page(page_id: object, url: str | None, payload: bytes, digest: str, first: object, revisit: bool, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": record_id(page_id), "WARC-Date": date,
              "WARC-Target-URI": None if url is None else "".join(quote(c) if c.isspace() or ord(c) < 32 else c for c in url),
              "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response"}
    if revisit:
        fields |= {"WARC-Refers-To": record_id(first), "WARC-Profile": SAME_PAYLOAD}
    return _record(fields, http if revisit else http + payload)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 100) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as ``*.warc.gz`` files to the new folder ``path``; returns ``file``, ``records`` and ``bytes`` of each.

    Of pages with the same payload of at least ``least_bytes`` bytes, the one with
    the smallest id is a response and the rest are revisits without a payload.
    A null html is an empty payload. Pages without an id are revisits only of
    pages with one, and pages that repeat the smallest id are all responses.
    White space in a URL is percent-encoded. A task that runs again replaces its own file.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = hashed.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    shared = materialize(shared.where("n > 1 and first is not null").drop("n"))
    if shared.count() <= BROADCAST_PAYLOADS:  # some 100 bytes each
        shared = F.broadcast(shared)
    planned = hashed.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", "first")
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")  # one for all tasks and their repetitions

    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = filesystem(path)
        name, temporary, stream, records, size = f"pages-{TaskContext.get().partitionId():06d}.warc.gz", f"{root}/.{uuid.uuid4().hex}", None, 0, 0
        for part in parts:
            if stream is None and part.num_rows:
                files.create_dir(root, recursive=True)
                stream = files.open_output_stream(temporary, compression=None)
                info = {"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date, "WARC-Filename": name, "Content-Type": "application/warc-fields"}
                size += stream.write(_record(info, b"format: WARC File Format 1.1\r\n"))
            for page_id, url, html, digest, first in zip(*part.columns):
                page_id, first = page_id.as_py(), first.as_py()
                size += stream.write(_page(page_id, url.as_py(), html.as_py(), digest.as_py(), first, first is not None and page_id != first, date))
                records += 1
        if stream is not None:
            stream.close()
            files.move(temporary, f"{root}/{name}")
            yield pa.RecordBatch.from_pydict({"file": [name], "records": [records], "bytes": [size]})

    if kind == "binary":
        raise TypeError("page_id must have a text form")
    return materialize(planned.mapInArrow(write, "file string, records long, bytes long"))


def _headers(data: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in data.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_record(stream: pa.NativeFile, offset: int) -> tuple[int | None, dict[str, str], bytes] | None:
    """End, headers and block of the record whose gzip member starts at ``offset``; nothing if none does.

    The end is null if the member is cut off, damaged or not as long as its headers say.
    """
    stream.seek(offset)
    member, data, fields, start, at = zlib.decompressobj(31), bytearray(), None, 0, offset
    size = 1 << 10  # enough to tell most false marks
    while not member.eof:
        part = stream.read(size)
        at, size = at + len(part), STEP
        try:
            data += member.decompress(part)
        except zlib.error:
            return fields and (None, fields, bytes(data[start:]))
        if fields is None:
            if not data.startswith(b"WARC/1."[: len(data)]):
                return None
            if (end := data.find(b"\r\n\r\n")) >= 0:
                fields, start = _headers(bytes(data[:end])), end + 4
                if not {"warc-type", "content-length"} <= fields.keys():
                    return None
        if not part:
            return fields and (None, fields, bytes(data[start:]))
    if fields is None:
        return None
    whole = fields["content-length"].isdigit() and len(data) - start == int(fields["content-length"]) + 4
    return at - len(member.unused_data) if whole else None, fields, bytes(data[start:-4])


def records_in(stream: pa.NativeFile, start: int, stop: int) -> Iterator[tuple[int, bool, dict[str, str], bytes]]:
    """Offset, whether it is intact, headers and block of every record that starts in ``[start, stop)``."""
    at = start
    while at < stop:
        stream.seek(at)
        found = stream.read(min(STEP, stop - at) + len(MAGIC) - 1).find(MAGIC)
        if found < 0:
            at += STEP
            continue
        at += found
        if record := read_record(stream, at):
            end, fields, block = record
            yield at, end is not None, fields, block
            at = end or at + 1
        else:
            at += 1


def _row(file: str, offset: int, intact: bool, fields: dict[str, str], block: bytes) -> tuple:
    declared = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
    size = None
    if fields.get("content-type", "").startswith("application/http"):
        head, _, block = block.partition(b"\r\n\r\n")
        size = _headers(head).get("content-length", "")
    if fields["warc-type"] == "revisit":
        payload, digest, size = None, declared, int(size) if size and size.isdigit() else None
    else:
        payload, digest, size = block, hashlib.sha256(block).hexdigest(), len(block)
        intact = intact and (declared is None or len(declared) != 64 or declared == digest)
    return file, offset, fields["warc-type"], fields.get("warc-record-id"), fields.get("warc-target-uri"), fields.get("warc-refers-to"), size, digest, payload, intact


def read_archives(spark: SparkSession, path: str, range_bytes: int = 1 << 26) -> DataFrame:
    """Every record of the ``*.warc.gz`` files in ``path``, each file read in ranges of ``range_bytes`` by tasks of their own.

    Sizes and SHA-256 digests are those of the payload read; revisits have no
    payload and give what their headers say. A record that is damaged, cut off or not what its
    digest says is returned with ``intact`` false, and reading goes on after it. Files with records that
    hold whole archives without compressing them should be read in one range.
    """
    files, root = filesystem(path)
    found = [f for f in files.get_file_info(pafs.FileSelector(root, allow_not_found=True)) if f.base_name.endswith(".warc.gz")]
    cuts = [(f.base_name, start, min(start + range_bytes, f.size)) for f in found for start in range(0, f.size, range_bytes)]
    ranges = spark.createDataFrame([(k, *cut) for k, cut in enumerate(cuts)], "range int, file string, start long, stop long")
    names = [field.split()[0] for field in RECORDS.split(", ")]
    schema = pa.schema(zip(names, [pa.string(), pa.int64(), *[pa.string()] * 4, pa.int64(), pa.string(), pa.binary(), pa.bool_()]))

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = filesystem(path)
        for part in parts:
            for cut in part.to_pylist():
                rows, size = [], 0
                with files.open_input_file(f"{root}/{cut['file']}") as stream:
                    for record in records_in(stream, cut["start"], cut["stop"]):
                        rows.append(_row(cut["file"], *record))
                        size += len(record[-1]) + 500
                        if size >= BATCH_BYTES:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return ranges.repartitionById(max(1, len(cuts)), "range").mapInArrow(read, RECORDS)
