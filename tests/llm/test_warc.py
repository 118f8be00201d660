"""Web archives: exact round trips, reading in ranges of any size, and damaged files."""

from __future__ import annotations

import gzip
import hashlib
import os
import tempfile

import pyarrow as pa

from tillscope.llm.warc import read_archives, records_in, write_archives

LONG = "<p>" + "same " * 40
# Made-up pages: copies, short copies, nulls, an address with a line break, a repeated row.
PAGES = [(5, "http://a.example/5", LONG), (2, "http://a.example/2", LONG), (9, None, LONG), (None, "http://a.example/n", LONG), (7, "http://a b\n.example", "short"), (8, "u", "short"),
         (10, "u", None), (11, "u", ""), (12, "u", "é" * 300_000), (13, "u", "WARC/1.1\r\n\r\n"), (13, "u", "WARC/1.1\r\n\r\n"), (14, "u", "é" * 49), (15, "u", "é" * 49), (16, "u", "é" * 50), (17, "u", "é" * 50)]


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/pages"


def test_pages_come_back_whole_from_ranges_of_any_size(spark):
    path = folder()
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string").repartition(3)
    written = write_archives(pages, path).collect()
    assert sum(r.records for r in written) == len(PAGES) and all(os.path.getsize(f"{path}/{r.file}") == r.bytes for r in written)
    want = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        ids = [p for p, _, h in PAGES if h == html and p is not None]
        first = min(ids) if len(payload) >= 100 and page_id != min(ids) else None
        name = "<urn:page:%s>" % ("" if page_id is None else page_id)
        want.append((name, "response" if first is None else "revisit", None if first is None else f"<urn:page:{first}>", len(payload), hashlib.sha256(payload).hexdigest(), payload if first is None else None))
    for size in (150, 1000, 1 << 26):
        found = [r for r in read_archives(spark, path, size).collect() if r.record_type != "warcinfo"]
        assert all(r.intact for r in found)
        got = [(r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, None if r.payload is None else bytes(r.payload)) for r in found]
        assert sorted(got, key=repr) == sorted(want, key=repr)
    assert {r.url for r in found if r.record_id == "<urn:page:7>"} == {"http://a%20b%0A.example"}


def test_archives_are_plain_gzip_with_standard_headers(spark):
    path = folder()
    write_archives(spark.createDataFrame([(1, "http://x.example/", "<b>")], "page_id long, url string, html string"), path)
    [name] = os.listdir(path)
    text = gzip.open(f"{path}/{name}").read().decode()
    assert text.count("WARC/1.1\r\n") == 2 and "WARC-Target-URI: http://x.example/\r\n" in text and text.endswith("\r\n\r\n<b>\r\n\r\n")


def test_damaged_records_are_reported_and_passed_over():
    def member(text: str) -> bytes:
        block = text.encode()
        return gzip.compress(b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n")

    cut = member("".join(map(str, range(5000))))[:3000]
    data = member("one") + b"\x1f\x8b\x08 no member" + gzip.compress(b"no record") + cut + member("two") + cut
    found = list(records_in(pa.BufferReader(data), 0, len(data)))
    assert [intact for _, intact, _, _ in found] == [True, False, True, False]
    assert [block for _, intact, _, block in found if intact] == [b"one", b"two"]


def test_no_pages_and_no_archives(spark):
    path = folder()
    assert write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path).count() == 0
    assert read_archives(spark, path).count() == 0
