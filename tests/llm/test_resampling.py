"""Weights and ranks against a plain computation of the same formulas."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tillscope.llm import resampling
from tillscope.llm.resampling import feature_hashes, radix_positions, resample


def words(text: str | None) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def features(text: str | None, run: int) -> list[int]:
    found = words(text)
    return [zlib.crc32(" ".join(found[i : i + k]).encode()) for k in range(1, run + 1) for i in range(len(found) - k + 1)]


@pytest.mark.parametrize("run", [1, 3])
def test_features_of_texts_read_in_parts(monkeypatch, run):
    monkeypatch.setattr(resampling, "_PART", 7)
    for text in ["", None, "one", "A-b_c É1 ÀB 日本 x\0y " * 9, "longerthanapart " * 4, " a", "end "]:
        parts = list(feature_hashes(text and text.encode(), run))
        assert sum(n for n, _ in parts) == len(words(text))
        assert Counter(h for _, hashes in parts for h in hashes.tolist()) == Counter(features(text, run))


@pytest.mark.parametrize("run", [1, 2])
def test_drawn_documents(spark, run):
    random.seed(4)
    vocabulary = [f"w{k}" for k in range(30)]
    rows = [(k * 37 % 401 - 3 + (k % 3 << 34), " ".join(random.choices(vocabulary, k=random.randint(0, 60)))) for k in range(300)] + [(5_000, None), (5_001, "")]
    target = [(" ".join(random.choices(vocabulary[:8], k=50)),), (None,)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, score int").repartition(5)
    s, t = (Counter(h % 50 for text in texts for h in features(text, run)) for texts in ([x for _, x in rows], [x for x, in target]))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50))))
    want = {}
    for i, text in rows:
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(x % 50) for x in features(text, run))
        want[i] = [len(features(text, run)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((i for i, text in rows if len(words(text)) >= 10), key=lambda i: (-want[i][2], i))
    for rank, i in enumerate(able[: 25 * len(able) // 100], 1):
        want[i][3] = rank
    got = resample(docs, spark.createDataFrame(target, "text string"), percent=25, least_words=10, buckets=50, run=run, seed=7)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in got.collect()} == want


def test_positions_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_BITS", 4)
    random.seed(8)
    rows = [(random.choice([0, 0, 0, 5, 70_000]), random.randint(0, 1 << 30)) for _ in range(500)]
    got = radix_positions(spark.createDataFrame(rows, "a long, b long").repartition(7), ["a", "b"]).collect()
    assert [(r.a, r.b) for r in sorted(got, key=lambda r: r.position)] == sorted(rows)
    assert sorted(r.position for r in got) == list(range(500))


def test_odd_rows(spark):
    many = "word " * 30
    docs = spark.createDataFrame([(None, many), (None, many), (4, many), (4, many)], "doc_id long, text string")
    found = resample(docs, docs, percent=100).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3, 4]
    assert resample(docs.limit(0), docs).count() == 0 and resample(docs, docs.limit(0)).count() == 4
