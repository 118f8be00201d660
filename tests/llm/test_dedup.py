"""Exact and near duplicates against brute force, on rows that the tests make up."""

from __future__ import annotations

import hashlib
import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tillscope.llm.components import connected_components
from tillscope.llm.exact_dedup import directory_bits, exact_duplicates, keep_distinct, split_buckets
from tillscope.llm.simhash import covering_masks, fingerprint, keep_one, links, near_duplicates

ROWS = [(1, "a b"), (2, "a b"), (3, None), (4, ""), (5, "a b "), (6, "x" * 300_000), (6, "x" * 300_000), (None, "a b"), (None, "alone")]


def table(spark, rows=ROWS):
    """Documents with columns named like the operators' own."""
    return spark.createDataFrame([(i, t, "s", 1) for i, t in rows], "doc_id long, text string, hash string, keep_id int")


def test_exact_duplicates(spark):
    got = {(r.doc_id, r.text_sha256): r for r in exact_duplicates(table(spark), bucket_entries=1).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert [(got[k].keep_id, got[k].group_size, got[k].kept) for k in ((1, sha("a b")), (2, sha("a b")), (None, sha("a b")))] == [
        (2, 3, False), (2, 3, True), (2, 3, False)]
    assert got[3, sha("")].keep_id == 4 and got[5, sha("a b ")].kept and got[None, sha("alone")].keep_id is None
    assert exact_duplicates(table(spark)).count() == len(ROWS)
    kept = keep_distinct(table(spark))
    assert kept.columns == table(spark).columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 2, 4, 5, 6]
    assert exact_duplicates(table(spark, [])).count() == 0


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    first = table(spark, [(1, "a"), (1, "b"), (2, "a"), (3, "c"), (3, "c")])
    assert sorted((r.doc_id, r.text) for r in keep_distinct(first).collect()) == [(1, "b"), (2, "a"), (3, "c")]
    second = table(spark, [(2, "a"), (2, "b"), (1, "a"), (3, "c"), (3, "c")])
    assert sorted((r.doc_id, r.text) for r in keep_one(second).collect()) == [(1, "a"), (2, "b"), (3, "c")]


def test_overfull_buckets_split_and_cover_all_slots():
    buckets = split_buckets({0: 5, 1: 5, 7: 40}, 10, 3)
    assert buckets == [(0, 3, 1), (4, 5, 2), (6, 6, 3), (7, 7, 3)]
    assert split_buckets({}, 10, 3) == [(0, 7, 0)]


def test_directory_grows_with_the_entries():
    assert [directory_bits(n, 1_000_000) for n in (0, 10**6, 10**10, 10**12)] == [4, 5, 18, 24]


def test_columns_named_like_the_hash_survive(spark):
    docs = spark.createDataFrame([(1, "a b c", "mine"), (2, "a b c", "yours"), (3, "a b c d e", None), (3, "a b c d e", None)], "doc_id long, text string, _text string")
    assert sorted((r.doc_id, r._text) for r in keep_distinct(docs).collect()) == [(2, "yours"), (3, None)]
    assert sorted((r.doc_id, r._text) for r in keep_one(docs).collect()) == [(1, "mine"), (3, None)]


def test_masks_leave_out_any_two_bits():
    masks = covering_masks(2)
    assert len(masks) == 7 and all(any(not m >> i & 1 and not m >> j & 1 for m in masks) for i, j in combinations(range(64), 2))


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "One two\tTHREE four five two three four".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint("One two\tTHREE four five two three four", 3) == want
    assert fingerprint("Éa B", 3) == xxhash.xxh64_intdigest("Éa b", 42) and fingerprint(None, 3) == fingerprint(" \n", 3) == 0


def test_links_connect_exactly_the_pairs_within_two_bits(spark):
    random.seed(3)
    seeds = [random.getrandbits(64) for _ in range(12)]
    prints = sorted({s ^ sum(1 << b for b in random.sample(range(64), k)) for s in seeds for k in (0, 1, 1, 2, 2, 3, 4)})
    nodes = spark.createDataFrame([(k, int(np.array([p], np.uint64).view(np.int64)[0])) for k, p in enumerate(prints)], "node long, fingerprint long")
    group = list(range(len(prints)))
    for a, b in combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
            group = [group[a] if g == group[b] else g for g in group]
    found = links(nodes, 2)
    assert all((prints[r.a] ^ prints[r.b]).bit_count() <= 2 for r in found.collect())
    named = dict(connected_components(found, "a", "b").collect())
    least = [min(k for k, g in enumerate(group) if g == mine) for mine in group]
    assert [named.get(k, k) for k in range(len(prints))] == least
    with pytest.raises(ValueError, match="even"):
        links(nodes, 1)


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).selectExpr("id as a", "id + 1 as b").unionByName(spark.createDataFrame([(900, 901), (None, 5), (7, 7)], "a long, b long"))
    got = dict(connected_components(chain, "a", "b").collect())
    assert all(got[k] == 0 for k in range(1, 201)) and got[901] == 900


def test_near_duplicates_of_odd_rows(spark):
    got = near_duplicates(table(spark)).collect()
    assert len(got) == len(ROWS) and {r.component_id for r in got if r.fingerprint == 0} == {3}
    assert sorted(r.doc_id or 0 for r in keep_one(table(spark)).collect()) == [0, 0, 1, 3, 6]
    assert near_duplicates(table(spark, [])).count() == 0
