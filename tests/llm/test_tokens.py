"""Token ids, packing, shards and edited counts: equal to the tokenizers', and exact round trips."""

from __future__ import annotations

import os
import random
import tempfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tillscope.llm import bin_completion, token_trees
from tillscope.llm.packing import pack_documents, packed_sequences
from tillscope.llm.token_trees import TokenTree, count_edited, split_leaves
from tillscope.llm.training_order import permute, read_shards, write_shards
from tillscope.llm.word_ids import default_path, word_ids

# Made-up texts with contractions, special tokens, rare letters and words without end.
ODD = ["it's DON'T we'll 'tis", "<|endoftext|>x a<|startoftext|>b", "\x1c a\x1db c ΣΑΣ İx ﬁ é ́a", "", None, " ", "123 4,5 ½ a_b a\0b",
       "ß ẞ 日本語 👍🏽", "l'été ªº × ÷ «ab» ¿qué?", "a b", "x" * 700_000 + " a b", "ab cd, " * 100_000, "end", "Start"]


def expected(text: str | None) -> list[int]:
    return Tokenizer.from_file(default_path()).encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_tokenizers():
    for text, ids in zip(ODD, word_ids(default_path()).encode(pa.array(ODD)), strict=True):
        assert ids.tolist() == expected(text), (text or "")[:40]
    assert word_ids(default_path()).count(pa.array(ODD)) == sum(len(expected(t)) for t in ODD)


def test_packing_small_cases_against_brute_force():
    def fewest(items: list[int], room: list[int], capacity: int) -> int:
        if not items:
            return len(room)
        tries = [fewest(items[1:], [*room[:k], r - items[0], *room[k + 1 :]], capacity) for k, r in enumerate(room) if r >= items[0]]
        return min([*tries, fewest(items[1:], [*room, capacity - items[0]], capacity)])

    random.seed(5)
    for _ in range(60):
        items = sorted((random.randint(1, 10) for _ in range(random.randint(0, 7))), reverse=True)
        packing = bin_completion.pack(Counter(items), 10)
        assert all(sum(f) <= 10 for f, _ in packing) and Counter(x for f, n in packing for x in f * n) == Counter(items)
        assert sum(n for _, n in packing) == fewest(items, [], 10)
    with pytest.raises(ValueError, match="between 1 and 10"):
        bin_completion.pack({11: 1}, 10)


def test_packed_documents_come_back_whole(spark):
    texts = [t for t in ODD if len(t or "") < 1000] + ["word " * n for n in range(1, 90, 7)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, length string")
    placed = pack_documents(docs, capacity=32)
    sequences = {r.sequence_id: r.ids for r in packed_sequences(docs, placed, capacity=32).collect()}
    back = defaultdict(dict)
    for r in placed.collect():
        ids = sequences[r.sequence_id][r.offset : r.offset + r.length]
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == r.ids_crc32 and r.start == 32 * r.piece
        back[r.doc_id][r.piece] = ids
    assert sorted(sequences) == list(range(len(sequences))) and all(len(ids) <= 32 for ids in sequences.values())
    for k, text in enumerate(texts):
        assert sum((back[k][p] for p in sorted(back[k])), []) == [*expected(text), 0]
    assert pack_documents(docs.limit(0)).count() == 0


def test_permutation_is_one_to_one():
    for size in (1, 2, 3, 17, 1000, 4097):
        assert sorted(permute(np.arange(size), size, 7).tolist()) == list(range(size))
    assert permute(np.arange(1000), 1000, 7).tolist() != permute(np.arange(1000), 1000, 8).tolist()


def test_shards_hold_every_document_and_resume(spark):
    texts = ["one two three " * n for n in range(40)] + [None, ""]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, slot int").repartition(3)
    stored = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs.write.parquet(f"{stored}/docs")
    manifest = write_shards(spark.read.parquet(f"{stored}/docs"), f"{stored}/shards", length=16, per_shard=10)
    slots = sorted(r.slot for r in manifest.collect())
    assert slots == list(range(len(slots))) and {d for r in manifest.collect() for d in r.doc_ids} == set(range(len(texts)))
    files = [f for f in os.listdir(f"{stored}/shards") if f.endswith(".bin")]
    assert len(files) == -(-len(slots) // 10)
    found = {r.slot: r.ids for r in read_shards(spark, f"{stored}/shards", length=16).collect()}
    assert Counter(x for ids in found.values() for x in ids if x) == Counter(x for t in texts for x in expected(t))
    assert {r.slot: r.ids for r in read_shards(spark, f"{stored}/shards", 25, 16).collect()} == {k: v for k, v in found.items() if k >= 25}


def test_large_ids_and_sequences_stay_whole(spark):
    stored = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(1, "one two three four five"), (2, None), (3, "six")], "doc_id long, text string").coalesce(1).write.parquet(f"{stored}/docs")
    write_shards(spark.read.parquet(f"{stored}/docs"), f"{stored}/shards", length=5, end_id=70_000)
    found = [r.ids for r in read_shards(spark, f"{stored}/shards", length=5).collect()]
    joined = [*expected("one two three four five"), 70_000, 70_000, *expected("six"), 70_000]
    joined += [0] * (-len(joined) % 5)
    assert sorted(found) == sorted(joined[k : k + 5] for k in range(0, len(joined), 5))


def test_edits_count_as_a_full_count(monkeypatch):
    monkeypatch.setattr(token_trees, "LEAF", 20)
    path = token_trees.default_path()
    count = lambda text: len(token_trees.encoder(path).encode_ordinary(text))
    random.seed(2)
    for _ in range(300):
        text = "".join(random.choice("ab c d' \n,1é ") for _ in range(random.randint(0, 200)))
        tree = TokenTree(split_leaves(text), path)
        for _ in range(4):
            start = random.randint(0, len(text))
            end, new = min(len(text), start + random.randint(0, 30)), "".join(random.choice("ab c' \n1") for _ in range(random.randint(0, 30)))
            text = text[:start] + new + text[end:]
            tree.edit(start, end, new)
            assert "".join(tree.leaves) == text and tree.tokens[1] == count(text)


def test_edited_counts_continue_from_an_earlier_result(spark):
    text = "some words and more of them " * 400
    docs = spark.createDataFrame([(1, text, [(5, 10, "new"), (50, 50, " more ")]), (2, None, None), (3, "", [(0, 0, "a b")])],
                                 "doc_id long, text string, edits array<struct<start:int,end:int,text:string>>")
    got = {r.doc_id: r for r in count_edited(docs).collect()}
    assert got[1].text == text[:5] + "new" + text[10:50] + " more " + text[50:] and got[1].characters_encoded < 5000
    assert (got[2].tokens_after, got[3].tokens_after) == (0, 2)
    again = count_edited(count_edited(docs).join(docs.select("doc_id", "edits"), "doc_id")).where("doc_id = 1").first()
    assert again.tokens_before == got[1].tokens_after
    assert again.tokens_after == len(token_trees.encoder(token_trees.default_path()).encode_ordinary(again.text))


def test_long_runs_of_blanks_count_as_the_tokenizers():
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ["a" + " " * 9000 + "b", " " * 5000, "x\n" + "\n" * 5000 + "é " + "\t" * 4096 + "1", " " * 4095 + "a"]:
        assert token_trees.count_tokens(text, token_trees.default_path()) == len(exact.encode(text, add_special_tokens=False).ids)
    assert token_trees.count_tokens(" " * 1_000_000 + "a", token_trees.default_path()) > 1


def test_an_edit_after_a_large_insertion_encodes_little():
    tree = TokenTree(split_leaves("few words here"), token_trees.default_path())
    tree.edit(4, 4, "many more words " * 50_000)
    tree.encoded = 0
    tree.edit(400_000, 400_001, "x")
    assert tree.encoded < 10 * token_trees.LEAF and max(map(len, tree.leaves)) < 2 * token_trees.LEAF
    assert tree.tokens[1] == token_trees.count_tokens("".join(tree.leaves), token_trees.default_path())
