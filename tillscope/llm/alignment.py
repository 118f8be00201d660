"""Which tokens of two tokenizers stand for the same bytes of a text.

Wherever a token of each ends at the same byte, the text can be cut into groups of tokens
that cover the same bytes. No token of either goes on from a word into the blank after it, so
the words between single blanks can be looked at one by one, each with the blank before it.
Words keep coming back, so what is found for a word is kept for the next time.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillscope.llm.token_trees import PATTERN
from tillscope.storage import materialize, table_path, write_table

WORDS_KEPT, LONGEST_KEPT, BROADCAST_PAIRS, BATCH_BYTES = 200_000, 64, 1_000_000, 1 << 23
_LONG_BLANK = re.compile(r"\s{4096}")  # tiktoken's pattern matching runs out of stack on much longer ones
_SINGLE_BLANK = re.compile(r"(?<=\S) (?=\S)")
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")


def default_paths() -> tuple[str, str]:
    """The byte-level and the piece vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def _byte_tokens(path: str) -> dict[bytes, int]:
    """The ids of a byte-level vocabulary by the bytes they stand for, special tokens left out."""
    with open(path, encoding="utf-8") as f:
        stored = json.load(f)
    special = {t["content"] for t in stored["added_tokens"]}
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    return {bytes(byte[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}


class Aligner:
    """Aligns texts between a byte-level vocabulary whose ids follow its merges (a) and a piece vocabulary (b)."""

    def __init__(self, byte_path: str, piece_path: str):
        ranks = _byte_tokens(byte_path)
        self._fast = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._exact = Tokenizer.from_file(byte_path)
        self._exact.encode_special_tokens = True
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            a[i] = token
        names = [self._pieces.id_to_piece(i) for i in range(self._pieces.get_piece_size())]
        b = [bytes([int(m[1], 16)]) if (m := _BYTE_PIECE.fullmatch(n)) else n.replace("▁", " ").encode() for n in names]
        self._tokens = a, b
        self._sizes = [len(t) for t in a], [len(t) for t in b]
        self._by_word = not any("▁" in n.lstrip("▁") for n in names)  # else a piece may hold the end of one word and the next
        self._words: dict[str, tuple[int, int, str, tuple[int, ...]]] = {}

    def encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """Ids of the text with a blank before it in both vocabularies; none if either does not give its bytes back."""
        spaced = " " + text
        if len(text) >= 4096 and _LONG_BLANK.search(text):
            a = self._exact.encode(spaced, add_special_tokens=False).ids
        else:
            a = self._fast.encode_ordinary(spaced)
        b, whole = self._pieces.encode(text), spaced.encode()
        kept = all(b"".join(map(tokens.__getitem__, ids)) == whole for tokens, ids in zip(self._tokens, (a, b)))
        return (a, b) if kept else None

    def _learn(self, words: list[str]) -> bool:
        """Align new words, all in one text; false if a tokenizer changes one of them."""
        found = self.encode(" ".join(words))
        if found is None:
            return False
        (a, b), (sizes_a, sizes_b) = found, self._sizes
        ends = itertools.accumulate(len(word.encode()) + 1 for word in words)
        upcoming, last = iter(words), next(ends)
        groups, links = [], []
        first_a = first_b = i = j = q = end_a = end_b = 0
        for p, token in enumerate(a, 1):
            end_a += sizes_a[token]
            while end_b < end_a:
                end_b += sizes_b[b[q]]
                q += 1
            if end_a == end_b:
                groups.append(f"{token}|{b[j]}" if p - i == q - j == 1 else ",".join(map(str, a[i:p])) + "|" + ",".join(map(str, b[j:q])))
                links.append(token << 32 | b[q - 1])
                i, j = p, q
                if end_a == last:
                    self._words[next(upcoming)] = p - first_a, q - first_b, ";".join(groups), tuple(links)
                    groups, links, first_a, first_b, last = [], [], p, q, next(ends, 0)
        return True

    def align(self, text: str | None) -> tuple[int, int, str, np.ndarray]:
        """Number of a and b ids, the groups as ``a1,a2|b1;a3|b2``, and for each shared end its two ids as ``a << 32 | b``."""
        nothing = 0, 0, "", np.zeros(0, dtype=np.int64)
        if not text:
            return nothing
        found = list(map(self._words.get, text.split(" ")))
        if None in found:  # a new word, or other blanks than single ones
            if len(self._words) > WORDS_KEPT:
                self._words.clear()
            words = _SINGLE_BLANK.split(text) if self._by_word else [text]
            new = [word for word in dict.fromkeys(words) if word not in self._words]
            if new and not self._learn(new):
                return nothing
            found = list(map(self._words.__getitem__, words))
            for word in new:
                if len(word) > LONGEST_KEPT or word != word.strip():  # blanks around a word depend on its place
                    del self._words[word]
        n_a, n_b, groups, links = zip(*found)
        return sum(n_a), sum(n_b), ";".join(groups), np.array(list(itertools.chain.from_iterable(links)), dtype=np.int64)


@functools.cache
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """One aligner for each Python process and pair of vocabularies."""
    return Aligner(byte_path, piece_path)


def align(docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in every document.

    Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, the ``groups`` of
    ids that cover the same bytes (``a1,a2|b1;a3|b2,b3``), and ``links``: each distinct
    pair of ids that end at the same byte and how many ``times`` they do. Texts that are null,
    empty or changed by a tokenizer have no tokens.
    """
    default = default_paths()
    paths = byte_path or default[0], piece_path or default[1]

    def batch(ids: list[pa.Array], rows: list[tuple]) -> pa.RecordBatch:
        n_a, n_b, groups, pairs, times = zip(*rows, strict=True)
        offsets = pa.array(np.concatenate(([0], np.cumsum([len(p) for p in pairs]))), pa.int32())
        pairs = np.concatenate(pairs)
        links = pa.StructArray.from_arrays([pa.array((pairs >> 32).astype(np.int32)), pa.array((pairs & 0xFFFFFFFF).astype(np.int32)), pa.array(np.concatenate(times), pa.int32())], ["a", "b", "times"])
        return pa.RecordBatch.from_arrays([pa.concat_arrays(ids), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups), pa.ListArray.from_arrays(offsets, links)],
                                          ["doc_id", "n_a", "n_b", "groups", "links"])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(*paths)
        for part in parts:
            rows, size, start = [], 0, 0
            for k, text in enumerate(part.column(1)):
                n_a, n_b, groups, links = tool.align(text.as_py())
                rows.append((n_a, n_b, groups, *np.unique(links, return_counts=True)))
                size += len(groups)
                if size >= BATCH_BYTES or k + 1 == part.num_rows:
                    yield batch([part.column(0).slice(start, k + 1 - start)], rows)
                    rows, size, start = [], 0, k + 1

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {kind}, n_a long, n_b long, groups string, links array<struct<a:int,b:int,times:int>>")


def linked_pairs(aligned: DataFrame) -> DataFrame:
    """How often each pair ``a``, ``b`` is linked in all of ``aligned``, and whether no other ``a`` is linked to ``b`` more often."""
    counts = materialize(aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(F.sum("link.times").alias("count")))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    return counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))


def agreement(aligned: DataFrame) -> DataFrame:
    """``aligned`` without its groups and links, but with figures on how usual its links are.

    ``n_links`` counts a document's links, ``n_best`` those between a b id and its
    most frequent partner (or one of them), and ``count_sum`` adds up how often
    each link's pair is linked in all documents.
    """
    stored = write_table(aligned.withColumn("row", F.monotonically_increasing_id()), table_path(aligned.sparkSession, "aligned"))
    pairs = materialize(linked_pairs(stored))
    if pairs.count() <= BROADCAST_PAIRS:  # some 40 bytes each
        pairs = F.broadcast(pairs)
    times = F.col("times")
    found = stored.select("row", F.inline("links")).join(pairs, ["a", "b"]).groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), times).otherwise(0)).alias("n_best"), F.sum(times * F.col("count")).alias("count_sum"))
    return stored.drop("links").join(found, "row", "left").drop("row").fillna(0, ["n_links", "n_best", "count_sum"])
