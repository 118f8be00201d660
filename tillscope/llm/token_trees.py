"""Token counts that follow edits without counting a text again.

A text is cut into leaves of about ``LEAF`` characters, and a binary tree over them
holds the characters and tokens of each subtree. Byte-pair encoders split a text before
merging, and always where white space follows another character. Leaves end
only there, so their counts add up to the text's. An edit re-encodes the leaves it
touches, with a neighbour where it touches the cut between them, and updates the sums
above them.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

LEAF = 1024
#: The split pattern of the .tiktoken vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONGEST_BLANK = 4096
_LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{%d,}" % LONGEST_BLANK)
_CUT = re.compile(r"(?<=[!-~])(?= [!-~])")


def default_path() -> str:
    """The byte-pair ranks in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@functools.cache
def encoder(path: str) -> tiktoken.Encoding:
    """One encoder for each Python process and rank file."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@functools.cache
def _one_piece(path: str) -> tiktoken.Encoding:
    """An encoder that merges a text without splitting it first."""
    return tiktoken.Encoding("piece", pat_str="(?s).+", mergeable_ranks=encoder(path)._mergeable_ranks, special_tokens={})


def count_tokens(text: str, path: str) -> int:
    """Tokens of a text. The pattern can't match very long runs of blanks, which are merged in one piece up to their last character."""
    count, at = 0, 0
    for run in _LONG_BLANK.finditer(text) if len(text) >= LONGEST_BLANK else ():
        end = run.end() if run.end() == len(text) else run.end() - 1
        count += len(encoder(path).encode_ordinary(text[at : run.start()])) + len(_one_piece(path).encode_ordinary(text[run.start() : end]))
        at = end
    return count + len(encoder(path).encode_ordinary(text[at:]))


def split_leaves(text: str) -> list[str]:
    """The leaves of a text; one that has no place to cut is a single leaf."""
    out, at = [], 0
    while cut := _CUT.search(text, at + LEAF):
        out.append(text[at : cut.start()])
        at = cut.start()
    return [*out, text[at:]]


class TokenTree:
    """Leaves of one text under a binary tree; node ``k`` sums nodes ``2k`` and ``2k + 1``."""

    def __init__(self, leaves: list[str], path: str, tokens: list[int] | None = None):
        self._path, self.encoded = path, 0
        self._build(leaves, tokens or list(map(self._count, leaves)))

    def _build(self, leaves: list[str], tokens: list[int]) -> None:
        self.leaves = leaves
        self._first = 1 << (len(leaves) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self._first), [0] * (2 * self._first)
        self.chars[self._first : self._first + len(leaves)] = map(len, leaves)
        self.tokens[self._first : self._first + len(leaves)] = tokens
        for k in range(self._first - 1, 0, -1):
            self._sum(k)

    def _count(self, text: str) -> int:
        self.encoded += len(text)
        return count_tokens(text, self._path)

    def _sum(self, k: int) -> None:
        self.chars[k] = self.chars[2 * k] + self.chars[2 * k + 1]
        self.tokens[k] = self.tokens[2 * k] + self.tokens[2 * k + 1]

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        k, start = 1, 0
        while k < self._first:
            k *= 2
            if position >= start + self.chars[k] and self.chars[k + 1]:
                start, k = start + self.chars[k], k + 1
        return k - self._first, start

    def edit(self, start: int, end: int, text: str) -> None:
        """Replace the characters from ``start`` to before ``end``."""
        total = self.chars[1]
        start, end = min(max(start, 0), total), min(max(start, end), total)
        first, at = self._leaf_at(max(start - 1, 0))  # the characters beside the edit must stay in its leaves
        if start - 1 <= at and first:
            first, at = self._leaf_at(at - 1)
        last, _ = self._leaf_at(min(end + 1, max(total - 1, 0)))
        old = "".join(self.leaves[first : last + 1])
        new = old[: start - at] + text + old[end - at :]
        parts = split_leaves(new)
        room = last - first + 1
        if len(parts) > room:  # a long insertion: only the new leaves are encoded, the tree over them is built again
            known = self.tokens[self._first : self._first + len(self.leaves)]
            self._build([*self.leaves[:first], *parts, *self.leaves[last + 1 :]], [*known[:first], *map(self._count, parts), *known[last + 1 :]])
            return
        parts += [""] * (room - len(parts))
        for leaf, part in enumerate(parts, first):
            k = leaf + self._first
            self.leaves[leaf], self.chars[k], self.tokens[k] = part, len(part), self._count(part)
            while k := k // 2:
                self._sum(k)


def count_edited(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Token counts of every row of ``docs`` before and after its ``edits``.

    ``edits`` is an array of structs ``start``, ``end``, ``text`` in positions of the
    original text, in order and without overlaps. A column ``leaf_tokens`` from an
    earlier result, if its texts are unchanged, saves the first count. Returns ``doc_id``,
    ``tokens_before``, ``tokens_after``, ``characters_encoded`` for the edits,
    ``text`` as edited and its ``leaves`` (lengths) and ``leaf_tokens``. Nulls count as empty.
    """
    path = path or default_path()
    kept = [c for c in ("leaves", "leaf_tokens") if {"leaves", "leaf_tokens"} <= set(docs.columns)]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p.slice(at, 500) for p in parts for at in range(0, p.num_rows, 500)):
            rows = []
            for row in part.to_pylist():
                text, known = row["text"] or "", row.get("leaf_tokens")
                leaves = _cut(text, row["leaves"]) if known else split_leaves(text)
                tree = TokenTree(leaves, path, known)
                before, tree.encoded = tree.tokens[1], 0
                for edit in reversed(row["edits"] or []):
                    tree.edit(edit["start"], edit["end"], edit["text"] or "")
                n = len(tree.leaves)
                rows.append((before, tree.tokens[1], tree.encoded, "".join(tree.leaves), list(map(len, tree.leaves)), tree.tokens[tree._first :][:n]))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()))
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column(0), *columns], names)

    names = ["doc_id", "tokens_before", "tokens_after", "characters_encoded", "text", "leaves", "leaf_tokens"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "edits", *kept).mapInArrow(
        batches, f"doc_id {kind}, tokens_before long, tokens_after long, characters_encoded long, text string, leaves array<int>, leaf_tokens array<int>")


def _cut(text: str, lengths: list[int]) -> list[str]:
    out, at = [], 0
    for n in lengths:
        out.append(text[at : at + n])
        at += n
    return out
