"""Aligned tokens against a byte-by-byte comparison of the tokenizers' own output."""

from __future__ import annotations

import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from tillscope.llm.alignment import Aligner, agreement, align, default_paths

# Made-up texts: special tokens as plain text, blanks, rare letters, repeated rows.
TEXTS = ["the cat sat on the mat", "the cat sat on the mat", "<|endoftext|> <s>x</s> a", "  two  blanks\n\tand more ", "naïve café 日本語 👍🏽 ﬁ", "x", " ", "", None,
         "unbelievable!! 3.14159 don't", "\0 ▁ a▁b", " " * 5000 + "far", "word, " * 3000, "abc" * 4000]


def tokens(text: str) -> tuple[list[tuple[int, bytes]], list[tuple[int, bytes]]]:
    """Ids and bytes by both libraries, one token at a time."""
    byte_path, piece_path = default_paths()
    exact = Tokenizer.from_file(byte_path)
    exact.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    a = exact.encode(" " + text, add_special_tokens=False)
    b = pieces.encode(text)
    piece = lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
    return [(i, bytes(byte[c] for c in t)) for i, t in zip(a.ids, a.tokens)], [(i, piece(i)) for i in b]


def by_bytes(text: str | None) -> tuple[int, int, str, Counter]:
    """Groups and links found by comparing the ends of all tokens."""
    a, b = tokens(text) if text else ([], [])
    if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
        return 0, 0, "", Counter()
    ends = [[sum(len(t) for _, t in side[: k + 1]) for k in range(len(side))] if len(side) < 2000 else _ends(side) for side in (a, b)]
    shared, groups, links, i, j = sorted(set(ends[0]) & set(ends[1])), [], Counter(), 0, 0
    place = [{end: k for k, end in enumerate(side)} for side in ends]
    for end in shared:
        p, q = place[0][end] + 1, place[1][end] + 1
        groups.append(",".join(str(x) for x, _ in a[i:p]) + "|" + ",".join(str(x) for x, _ in b[j:q]))
        links[a[p - 1][0], b[q - 1][0]] += 1
        i, j = p, q
    return len(a), len(b), ";".join(groups), links


def _ends(side: list[tuple[int, bytes]]) -> list[int]:
    out, at = [], 0
    for _, token in side:
        at += len(token)
        out.append(at)
    return out


def test_groups_and_link_figures(spark):
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(TEXTS)], "doc_id long, text string, links int").repartition(3)
    want = [by_bytes(t) for t in TEXTS]
    aligned = {r.doc_id: r for r in align(docs).collect()}
    for k, (n_a, n_b, groups, links) in enumerate(want):
        got = aligned[k]
        assert (got.n_a, got.n_b, got.groups, Counter({(x.a, x.b): x.times for x in got.links})) == (n_a, n_b, groups, links), repr(TEXTS[k])[:40]
    corpus = sum((links for *_, links in want), Counter())
    highest = Counter()
    for (_, b), n in corpus.items():
        highest[b] = max(highest[b], n)
    for r in agreement(align(docs).drop("groups")).collect():
        links = want[r.doc_id][3]
        best = sum(n for pair, n in links.items() if corpus[pair] == highest[pair[1]])
        assert (r.n_links, r.n_best, r.count_sum) == (links.total(), best, sum(n * corpus[pair] for pair, n in links.items()))
    assert agreement(align(docs.limit(0))).count() == 0


def test_vocabularies_come_from_the_named_folder():
    assert all(path.startswith(os.environ["TOKENIZER_DIR"]) for path in default_paths())


def test_known_words_are_not_encoded_again(monkeypatch):
    tool, seen = Aligner(*default_paths()), []
    encode = tool.encode
    monkeypatch.setattr(tool, "encode", lambda text: seen.append(text) or encode(text))
    for text in ("a cat sat", "a cat ran\n", "a cat sat", "ran\n \ncat", "a  cat"):
        n_a, n_b, groups, links = tool.align(text)
        assert (n_a, n_b, groups, Counter((int(x) >> 32, int(x) & 0xFFFFFFFF) for x in links)) == by_bytes(text), text
    assert seen == ["a cat sat", "ran\n", "ran\n \ncat", "a  cat"]
