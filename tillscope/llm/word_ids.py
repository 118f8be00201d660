"""Token ids of whole texts for byte-pair vocabularies that mark the end of words.

A tokenizer of such a file splits a text into letter runs, single digits and runs of
other marks, and merges each on its own. The same parts keep coming back, so
``WordIds`` finds them with NumPy, encodes each distinct one once per slice of the
column, and copies its ids to every place. Words with any unusual character go whole
to the file's own tokenizer, so the ids are always its ids.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tillscope.llm.text_arrays import PIECE_BYTES, pieces, prefix_hashes, runs, slice_hashes

SLICE_BYTES = 1 << 23
END = "\0"  # stands for the end of a part
_BYTE = np.arange(256)
_BLANK = (_BYTE == 32) | (_BYTE >= 9) & (_BYTE <= 13)
_DIGIT = (_BYTE >= 48) & (_BYTE <= 57)
_LETTER = (_BYTE >= 65) & (_BYTE <= 90) | (_BYTE >= 97) & (_BYTE <= 122) | (_BYTE >= 128)
#: Not plain: control characters, the apostrophe (it may start a contraction) and, of the letters past ASCII, all but À to ÿ.
_UNUSUAL = (_BYTE < 32) & ~_BLANK | (_BYTE == 39) | (_BYTE == 127) | (_BYTE >= 192) & (_BYTE != 195)


def default_path() -> str:
    """The vocabulary with word ends in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _merger(path: str) -> tiktoken.Encoding:
    """The file's merges for plain words, with a null character for the end of a word."""
    with open(path, encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    ranks = {}
    for token, rank in vocabulary.items():
        ends = token.endswith("</w>")
        if all(c in byte for c in token.removesuffix("</w>")):
            ranks.setdefault(bytes(byte[c] for c in token.removesuffix("</w>")) + END.encode() * ends, rank)
    return tiktoken.Encoding("words", pat_str="[^\0]+\0", mergeable_ranks=ranks, special_tokens={})


def _units(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the parts of plain words and of unusual words as a whole, and which are unusual."""
    data = np.concatenate((data, [32])).astype(np.uint8)
    blank, letter, digit, unusual = _BLANK[data], _LETTER[data], _DIGIT[data], _UNUSUAL[data]
    last, this = data[:-1], data[1:]
    unusual[1:] |= (last == 195) & ((this == 151) | (this == 183)) | (last == 60) & (this == 124)  # × ÷ and "<|"
    starts, ends = runs(~blank)
    counts = np.concatenate(([0], np.cumsum(unusual)))
    odd = counts[ends] > counts[starts]
    whole = np.zeros(len(data) + 1, dtype=np.int8)
    whole[starts[odd]], whole[ends[odd]] = 1, -1
    inside = np.cumsum(whole)[:-1].astype(bool)
    cuts = np.zeros(len(data), dtype=bool)
    cuts[1:] = ((letter[:-1] != letter[1:]) | digit[:-1] | digit[1:]) & ~blank[:-1] & ~blank[1:] & ~inside[1:]
    stops = cuts.copy()
    cuts[starts] = stops[ends] = True
    firsts = np.flatnonzero(cuts)
    return firsts, np.flatnonzero(stops), inside[firsts]


class WordIds:
    """Encodes texts with the vocabulary file at ``path``, without adding special tokens."""

    def __init__(self, path: str):
        self._exact, self._merger = Tokenizer.from_file(path), _merger(path)
        vocabulary = self._exact.get_vocab()
        self.largest = max(vocabulary.values())
        self._ends = np.zeros(self.largest + 1, dtype=bool)
        self._ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn, none for null."""
        for part in self._slices(texts):
            ids, begins, sizes, rows = self._found(part)
            stops = np.cumsum(sizes)
            out = ids[np.repeat(begins - stops + sizes, sizes) + np.arange(sizes.sum())]
            yield from np.split(out, np.cumsum(np.bincount(rows, weights=sizes, minlength=len(part)).astype(np.int64))[:-1])

    def count(self, texts: pa.Array) -> int:
        """The number of ids of all texts together."""
        return sum(int(self._found(part)[2].sum()) for part in self._slices(texts))

    def _slices(self, texts: pa.Array) -> Iterator[pa.Array]:
        sizes = np.concatenate(([0], np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))))
        alone = np.append(np.flatnonzero(np.diff(sizes) >= PIECE_BYTES), len(texts))  # read in several pieces
        at = 0
        while at < len(texts):
            end = min(int(np.searchsorted(sizes, sizes[at] + SLICE_BYTES, side="right")) - 1, int(alone[np.searchsorted(alone, at)]))
            end = max(at + 1, end)
            yield texts.slice(at, end - at)
            at = end

    def _found(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the distinct parts, then for every part of every text where its ids begin, how many it has, and its row."""
        units, base, torn = [], 0, None
        datas = [np.zeros(0, np.uint8)]
        for first, offsets, data in pieces(texts):
            if len(texts) == 1 and base and not (_BLANK[datas[-1][-1]] or _BLANK[data[0]]):
                torn = True  # a word longer than a piece
            starts, ends, unusual = _units(data)
            hashes = slice_hashes(prefix_hashes(data), starts, ends)
            units.append((hashes, first + np.searchsorted(offsets, starts, side="right") - 1, starts + base, ends + base, unusual))
            datas.append(data)
            base += len(data)
        if torn:
            ids = np.array(self._exact.encode(texts[0].as_py(), add_special_tokens=False).ids, dtype=np.uint32)
            return ids, np.array([0]), np.array([len(ids)]), np.array([0])
        hashes, rows, starts, ends, unusual = map(np.concatenate, zip(*units, strict=True))
        _, at, unit = np.unique(hashes, return_index=True, return_inverse=True)
        ids, lengths = self._distinct(np.concatenate(datas).tobytes(), starts[at].tolist(), ends[at].tolist(), unusual[at])
        return ids, (np.cumsum(lengths) - lengths)[unit], lengths[unit], rows

    def _distinct(self, data: bytes, starts: list[int], ends: list[int], unusual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct units back to back, and how many each has."""
        parts = [data[s:e] for s, e in zip(starts, ends, strict=True)]
        odd = [self._exact.encode(parts[k].decode(), add_special_tokens=False).ids for k in np.flatnonzero(unusual)]
        joined = b"".join(parts[k] + b"\0" for k in np.flatnonzero(~unusual))
        plain = np.array(self._merger.encode_ordinary(joined.decode().lower()), dtype=np.uint32)
        lengths = np.empty(len(parts), dtype=np.int64)
        lengths[unusual] = [len(ids) for ids in odd]
        lengths[~unusual] = np.diff(np.flatnonzero(self._ends[plain]), prepend=-1)
        out = np.empty(lengths.sum(), dtype=np.uint32)
        strange = np.repeat(unusual, lengths)
        out[strange] = np.concatenate([np.array(ids, dtype=np.uint32) for ids in odd]) if odd else []
        out[~strange] = plain
        return out, lengths


@functools.cache
def word_ids(path: str) -> WordIds:
    """One instance for each Python process and vocabulary file."""
    return WordIds(path)
