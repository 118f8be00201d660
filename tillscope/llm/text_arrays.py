"""Words of whole text columns as NumPy arrays.

Spark hands a task its texts as Arrow arrays, whose strings lie back to back in
one buffer. The functions here work on that buffer in pieces of bounded size, so
no Python code runs per word and memory does not grow with a text's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15
_LONGEST = PIECE_BYTES + 8


def _powers(base: int) -> np.ndarray:
    out = np.full(_LONGEST, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


POWERS, INVERSES = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))


def pieces(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, offsets, data)``: UTF-8 bytes of consecutive texts, nulls as empty, each with a space after it.

    ``offsets`` delimits the texts within ``data``. A text longer than
    ``PIECE_BYTES`` comes as several pieces of one row each, cut at white space
    where there is any, so whatever is counted per row must be added up.
    """
    nothing, space = (pa.scalar(s, pa.large_string()) for s in ("", " "))
    texts = pc.binary_join_element_wise(pc.fill_null(texts, "").cast(pa.large_string()), nothing, space)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, side="right")) - 1
        if last > row:
            yield row, offsets[row : last + 1] - offsets[row], data[offsets[row] : offsets[last]]
            row = last
            continue
        start, end = int(offsets[row]), int(offsets[row + 1])
        while start < end:
            stop = min(end, start + PIECE_BYTES)
            if stop < end:
                spaces = np.flatnonzero(data[stop - PIECE_BYTES // 8 : stop] <= 32)
                stop = stop - PIECE_BYTES // 8 + int(spaces[-1]) + 1 if len(spaces) else stop
            yield row, np.array([0, stop - start]), data[start:stop]
            start = stop
        row += 1


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes; any slice's hash follows from two of them."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * POWERS[: len(data)], out=out[1:])
    return out


def slice_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of the slices ``[start, end)``, equal for equal bytes."""
    h = (prefixes[ends] - prefixes[starts]) * INVERSES[starts]
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
    return edges[::2], edges[1::2]
