"""Words of text columns under a chosen rule: where they lie in the bytes, and a 64-bit hash of each.

A rule names the ASCII bytes that part words and says whether A-Z count as a-z. All steps work on
the UTF-8 bytes of an Arrow column, in pieces, so that a very long text needs few temporary arrays.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from skyloom.llm.words import _BACK, _INVERSE, _POWER, _ROOT, PIECE, mix, text_bytes

_PIECE_POWER, _PIECE_INVERSE = pow(_ROOT, PIECE, 1 << 64), pow(_INVERSE, PIECE, 1 << 64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Words(NamedTuple):
    data: np.ndarray  # bytes of all rows
    offsets: np.ndarray  # first byte of each row, and the end of the last
    starts: np.ndarray  # of each word, in reading order
    ends: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray  # words of each row


def byte_set(text: str) -> np.ndarray:
    """A table that is true for the bytes of an ASCII string."""
    out = np.zeros(256, bool)
    out[list(text.encode("ascii"))] = True
    return out


def per_row(where: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the sorted byte positions lie in each row."""
    return np.diff(np.searchsorted(where, offsets))


class WordRule:
    def __init__(self, separators: str, fold_case: bool):
        self.separator = byte_set(separators)
        value = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ROOT))
        self.value = value[LOWER] if fold_case else value

    def read(self, column: pa.Array) -> Words:
        """All words of a string column; null rows are empty."""
        data, offsets = text_bytes(column)
        data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
        inside = ~self.separator.take(data)
        begins, finishes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        finishes[:-1] &= ~inside[1:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        begins[edges] = inside[edges]
        finishes[edges - 1] = inside[edges - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
        return Words(data, offsets, starts, ends, self._hashes(data, starts, ends), per_row(starts, offsets))

    def _hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        before, after = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.uint64)
        back = np.zeros(len(starts), np.uint64)
        total = np.zeros(PIECE + 1, np.uint64)
        power = inverse = 1  # of the root, at the piece's first byte
        for at in range(0, len(data), PIECE):
            part = self.value.take(data[at:at + PIECE])
            total[0] = total[-1] if at else 0
            np.cumsum(part * (_POWER[:len(part)] * np.uint64(power)), out=total[1:len(part) + 1])
            total[1:len(part) + 1] += total[0]
            a, b = np.searchsorted(starts, (at, at + len(part)))
            before[a:b] = total[starts[a:b] - at]
            back[a:b] = _BACK[starts[a:b] - at] * np.uint64(inverse)
            a, b = np.searchsorted(ends, (at + 1, at + len(part) + 1))
            after[a:b] = total[ends[a:b] - at]
            power, inverse = power * _PIECE_POWER % (1 << 64), inverse * _PIECE_INVERSE % (1 << 64)
        return mix((after - before) * back)


def joined(words: Words, first: np.ndarray, length: int) -> pa.Array:
    """The texts of the runs of ``length`` words that begin at the words ``first``: lower case, single spaces."""
    at = (first[:, None] + np.arange(length)).ravel()
    size = words.ends[at] - words.starts[at]
    size[np.arange(len(at)) % length != length - 1] += 1
    stops = np.cumsum(size)
    source = np.repeat(words.starts[at] - (stops - size), size) + np.arange(stops[-1] if len(stops) else 0)
    out = LOWER[words.data[np.minimum(source, max(len(words.data) - 1, 0))]]
    spaces = np.ones(len(at), bool)
    spaces[length - 1::length] = False
    out[stops[spaces] - 1] = 32
    offsets = np.append(0, stops[length - 1::length]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(out)]).cast(pa.string())
