"""Vectorised word and n-gram hashes of text columns.

A word is a run of bytes other than space and the control characters 9 to 13;
A-Z count as a-z. Everything works on the UTF-8 bytes of an Arrow column, so no
Python object is made per word. Hashes have 64 bits and depend on nothing but
the word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE = 1 << 16  # bytes hashed at once, which bounds the temporary arrays
_ROOT = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_ROOT, -1, 1 << 64)

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ROOT))
_VALUE[65:91] = _VALUE[97:123]
_VALUE[_SEPARATOR] = 0


def _powers(root: int, n: int) -> np.ndarray:
    out = np.full(n, root, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER, _BACK = _powers(_ROOT, PIECE), _powers(_INVERSE, PIECE)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; null rows are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def _hash_piece(data: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word in at most PIECE bytes (or one longer word); firsts: row starts."""
    separator = _SEPARATOR.take(data)
    begins = ~separator
    begins[1:] &= separator[:-1]
    begins[firsts] = ~separator[firsts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    power, back = (_POWER, _BACK) if len(data) <= PIECE else (_powers(_ROOT, len(data)), _powers(_INVERSE, len(data)))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUE.take(data) * power[:len(data)], out=total[1:])
    ends = np.append(starts[1:], len(data))
    return starts, mix((total[ends] - total[starts]) * back[starts])


def _cuts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about PIECE that end with a row or, in long rows, at a separator."""
    at, end = int(offsets[0]), int(offsets[-1])
    while at < end:
        to = min(at + PIECE, end)
        if to < end:
            row = int(offsets[np.searchsorted(offsets, to, "right") - 1])
            if row > at:
                to = row
            else:
                gaps = np.flatnonzero(_SEPARATOR[data[at:to]])
                while not len(gaps) and to < end:
                    wider = min(to + PIECE, int(offsets[np.searchsorted(offsets, to, "right")]), end)
                    gaps = np.flatnonzero(_SEPARATOR[data[to:wider]]) + (to - at)
                    to = wider
                    if to in offsets:
                        break
                if len(gaps) and to not in offsets:
                    to = at + int(gaps[-1]) + 1
        yield at, to
        at = to


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in reading order, and the number of words of each row."""
    data, offsets = text_bytes(column)
    starts, hashes = [], []
    for at, to in _cuts(data, offsets):
        inside = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, to)] - at
        s, h = _hash_piece(data[at:to], inside)
        starts.append(s + at)
        hashes.append(h)
    if not starts:
        return np.zeros(0, np.uint64), np.zeros(len(column), np.int64)
    counts = np.diff(np.searchsorted(np.concatenate(starts), offsets))
    return np.concatenate(hashes), counts


def ngram_hashes(words: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``n`` words in each row, row by row, and how many each row has.

    A row with fewer words, but at least one, has its whole sequence as its only run.
    """
    firsts = np.cumsum(counts) - counts
    have = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    at = np.repeat(firsts - (np.cumsum(have) - have), have) + np.arange(have.sum())
    left = np.repeat(counts, have)
    out = np.full(len(at), n, np.uint64)
    for k in range(n):
        inside = left > k
        step = out * np.uint64(_ROOT) + words[np.minimum(at + k, max(len(words) - 1, 0))]
        out = np.where(inside, step, out) if not inside.all() else step
    return mix(out), have


def row_blocks(batch: pa.RecordBatch, column: str, most: int = 8 * PIECE) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose text has about ``most`` bytes, or one row."""
    offsets = text_bytes(batch.column(batch.schema.get_field_index(column)))[1]
    row = 0
    while row < batch.num_rows:
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield batch.slice(row, to - row)
        row = to
