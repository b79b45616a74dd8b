"""Texts of Arrow batches as flat byte arrays, and their words as 64-bit hashes.

Working on one byte array for many documents keeps the per-document cost of
Python small; batches are cut into pieces of bounded text size first, so memory
does not follow the number or length of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 19

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = PIECE_BYTES, max_rows: int = 1 << 14) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces of about ``max_bytes`` of text (one text at least) and ``max_rows``."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // max_bytes + np.arange(len(sizes)) // max_rows
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, joined, and the bounds of each text in them; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values so that every output bit depends on every input bit."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash multiplier and of its inverse modulo 2**64."""
    out = []
    for base in (_MULTIPLIER, _INVERSE):
        factors = np.full(length, base, np.uint64)
        factors[0] = 1
        out.append(np.multiply.accumulate(factors))
    return out[0], out[1]


def _letter_codes() -> np.ndarray:
    """A 64-bit code per byte; A-Z share the codes of a-z."""
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


LETTER_CODES = _letter_codes()


class Words:
    """The words of many texts: maximal runs of the bytes that ``is_word`` marks.

    ``start`` and ``end`` are byte positions, ``text`` the index of the text a
    word belongs to, ``first`` the index of each text's first word (with one
    more entry for the end) and ``hashes`` 64-bit hashes that ignore the case of A-Z.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray):
        inside = is_word[data]
        filled = bounds[:-1][bounds[:-1] < bounds[1:]]
        before = np.zeros(len(data), bool)
        before[1:] = inside[:-1]
        before[filled] = False
        self.start = np.flatnonzero(inside & ~before)
        after = np.zeros(len(data), bool)
        after[:-1] = inside[1:]
        after[filled[1:] - 1] = False
        self.end = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.start, bounds)
        self.text = np.repeat(np.arange(len(bounds) - 1), np.diff(self.first))
        self._data = data

    @cached_property
    def hashes(self) -> np.ndarray:
        """Polynomial hashes of all words from one running sum."""
        data = self._data
        if not len(self.start):
            return np.zeros(0, np.uint64)
        size = 1 << max(19, int(len(data)).bit_length())
        powers, inverse = _powers(size)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(LETTER_CODES[data] * powers[:len(data)], out=total[1:])
        return mixed((total[self.end] - total[self.start]) * inverse[self.start])


def byte_class(*, outside: Iterable[tuple[int, int]]) -> np.ndarray:
    """A table over all bytes that is true outside the given inclusive ranges."""
    table = np.ones(256, bool)
    for low, high in outside:
        table[low:high + 1] = False
    return table
