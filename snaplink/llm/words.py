"""Vectorised word splitting and hashing of Arrow text columns.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.  All functions work on the UTF-8 bytes of whole
texts, so a Python string is made for no word.  Hashes depend on content only,
never on the process, so tasks agree on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_BYTES = b" \t\n\v\f\r"
CHUNK_BYTES = 1 << 20

IS_WHITE = np.zeros(256, bool)
IS_WHITE[list(WHITE_BYTES)] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, so that all bits depend on all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _power_table(name: str, base: int, n: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < n:
        size = max(n, CHUNK_BYTES + 1)
        table = np.full(size, base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        _powers[name] = table
    return table


class RangeHash:
    """Hashes of any byte ranges of ``data`` in constant time each, from running sums."""

    def __init__(self, data: np.ndarray) -> None:
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        terms = BYTE_VALUES[data]
        terms *= _power_table("up", _BASE, n + 1)[:n]
        np.cumsum(terms, out=self.sums[1:])
        self.back = _power_table("down", _INVERSE, n + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the ``n + 1`` offsets of its texts; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]: offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes each; a longer text forms a range of its own."""
    row, n = 0, len(offsets) - 1
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(n, max(end, row + 1))
        yield row, end
        row = end


@dataclass
class Words:
    """Words of a few texts: byte ranges, text numbers and hashes, in reading order."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hashes: np.ndarray
    ranges: RangeHash

    @property
    def counts(self) -> np.ndarray:
        return np.bincount(self.text, minlength=len(self.offsets) - 1)


def word_edges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of all words; a word never spans two texts."""
    inside = ~IS_WHITE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][full], offsets[1:][full] - 1
    first[heads] = inside[heads]
    last[tails] = inside[tails]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Split texts into words and hash each; with ``lower``, A-Z count as a-z."""
    if lower:
        data = LOWER[data]
    starts, ends = word_edges(data, offsets)
    text = np.searchsorted(offsets, starts, "right") - 1
    ranges = RangeHash(data)
    return Words(data, offsets, starts, ends, text, ranges.of(starts, ends), ranges)


def word_chunks(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, int, Words]]:
    """Words of a text column, a bounded number of bytes at a time, with the rows they cover."""
    data, offsets = text_buffers(column)
    for lo, hi in chunks(offsets):
        yield lo, hi, split_words(data[offsets[lo]: offsets[hi]], offsets[lo: hi + 1] - offsets[lo], lower)


def gram_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside one text, and the index of each run's first word."""
    total = len(words.hashes) - n + 1
    if total <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(words.text[:total] == words.text[n - 1:])
    grams = np.zeros(total, np.uint64)
    for i in range(n):
        grams *= np.uint64(_BASE)
        grams += words.hashes[i: i + total]
    return mix(grams[at]), at
