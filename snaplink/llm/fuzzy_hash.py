"""Context-triggered fingerprints of texts, and how alike two fingerprints are.

A rolling hash over the last seven bytes decides where a chunk of the text ends, so an
edit moves only the boundaries near it.  Each chunk adds one symbol to the signature.  A
boundary at block size b is one at half that size too.  The block size is the least
that gives at most 64 symbols, where a run of equal chunks counts as one.  The
signatures at twice and four times that size are kept as well, so texts whose block
sizes differ by one or two steps can still be compared.

A fingerprint reads ``level:signature:signature:signature``, from the smallest block size
up, with two base-64 characters for a symbol.  The first block size is 3 * 2^level bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from snaplink.llm.words import BYTE_VALUES, RangeHash, chunks, text_buffers

WINDOW, MAX_CHUNKS = 7, 64
STEPS = 3  # block sizes for which a text has a signature
EMPTY = "0" + ":" * STEPS
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
DIGITS = np.zeros(256, np.uint16)
DIGITS[ALPHABET] = np.arange(64)


def boundary_levels(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets behind possible chunk ends, and the highest level at which each is one.

    An end needs a rolling hash one below a multiple of the block size.
    """
    values = BYTE_VALUES.astype(np.uint32)[data]
    rolling = values.copy()
    for back in range(1, WINDOW):
        rolling[back:] += values[:-back] * np.uint32(2 * back + 1)
    rolling ^= rolling >> np.uint32(15)
    rolling *= np.uint32(0x2C1B3C6D)
    rolling ^= rolling >> np.uint32(16)
    at = np.flatnonzero(rolling % np.uint32(3) == 2)
    above = rolling[at].astype(np.int64) + 1
    return at + 1, np.log2((above & -above).astype(float)).astype(np.int64)


def _signature(ranges: RangeHash, low: int, high: int, ends: np.ndarray) -> bytes:
    """Symbols of the chunks of one text; what follows the last boundary is a chunk too."""
    edges = np.concatenate([[low], ends, [high] if not len(ends) or ends[-1] < high else []]).astype(np.int64)
    symbols = ranges.of(edges[:-1], edges[1:]) >> np.uint64(52)
    symbols = symbols[np.concatenate([[True], symbols[1:] != symbols[:-1]])]
    pairs = np.stack([ALPHABET[(symbols >> np.uint64(6)).astype(np.int64)], ALPHABET[(symbols & np.uint64(63)).astype(np.int64)]], axis=1)
    return pairs.tobytes()


def fingerprints(texts: pa.Array) -> list[str]:
    """Fingerprints of whole texts; NULL and empty texts have the level 0 and no symbols."""
    data, offsets = text_buffers(texts)
    out = []
    for lo, hi in chunks(offsets):
        base = int(offsets[lo])
        part = data[base: offsets[hi]]
        ranges = RangeHash(part)
        for row in range(lo, hi):
            low, high = int(offsets[row]) - base, int(offsets[row + 1]) - base
            if low == high:
                out.append(EMPTY)
                continue
            ends, levels = boundary_levels(part[low:high])
            ends += low
            inner = ends < high
            ends, levels = ends[inner], levels[inner]
            count = np.cumsum(np.bincount(levels, minlength=2)[::-1])[::-1]  # boundaries at each level or above
            level = int(np.searchsorted(-count, 1 - MAX_CHUNKS))
            signs = [_signature(ranges, low, high, ends[levels >= k]) for k in range(level, level + STEPS)]
            while level:  # runs of equal chunks count once, which may leave room for a smaller block size
                finer = _signature(ranges, low, high, ends[levels >= level - 1])
                if len(finer) > 2 * MAX_CHUNKS:
                    break
                level, signs = level - 1, [finer, *signs[:-1]]
            out.append(f"{level}:{b':'.join(signs).decode()}")
    return out


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text column.  Equal texts have equal fingerprints."""

    @F.arrow_udf("string")
    def made(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(texts), pa.string())

    return made(text)


def _symbols(signatures: list[str], fill: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures as a matrix of symbols, a row each, and their lengths."""
    sizes = np.array([len(s) // 2 for s in signatures], np.int64)
    raw = DIGITS[np.frombuffer("".join(signatures).encode(), np.uint8)].reshape(-1, 2)
    table = np.full((len(signatures), MAX_CHUNKS), fill, np.uint16)
    table[np.arange(MAX_CHUNKS) < sizes[:, None]] = raw[:, 0] << 6 | raw[:, 1]
    return table, sizes


def signature_likeness(left: list[str], right: list[str]) -> np.ndarray:
    """1 less the edit distance (insertions and deletions) as a share of both lengths, for each pair.

    The longest common subsequence is found for all pairs at once, with a signature's positions in one 64-bit number.
    """
    a, a_sizes = _symbols(left, 1 << 14)
    b, b_sizes = _symbols(right, 1 << 15)
    row = np.full(len(left), ~np.uint64(0))
    for j in range(int(b_sizes.max(initial=0))):
        hits = np.packbits(a == b[:, j, None], axis=1, bitorder="little").view("<u8")[:, 0]
        step = row & hits
        row = (row + step) | (row - step)
    common = np.unpackbits((~row).view(np.uint8).reshape(-1, 8), axis=1).sum(axis=1) if len(left) else np.zeros(0)
    return 2 * common / np.maximum(a_sizes + b_sizes, 1)


def likeness_of(left: list[str], right: list[str]) -> np.ndarray:
    """Likeness of fingerprints, from 0 to 1: the best over the block sizes that both have."""
    out = np.array([float(x == y) for x, y in zip(left, right)])
    rows: list[int] = []
    pairs: list[tuple[str, str]] = []
    for i, (x, y) in enumerate(zip(left, right)):
        x_level, *x_signs = x.split(":")
        y_level, *y_signs = y.split(":")
        step = int(y_level) - int(x_level)
        for k in range(STEPS):
            if x != y and 0 <= k - step < STEPS and x_signs[k] and y_signs[k - step]:
                rows.append(i)
                pairs.append((x_signs[k], y_signs[k - step]))
    if rows:
        np.maximum.at(out, rows, signature_likeness(*map(list, zip(*pairs))))
    return out


def likeness(left: Column | str, right: Column | str) -> Column:
    """How alike two fingerprint columns are, from 0 to 1; 1 if equal, 0 if no block size is common, NULL for NULL."""

    @F.arrow_udf("double")
    def compared(x: pa.Array, y: pa.Array) -> pa.Array:
        missing = np.array([a is None or b is None for a, b in zip(x.to_pylist(), y.to_pylist())], bool)
        values = likeness_of(x.fill_null(EMPTY).to_pylist(), y.fill_null(EMPTY).to_pylist())
        return pa.array(values, pa.float64(), mask=missing)

    # The plain expressions in between keep Spark from computing fingerprints anew inside this call.
    return compared(F.concat(left, F.lit("")), F.concat(right, F.lit("")))
