"""Counts that describe a text's form, computed once and shared by quality filters and models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from snaplink.llm.words import Words, gram_hashes, mix, word_chunks

MEASURES = [
    "n_words",  # words
    "word_chars",  # code points in words
    "n_symbols",  # characters of #*$%&|<>
    "n_lines",  # lines with a word
    "n_dup_lines",  # lines with a word, equal to an earlier line
    "n_repeat_words",  # words in 5-word windows that occur twice or more, the first included
    "n_letters",  # ASCII letters
    "n_upper",  # ASCII capitals
    "n_digits",  # ASCII digits
    "n_bare_words",  # words without a letter or digit
    "n_loud_words",  # words ending in !
    "n_same_words",  # words equal to the word before
    "n_distinct_words",  # different words
    "n_stops",  # full stops
]
WINDOW = 5
SALT = np.uint64(0xD6E8FEB86659FD93)


def _bytes(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


SYMBOLS = _bytes(b"#*$%&|<>")
UPPER = _bytes(bytes(range(65, 91)))
LETTERS = UPPER | _bytes(bytes(range(97, 123)))
DIGITS = _bytes(b"0123456789")
LETTER_LIKE = LETTERS | DIGITS | _bytes(bytes(range(128, 256)))
CONTINUED = _bytes(bytes(range(128, 192)))  # second and later bytes of a UTF-8 character


def _running(flags: np.ndarray) -> np.ndarray:
    out = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=out[1:])
    return out


def _distinct(text: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """Number of different hashes in each text."""
    keys = mix(hashes + text.astype(np.uint64) * SALT)
    return np.bincount(text[np.unique(keys, return_index=True)[1]], minlength=n)


def repeated_words(words: Words) -> np.ndarray:
    """Whether each word lies in a window of words that occurs twice or more in its text."""
    covered = np.zeros(len(words.hashes) + 1, np.int64)
    grams, at = gram_hashes(words, WINDOW)
    if len(grams):
        keys = mix(grams + words.text[at].astype(np.uint64) * SALT)
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        hits = at[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]]
        covered[hits] += 1
        np.subtract.at(covered, hits + WINDOW, 1)
    return np.cumsum(covered[:-1]) > 0


def measure_chunk(w: Words) -> np.ndarray:
    """One row of :data:`MEASURES` for each text of ``w``."""
    n = len(w.offsets) - 1
    out = np.zeros((n, len(MEASURES)), np.int64)

    def put(name: str, values: np.ndarray) -> None:
        out[:, MEASURES.index(name)] = values

    def per_text(table: np.ndarray) -> np.ndarray:
        return np.diff(_running(table[w.data])[w.offsets])

    def words_where(flags: np.ndarray) -> np.ndarray:
        return np.bincount(w.text[flags], minlength=n)

    put("n_words", w.counts)
    more = _running(CONTINUED[w.data])
    sizes = _running((w.ends - w.starts) - (more[w.ends] - more[w.starts]))
    first = np.searchsorted(w.text, np.arange(n + 1))
    put("word_chars", np.diff(sizes[first]))
    put("n_symbols", per_text(SYMBOLS))
    put("n_letters", per_text(LETTERS))
    put("n_upper", per_text(UPPER))
    put("n_digits", per_text(DIGITS))
    put("n_stops", per_text(_bytes(b".")))
    named = _running(LETTER_LIKE[w.data])
    put("n_bare_words", words_where(named[w.ends] == named[w.starts]))
    put("n_loud_words", words_where(w.data[w.ends - 1] == ord("!")))
    same = np.zeros(len(w.hashes), bool)
    same[1:] = (w.hashes[1:] == w.hashes[:-1]) & (w.text[1:] == w.text[:-1])
    put("n_same_words", words_where(same))
    put("n_distinct_words", _distinct(w.text, w.hashes, n))
    put("n_repeat_words", words_where(repeated_words(w)))

    breaks = np.flatnonzero(w.data == ord("\n"))
    starts = np.unique(np.concatenate([w.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(w.data)]
    ends = np.append(starts[1:], len(w.data))[: len(starts)]
    ends = ends - (w.data[ends - 1] == ord("\n"))
    worded = np.searchsorted(w.starts, ends) > np.searchsorted(w.starts, starts)
    starts, ends = starts[worded], ends[worded]
    text = np.searchsorted(w.offsets, starts, "right") - 1
    lines = np.bincount(text, minlength=n)
    put("n_lines", lines)
    put("n_dup_lines", lines - _distinct(text, w.ranges.of(starts, ends), n))
    return out


def measure(texts: pa.Array) -> np.ndarray:
    """One row of :data:`MEASURES` for each text; a NULL or empty text has zeros."""
    parts = [measure_chunk(w) for _, _, w in word_chunks(texts)]
    return np.concatenate(parts) if parts else np.zeros((0, len(MEASURES)), np.int64)


def text_measures(text: Column | str) -> Column:
    """A struct of all :data:`MEASURES` of a text column."""

    @F.arrow_udf(", ".join(f"{name} bigint" for name in MEASURES))
    def measured(texts: pa.Array) -> pa.Array:
        rows = measure(texts)
        return pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(len(MEASURES))], MEASURES)

    return measured(text)
