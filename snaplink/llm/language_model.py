"""Log-bilinear language model over a corpus, trained by noise-contrastive estimation.

Tokens are words in lower case and one end for each text.  The most frequent words are
units of their own; all others share units by the form of the word (its first
letters, and whether it ends in a sign).  The model predicts a token's unit from the two
units before it::

    P(unit | before, earlier) ~ exp(first[before] . out[unit] + second[earlier] . out[unit] + bias[unit])

A word's share of its unit is its smoothed share of the training counts, and each form unit
keeps a share for words never seen, so the probabilities of all tokens add up to 1.

Every task trains on the texts that it has and the tasks' parameters are
averaged, for a few rounds.  Because the score is a sum over the two context units, the
normalising sums of all contexts are one matrix product, and scoring a token takes three look-ups.

Counts are kept by a word's 64-bit hash.  Only words above a fixed share of all tokens are sent
to the tasks, which bounds their number; the others meet their counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplink.llm.groups import written
from snaplink.llm.words import Words, word_chunks

FORMS, OWN_WORDS = 640, 1406  # units by form, units for single words
END, START = FORMS + OWN_WORDS, FORMS + OWN_WORDS + 1
UNITS = START + 1
WIDTH = 16  # numbers in a unit's vector
FREQUENT = 1 << 20  # words with at least this fraction of all tokens have their counts sent to all tasks
END_HASH = 1
BATCH, NOISE, RATE = 1024, 32, 0.1
BUFFER_TOKENS, LEAST_UPDATES, ROUNDS = 2_000_000, 1000, 2

SIGN_END = np.ones(256, bool)
SIGN_END[[*range(48, 58), *range(97, 123), *range(128, 256)]] = False


def form_units(w: Words) -> np.ndarray:
    """The form unit of each word, from its first two bytes and its last."""
    first = w.data[w.starts].astype(np.int64)
    second = np.where(w.ends - w.starts > 1, w.data[np.minimum(w.starts + 1, len(w.data) - 1)], 0)
    return (first * 31 + second * 7 + (second >> 4)) % (FORMS // 2) * 2 + SIGN_END[w.data[w.ends - 1]]


@dataclass
class Vocabulary:
    """Frequent words, sorted by hash, with counts and own units (-1: none), and totals of all training tokens."""

    hashes: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    tokens: int
    words: int
    form_tokens: np.ndarray
    form_words: np.ndarray
    unit_counts: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each hash, -1 for words that aren't frequent."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of word hashes, combined over a bounded number of words before they leave the task."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    size = texts = 0

    def combined() -> pa.RecordBatch:
        hashes, forms, counts = (np.concatenate(x) for x in zip(*held))
        found, at, group = np.unique(hashes, return_index=True, return_inverse=True)
        sums = np.bincount(group, counts, len(found)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(found), pa.array(forms[at].astype(np.int32)), pa.array(sums)],
                                          ["hash", "form", "n"])

    for batch in batches:
        texts += batch.num_rows
        for _, _, w in word_chunks(batch.column(0), lower=True):
            found, at, counts = np.unique(w.hashes.view(np.int64), return_index=True, return_counts=True)
            held.append((found, form_units(w)[at], counts))
            size += len(found)
            if size > 3_000_000:
                yield combined()
                held, size = [], 0
    held.append((np.array([END_HASH]), np.array([END]), np.array([texts])))
    yield combined()


def count_words(texts: DataFrame) -> DataFrame:
    """``hash, form, n`` of all tokens of the texts, written to the work folder."""
    counts = texts.mapInArrow(_count_words, "hash bigint, form int, n bigint")
    return written(counts.groupBy("hash").agg(F.min("form").alias("form"), F.sum("n").alias("n")).where("n > 0"), "word-counts")


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Totals and the frequent words, at most ``FREQUENT`` by definition."""
    forms = counts.groupBy("form").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    total = int(forms["n"].sum())
    top = counts.where(F.col("n") * FREQUENT >= total).toPandas().sort_values("hash")
    hashes, n, form = (top[c].to_numpy() for c in ("hash", "n", "form"))
    units = np.full(len(top), -1)
    words = np.flatnonzero(form != END)
    own = words[np.lexsort([hashes[words], -n[words]])][:OWN_WORDS]
    units[own] = FORMS + np.arange(len(own))
    tokens, different = np.zeros(UNITS), np.zeros(UNITS)
    tokens[forms["form"]], different[forms["form"]] = forms["n"], forms["words"]
    np.subtract.at(tokens, form[own], n[own])
    np.subtract.at(different, form[own], 1)
    by_unit = tokens.copy()
    by_unit[units[own]] = n[own]
    return Vocabulary(hashes, n, units, total, int(forms["words"].sum()), tokens[:FORMS], different[:FORMS], by_unit)


def unit_sequence(w: Words, units: np.ndarray) -> tuple[np.ndarray, ...]:
    """Tokens of a chunk as units, each text closed by an end, and the two units before each token."""
    place = np.arange(len(units)) + w.text
    tokens = np.full(len(units) + len(w.offsets) - 1, END)
    tokens[place] = units
    before, earlier = np.full(len(tokens), START), np.full(len(tokens), START)
    before[1:] = np.where(tokens[:-1] == END, START, tokens[:-1])
    earlier[1:] = np.where(before[1:] == START, START, before[:-1])
    return tokens, before, earlier


@dataclass
class LogBilinear:
    """Parameters: context vectors for both places, output vectors and biases of all units."""

    first: np.ndarray
    second: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, unit_counts: np.ndarray) -> LogBilinear:
        """Small random vectors, with biases that give the units' smoothed shares."""
        rng = np.random.default_rng(5)
        vectors = [(rng.standard_normal((UNITS, WIDTH)) * 0.1).astype(np.float32) for _ in range(3)]
        return cls(*vectors, np.log(noise_shares(unit_counts)).astype(np.float32))

    def flat(self) -> np.ndarray:
        return np.concatenate([self.first.ravel(), self.second.ravel(), self.out.ravel(), self.bias])

    @classmethod
    def from_flat(cls, x: np.ndarray) -> LogBilinear:
        n = UNITS * WIDTH
        return cls(*(x[i * n: (i + 1) * n].reshape(UNITS, WIDTH).copy() for i in range(3)), x[3 * n:].copy())

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Log-probabilities are ``a[before, unit] + b[earlier, unit] - norm[before, earlier]``; a and b with norm last.

        A start is a context only and is never predicted.
        """
        a = self.first @ self.out.T + self.bias
        b = self.second @ self.out.T
        a[:, START] = -np.inf
        a_top, b_top = a.max(axis=1, keepdims=True), b.max(axis=1, keepdims=True)
        norm = np.log(np.exp(a - a_top) @ np.exp(b - b_top).T + np.float32(1e-37)) + a_top + b_top.T
        return np.stack([a, b, norm])


def noise_shares(unit_counts: np.ndarray) -> np.ndarray:
    smooth = unit_counts + 0.5
    return smooth / smooth.sum()


def _add_rows(table: np.ndarray, squares: np.ndarray, rows: np.ndarray, gradient: np.ndarray) -> None:
    """Adaptive gradient step on the rows of a table that a batch touches."""
    order = np.argsort(rows, kind="stable")
    ordered = rows[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    sums, touched = np.add.reduceat(gradient[order], starts), ordered[starts]
    squares[touched] += (sums * sums).mean(axis=1)
    table[touched] += RATE * sums / np.sqrt(squares[touched] + 1e-6)[:, None]


def train(model: LogBilinear, tokens: np.ndarray, before: np.ndarray, earlier: np.ndarray, shares: np.ndarray,
          squares: list[np.ndarray], rng: np.random.Generator) -> None:
    """Noise-contrastive estimation: tell each token from units drawn by their shares, in batches that share the draws."""
    cumulative = np.cumsum(shares)
    offset = np.log(NOISE * shares).astype(np.float32)
    batches = -(-len(tokens) // BATCH)
    for _ in range(-(-LEAST_UPDATES // batches)):
        order = rng.permutation(len(tokens))
        for low in range(0, len(tokens), BATCH):
            rows = order[low: low + BATCH]
            unit, one, two = tokens[rows], before[rows], earlier[rows]
            drawn = np.minimum(np.searchsorted(cumulative, rng.random(NOISE)), UNITS - 1).astype(np.int16)
            context = model.first[one] + model.second[two]
            real, false = model.out[unit], model.out[drawn]
            hit = (context * real).sum(axis=1) + model.bias[unit] - offset[unit]
            miss = context @ false.T + (model.bias[drawn] - offset[drawn])
            up = 1 / (1 + np.exp(np.clip(hit, -30, 30)))
            down = -1 / (1 + np.exp(-np.clip(miss, -30, 30)))
            pull = up[:, None] * real + down @ false
            _add_rows(model.out, squares[2], np.concatenate([unit, drawn]), np.concatenate([up[:, None] * context, down.T @ context]))
            bias = np.concatenate([up, down.sum(axis=0)])[:, None]
            _add_rows(model.bias[:, None], squares[3], np.concatenate([unit, drawn]), bias)
            _add_rows(model.first, squares[0], one, pull)
            _add_rows(model.second, squares[1], two, pull)


def fit_language_model(texts: DataFrame, vocabulary: Vocabulary) -> LogBilinear:
    """Train on all ``texts`` (one column), a part of them in each round, and average the tasks' models."""
    spark = texts.sparkSession
    own = np.flatnonzero(vocabulary.units >= 0)
    hashes, units = vocabulary.hashes[own], vocabulary.units[own]
    shares = noise_shares(vocabulary.unit_counts)
    model = LogBilinear.start(vocabulary.unit_counts)
    if not vocabulary.tokens:
        return model
    name = texts.columns[0]
    for turn in range(ROUNDS):
        sent = spark.sparkContext.broadcast(model.flat())

        def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            mine, rng = LogBilinear.from_flat(sent.value), np.random.default_rng(turn)
            squares = [np.zeros(UNITS, np.float32) for _ in range(4)]
            held: list[tuple[np.ndarray, ...]] = []
            size = total = 0
            for batch in batches:
                for _, _, w in word_chunks(batch.column(0), lower=True):
                    found = form_units(w)
                    if len(hashes):
                        at = np.minimum(np.searchsorted(hashes, w.hashes.view(np.int64)), len(hashes) - 1)
                        found = np.where(hashes[at] == w.hashes.view(np.int64), units[at], found)
                    held.append(tuple(x.astype(np.int16) for x in unit_sequence(w, found)))
                    size += len(held[-1][0])
                    if size >= BUFFER_TOKENS:
                        train(mine, *(np.concatenate(x) for x in zip(*held)), shares, squares, rng)
                        held, size, total = [], 0, total + size
            if size:
                train(mine, *(np.concatenate(x) for x in zip(*held)), shares, squares, rng)
                total += size
            if total:
                flat = mine.flat()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat * np.float64(total)),
                     pa.array(np.full(len(flat), total))], ["i", "value", "weight"])

        part = texts.where(F.pmod(F.xxhash64(F.lit(7), name), F.lit(ROUNDS)) == turn)
        means = (
            part.coalesce(4 * spark.sparkContext.defaultParallelism).mapInArrow(local, "i int, value double, weight bigint")
            .groupBy("i").agg((F.sum("value") / F.sum("weight")).alias("mean")).toPandas()  # a row for each parameter
        )
        if len(means):
            model = LogBilinear.from_flat(means.sort_values("i")["mean"].to_numpy(np.float32))
    return model


def score_texts(docs: DataFrame, text: str, counts: DataFrame, vocabulary: Vocabulary, model: LogBilinear) -> DataFrame:
    """Add n_tokens, n_known, train_tokens, base_score (unigram with add-one smoothing) and score, as log10 probabilities.

    The other columns of ``docs`` are kept, except ``text`` and any of these names.
    """
    spark = docs.sparkSession
    tables = spark.sparkContext.broadcast(model.tables())
    words = spark.sparkContext.broadcast(vocabulary)
    tens = np.float64(1 / np.log(10))

    @F.arrow_udf("n_tokens bigint, n_known bigint, base double, score double, rare array<bigint>")
    def scored(texts: pa.Array) -> pa.Array:
        a, b, norm = tables.value
        known = words.value
        room = np.log10(known.form_tokens + known.form_words + 1)
        gains = np.log10(known.counts + 1.0)
        end = known.find(np.array([END_HASH]))[0]
        sums, rare, rare_sizes = [np.zeros((0, 4))], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        for _, _, w in word_chunks(texts, lower=True):
            n = len(w.offsets) - 1
            hashes, form = w.hashes.view(np.int64), form_units(w)
            at = known.find(hashes)
            seen = at >= 0
            gain = np.where(seen, gains[at], 0.0) if len(gains) else np.zeros(len(at))
            unit = np.where(seen, known.units[at], -1) if len(gains) else at
            own = unit >= 0
            tokens, before, earlier = unit_sequence(w, np.where(own, unit, form))
            logs = (a[before, tokens] + b[earlier, tokens] - norm[before, earlier]) * tens
            text_of = np.concatenate([np.zeros(1, np.int64), np.cumsum(tokens == END)[:-1]]) if len(tokens) else tokens
            score = np.bincount(text_of, logs, n) + np.bincount(w.text, np.where(own, 0.0, gain - room[form]), n)
            counted = np.bincount(w.text[seen], minlength=n) + (end >= 0)
            base = np.bincount(w.text, gain, n) + (gains[end] if end >= 0 else 0.0)
            sums.append(np.stack([w.counts + 1, counted, base, score], axis=1))
            rare.append(hashes[~seen])
            rare_sizes.append(np.bincount(w.text[~seen], minlength=n))
        total = np.concatenate(sums)
        ends = np.cumsum(np.concatenate(rare_sizes))
        return pa.StructArray.from_arrays(
            [pa.array(total[:, 0].astype(np.int64)), pa.array(total[:, 1].astype(np.int64)), pa.array(total[:, 2]), pa.array(total[:, 3]),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rare)))],
            ["n_tokens", "n_known", "base", "score", "rare"])

    added = {text.lower(), "n_tokens", "n_known", "train_tokens", "base_score", "score"}
    kept = [c for c in docs.columns if c.lower() not in added]
    rows = written(docs.select(*[F.col(f"`{c}`") for c in kept], F.monotonically_increasing_id().alias("_row"), scored(text).alias("_s")), "scores")
    found = (
        rows.select("_row", F.explode("_s.rare").alias("hash")).join(counts.select("hash", "n"), "hash")
        .groupBy("_row").agg(F.count("*").alias("_more"), F.sum(F.log10(F.col("n") + 1)).alias("_gain"))
    )
    gain, size = F.coalesce("_gain", F.lit(0.0)), float(np.log10(vocabulary.tokens + vocabulary.words + 1))
    return rows.join(found, "_row", "left").select(
        *[F.col(f"`{c}`") for c in kept],
        F.col("_s.n_tokens").alias("n_tokens"),
        (F.col("_s.n_known") + F.coalesce("_more", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        (F.col("_s.base") + gain - F.col("_s.n_tokens") * size).alias("base_score"),
        (F.col("_s.score") + gain).alias("score"),
    )


def score_corpus(docs: DataFrame, learn_from: DataFrame, text: str = "text") -> DataFrame:
    """Learn a model from the texts of ``learn_from`` and score those of ``docs``; NULL counts as an empty text."""
    texts = learn_from.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    counts = count_words(texts)
    vocabulary = build_vocabulary(counts)
    return score_texts(docs, text, counts, vocabulary, fit_language_model(texts, vocabulary))
