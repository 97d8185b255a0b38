"""Quality classifier: an additive model with pairwise interactions over measures of a text's form.

Boosting visits the features in turn and fits a shallow tree to each, which adds
to that feature's lookup table; the strongest pairs of features then get tables
of their own.  A score is a sum of table entries, so it can be read and explained.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplink.llm.text_measures import MEASURES, measure, text_measures

MAX_LABELLED = 20_000  # labelled documents used for fitting, the rest of a larger set is not needed
BINS, PAIR_BINS = 32, 8

# Features: the measure above, the measure below it, both of one text.
SHARES = (
    ("n_symbols", "n_words"), ("n_dup_lines", "n_lines"), ("n_repeat_words", "n_words"), ("n_upper", "n_letters"),
    ("n_digits", "word_chars"), ("n_bare_words", "n_words"), ("n_loud_words", "n_words"), ("n_same_words", "n_words"),
    ("n_distinct_words", "n_words"), ("n_stops", "n_words"), ("word_chars", "n_words"), ("n_words", "n_lines"),
)


def features(measures: np.ndarray) -> np.ndarray:
    """Length and shares of a text as a float matrix; a share of nothing is 0."""
    column = {name: measures[:, i].astype(float) for i, name in enumerate(MEASURES)}
    shares = [column[a] / np.maximum(column[b], 1) for a, b in SHARES]
    return np.stack([np.log1p(column["n_words"]), *shares], axis=1)


@dataclass
class AdditiveModel:
    """Lookup tables of single features and of pairs, plus a constant, in log odds."""

    constant: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i], "right") for i, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        at = self.bins(x)
        total = np.full(len(x), self.constant)
        for i, table in enumerate(self.tables):
            total += table[at[:, i]]
        coarse = at * PAIR_BINS // (BINS + 1)
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[:, i], coarse[:, j]]
        return 1 / (1 + np.exp(-total))


def _leaf(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g / (h + 1.0)


def _shallow_tree(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """Values per bin of the tree that best fits the gradients, cutting the bins ``depth`` times over."""
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = left_g * _leaf(left_g, left_h) + (g.sum() - left_g) * _leaf(g.sum() - left_g, h.sum() - left_h)
        cut = int(np.argmax(gain)) + 1
        return np.concatenate([_shallow_tree(g[:cut], h[:cut], depth - 1), _shallow_tree(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), _leaf(g.sum(), h.sum()))


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """The best cut of a pair's grid into four parts: values per cell, and the gain."""
    best, out = -1.0, np.zeros_like(g)
    for a in range(1, len(g)):
        for b in range(1, len(g)):
            parts = [(slice(0, a), slice(0, b)), (slice(0, a), slice(b, None)),
                     (slice(a, None), slice(0, b)), (slice(a, None), slice(b, None))]
            sums = [(g[p].sum(), h[p].sum()) for p in parts]
            gain = sum(x * _leaf(x, y) for x, y in sums)
            if gain > best:
                best = gain
                for p, (x, y) in zip(parts, sums):
                    out[p] = _leaf(x, y)
    return out.copy(), best


def fit_additive_model(x: np.ndarray, y: np.ndarray, rounds: int = 150, pair_rounds: int = 10, pairs: int = 4,
                       rate: float = 0.2) -> AdditiveModel:
    """Fit the lookup tables by cyclic boosting; without both labels the model is their smoothed share."""
    prior = (y.sum() + 1) / (len(y) + 2)
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(c, quantiles)) if len(c) else np.zeros(0) for c in x.T]
    model = AdditiveModel(float(np.log(prior / (1 - prior))), edges, [np.zeros(BINS + 1) for _ in edges])
    if len(np.unique(y)) < 2:
        return model
    at, total = model.bins(x), np.full(len(y), model.constant)

    def gradients() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for i, edge in enumerate(edges):
            g, h = gradients()
            n = len(edge) + 1
            step = rate * _shallow_tree(np.bincount(at[:, i], g, n), np.bincount(at[:, i], h, n), 2)
            model.tables[i][:n] += step
            total += step[at[:, i]]
    coarse = at * PAIR_BINS // (BINS + 1)

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        cell = coarse[:, i] * PAIR_BINS + coarse[:, j]
        return tuple(np.bincount(cell, v, PAIR_BINS**2).reshape(PAIR_BINS, -1) for v in gradients())

    gains = {p: _quadrants(*grid(*p))[1] for p in combinations(range(len(edges)), 2)}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:pairs]
    model.pair_tables = [np.zeros((PAIR_BINS, PAIR_BINS)) for _ in model.pairs]
    for _ in range(pair_rounds):
        for (i, j), table in zip(model.pairs, model.pair_tables):
            step = rate * _quadrants(*grid(i, j))[0]
            table += step
            total += step[coarse[:, i], coarse[:, j]]
    return model


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> AdditiveModel:
    """Learn from ``labels`` (doc_id, quality 0 or 1) of ``docs`` (doc_id, text).

    At most ``max_labelled`` labelled documents are used, those first by a hash of
    their id.  Rows with another or no quality, or no text row, teach nothing.
    """
    chosen = (
        labels.where("quality IN (0, 1) AND doc_id IS NOT NULL")
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_labelled)
    )
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "quality", text_measures("text").alias("m")).select("doc_id", "quality", "m.*")
        .toPandas().sort_values(["doc_id", "quality"])
    )
    return fit_additive_model(features(rows[MEASURES].to_numpy(np.int64)), rows["quality"].to_numpy(float))


def quality_score(model: AdditiveModel, text: str = "text") -> Column:
    """Probability that a text has quality 1; NULL scores as an empty text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(features(measure(texts))))

    return score(F.col(text))
