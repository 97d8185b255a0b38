"""Mixing of sources to target weights, exact to the word and spread over output shards.

Each source's documents, in order of id, form one stream of words.  A document belongs to the block of
equal length in which its first word lies, so blocks hold whole documents.  A seeded permutation
orders the blocks, and a source gives documents in that order until its target is met: whole rounds
first, then part of a round, of which only the last document is cut.
How many of each source's blocks an output shard gets is drawn by halving the shards
again and again: each half receives a multivariate hypergeometric share of what its
parent has.  So shards hold disjoint blocks, add up to the quotas exactly and are each a fair sample of the mix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplink.llm.groups import written
from snaplink.llm.words import mix, text_buffers, word_edges

BLOCK_WORDS = 4096
MAX_REPEATS = 3
SPAN = "shard int, place bigint, copy int, first bigint, n_words bigint"


def target_words(sizes: Sequence[int], weights: Sequence[float], most: int = MAX_REPEATS) -> list[float]:
    """Share all words out by weight, none above ``most`` times its size; the excess goes to the others by weight."""
    targets, capped = [0.0] * len(sizes), set()
    while True:
        free = [i for i in range(len(sizes)) if i not in capped]
        rest = sum(sizes) - sum(most * sizes[i] for i in capped)
        total = sum(weights[i] for i in free)
        for i in free:
            targets[i] = rest * weights[i] / total
        over = [i for i in free if targets[i] > most * sizes[i]]
        if not over:
            return targets
        capped.update(over)
        for i in over:
            targets[i] = float(most * sizes[i])


def permute(x: np.ndarray, n: int, seed: int) -> np.ndarray:
    """A seeded permutation of 0..n-1 at ``x``: a Feistel network, repeated while it leaves the range."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    out, todo = x.astype(np.uint64), np.arange(len(x))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & low
        for i in range(4):
            left, right = right, left ^ (mix(right + np.uint64(seed * 4 + i + 1)) & low)
        out[todo] = left << half | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks of each source for each shard, a row per shard, drawn down a tree of halves."""
    if shards == 1:
        return quotas[None]
    left = shards // 2
    rng = np.random.default_rng([seed, shards, int(quotas.sum())])
    part = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(part, left, 2 * seed + 1), split_quotas(quotas - part, shards - left, 2 * seed + 2)])


@dataclass
class SourceQuota:
    """What one source gives: ``rounds`` times all its words and ``rest`` words more."""

    size: int
    target: float
    seed: int
    block: int
    bounds: np.ndarray | None = None  # shard k gets the instances from bounds[k] to bounds[k + 1]

    def __post_init__(self) -> None:
        self.blocks = -(-self.size // self.block)
        self.rounds, self.rest = divmod(int(round(self.target)), self.size) if self.size else (0, 0)

    def places(self, start: np.ndarray) -> np.ndarray:
        """Place in permuted order of the blocks of documents at ``start`` of the stream."""
        if not self.size:
            return np.zeros(len(start), np.int64)
        return permute(np.minimum(start // self.block, self.blocks - 1), self.blocks, self.seed)

    def spans(self, place: np.ndarray, given: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """What is taken of documents with ``given`` words before them in permuted order: document number, shard, place, copy, first word, words."""
        parts = []
        for copy in range(self.rounds + 1):
            words = size if copy < self.rounds else np.clip(self.rest - given, 0, size)
            doc = np.flatnonzero(words)
            instance = copy * self.blocks + place[doc]
            shard = np.searchsorted(self.bounds, instance, "right") - 1
            order = mix((instance + self.seed).astype(np.uint64)) >> np.uint64(1)
            parts.append((doc, shard, order.astype(np.int64), np.full(len(doc), copy), np.zeros(len(doc), np.int64), words[doc]))
        return tuple(np.concatenate(x) for x in zip(*parts))


def plan_sources(sizes: dict[str | None, int], weights: Sequence[float], seed: int, block: int = BLOCK_WORDS) -> dict[str | None, SourceQuota]:
    """Quotas of all sources.  ``weights`` repeat over the sources in code point order, NULL last."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    totals = [sizes[s] for s in names]
    targets = target_words(totals, [weights[i % len(weights)] for i in range(len(names))]) if names else []
    return {s: SourceQuota(n, t, seed + 7919 * i, block) for i, (s, n, t) in enumerate(zip(names, totals, targets))}


def deal_blocks(quotas: dict[str | None, SourceQuota], parts: dict[str | None, int], shards: int, seed: int) -> None:
    """Set the bounds of all quotas; ``parts`` has the number of blocks that a source gives in its last round."""
    if quotas:
        given = [q.rounds * q.blocks + parts.get(s, 0) for s, q in quotas.items()]
        for quota, counts in zip(quotas.values(), split_quotas(np.array(given, np.int64), shards, seed).T):
            quota.bounds = np.concatenate([[0], np.cumsum(counts)])


def stream_starts(sizes: DataFrame, first: Sequence[str] = ()) -> DataFrame:
    """Add ``start``, the words before each document in its source's stream, without gathering a source in one task.

    The stream is ordered by the columns ``first``, then by id and key.
    """
    order = [*first, "doc_id", "doc_key"]
    n = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = written(sizes.repartitionByRange(n, "source", *order).withColumn("slice", F.spark_partition_id()), "sizes")
    earlier = Window.unboundedPreceding, -1
    within = Window.partitionBy("slice", "source").orderBy(*order).rowsBetween(*earlier)
    parts = slices.groupBy("slice", "source").agg(F.sum("size").alias("n"))
    before = parts.select("slice", "source", F.coalesce(F.sum("n").over(
        Window.partitionBy("source").orderBy("slice").rowsBetween(*earlier)), F.lit(0)).alias("before"))
    local = slices.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0))).alias("l")
    same = (F.col("l.slice") == F.col("b.slice")) & F.col("l.source").eqNullSafe(F.col("b.source"))
    return local.join(before.alias("b"), same).select(*[F.col(f"l.{c}") for c in sizes.columns], (F.col("start") + F.col("before")).alias("start"))


def plan_mix(docs: DataFrame, weights: Sequence[float], shards: int = 64, seed: int = 1, block: int = BLOCK_WORDS,
             doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Decide which words of which document go where, for a mix as large as ``docs``.

    Returns per document: doc_id, doc_key (hash of id and text), source, size (words; NULL and
    empty texts 0), source_size, target and ``spans``: shard, place in it, copy, first word, number of words.
    The table of sources comes to the driver: it has a row per source.  Equal rows count each on its own.
    """
    sizes = docs.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("doc_key"), F.col(source).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint").alias("size"))
    placed = written(stream_starts(sizes), "stream")
    totals = {r["source"]: r["n"] for r in placed.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    quotas = plan_sources(totals, weights, seed, block)
    kind = placed.schema["doc_id"].dataType.simpleString()

    def by_source(batch: pa.RecordBatch) -> Iterator[tuple[SourceQuota, np.ndarray]]:
        names = np.array(batch.column("source").to_pylist(), object)
        for name in set(names):
            yield quotas[name], np.flatnonzero(np.array([s == name for s in names]))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, place, rest = batch.column("start").to_numpy(), np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for quota, rows in by_source(batch):
                place[rows], rest[rows] = quota.places(start[rows]), quota.rest
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "doc_key", "source", "size")), pa.array(place), pa.array(rest)],
                                             ["doc_id", "doc_key", "source", "size", "block_place", "rest"])

    ordered = placed.mapInArrow(places, f"doc_id {kind}, doc_key bigint, source string, size bigint, block_place bigint, rest bigint")
    ordered = written(stream_starts(ordered, ["block_place"]), "ordered")
    ends = ordered.where("size > 0").groupBy("source").agg(F.max(F.when(F.col("start") < F.col("rest"), F.col("block_place") + 1)).alias("n"))
    deal_blocks(quotas, {r["source"]: r["n"] or 0 for r in ends.collect()}, shards, seed)

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
        for batch in batches:
            names = batch.column("source").to_pylist()
            place, given, size = (batch.column(c).to_numpy() for c in ("block_place", "start", "size"))
            found = [[np.zeros(0, np.int64)] * 6]
            for quota, rows in by_source(batch):
                doc, *rest = quota.spans(place[rows], given[rows], size[rows])
                found.append([rows[doc], *rest])
            doc, *columns = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(doc, kind="stable")
            ends = np.searchsorted(doc[order], np.arange(len(names) + 1))
            items = pa.StructArray.from_arrays([pa.array(c[order]).cast(k) for c, k in zip(columns, kinds)],
                                               ["shard", "place", "copy", "first", "n_words"])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "doc_key", "source", "size")),
                 pa.array([quotas[s].size for s in names], pa.int64()), pa.array([quotas[s].target for s in names], pa.float64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items)],
                ["doc_id", "doc_key", "source", "size", "source_size", "target", "spans"])

    return ordered.mapInArrow(spans, f"doc_id {kind}, doc_key bigint, source string, size bigint, source_size bigint, "
                                    f"target double, spans array<struct<{SPAN.replace(' ', ':').replace(',:', ',')}>>")


def cut_words(text: Column | str, first: Column | str, n_words: Column | str) -> Column:
    """The part of a text from word ``first`` (0 for the first) over ``n_words`` words, white space between them kept.

    All of a text's words give the whole text.
    """

    @F.arrow_udf("string")
    def part(texts: pa.Array, firsts: pa.Array, counts: pa.Array) -> pa.Array:
        out = []
        for i in range(len(texts)):
            data, offsets = text_buffers(texts.slice(i, 1))
            starts, ends = word_edges(data, offsets)
            a, n = firsts[i].as_py(), counts[i].as_py()
            whole = a == 0 and n >= len(starts)
            out.append((data if whole else data[starts[a]: ends[a + n - 1]]).tobytes().decode())
        return pa.array(out, pa.string())

    return part(text, first, n_words)


def mix_sources(docs: DataFrame, weights: Sequence[float], shards: int = 64, seed: int = 1, doc_id: str = "doc_id",
                source: str = "source", text: str = "text") -> DataFrame:
    """The mix itself: rows of ``docs`` with ``text`` cut to what is taken, as often as it is taken.

    Rows come shard by shard, ``shard`` being added (replacing a column of that name), each shard in random order.
    """
    plan = plan_mix(docs, weights, shards, seed, doc_id=doc_id, source=source, text=text)
    nth = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))  # tells equal rows apart
    taken = plan.select(F.col("doc_key").alias("_key"), "spans").withColumn("_nth", nth).where(F.size("spans") > 0)
    keyed = docs.drop("shard").withColumn("_key", F.xxhash64(doc_id, text)).withColumn("_nth", nth)
    rows = keyed.join(taken, ["_key", "_nth"]).withColumn("_span", F.explode("spans"))
    columns = [cut_words(text, "_span.first", "_span.n_words").alias(text) if c == text else F.col(f"`{c}`")
               for c in docs.columns if c.lower() != "shard"]
    mixed = rows.select(*columns, F.col("_span.shard").alias("shard"), F.col("_span.place").alias("_place"))
    return mixed.repartition(shards, "shard").sortWithinPartitions("shard", "_place").drop("_place")
