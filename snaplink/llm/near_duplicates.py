"""Near-duplicate documents: groups linked by the similarity of their word shingles.

1. Each text becomes a set of 5-word shingles.  Texts with equal sets form one
   class, so copies cost nothing further, however many there are.
2. MinHash values are drawn in two small collections of short keys.  A table key
   joins one key of each collection, which gives as many tables as there are pairs of
   keys for twice the square root of the hashing.  Classes that meet in a table are candidates.
3. Candidate classes are gathered into rough groups, and these are cut into blocks
   of bounded size.  Every two blocks of a group meet in a task that compares their full
   sets exactly and returns only the links that hold the linked texts together.
4. The links' connected groups are the result.

No partner is left out: a pair is missed only if no table brings its texts together,
even through others.  That happens to less than 1 pair in 1,000 at a similarity of
0.85 and to less than 1 in 100 at 0.8.
Work on a group of different texts that are all much alike grows with the square of their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplink.llm.groups import connected_groups, written
from snaplink.llm.words import Words, gram_hashes, mix, word_chunks

WORDS_PER_SHINGLE = 5
KEYS, HASHES = 14, 5  # keys in each of the two collections, MinHash values in a key
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 500_000  # sizes at which a group is cut into blocks
SET_BITS = np.uint64(48)
_FACTORS = mix(np.arange(1, 2 * KEYS * HASHES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_SHIFTS = mix(np.arange(1001, 1001 + 2 * KEYS * HASHES, dtype=np.uint64)).astype(np.uint32)


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles as 48-bit numbers, and each one's text, in order of text."""
    grams, at = gram_hashes(words, WORDS_PER_SHINGLE)
    parts, texts = [grams], [words.text[at]]
    counts = words.counts
    first = np.cumsum(counts) - counts
    for size in range(1, WORDS_PER_SHINGLE):  # a shorter text is one shingle as a whole
        short = np.flatnonzero(counts == size)
        whole = np.full(len(short), size, np.uint64)
        for i in range(size):
            whole = mix(whole + words.hashes[first[short] + i])
        parts.append(whole)
        texts.append(short)
    text = np.concatenate(texts).astype(np.uint64)
    keys = np.unique(text << SET_BITS | np.concatenate(parts) >> (np.uint64(64) - SET_BITS))
    return keys & ((np.uint64(1) << SET_BITS) - np.uint64(1)), (keys >> SET_BITS).astype(np.int64)


def _small_chunks(texts: pa.Array) -> Iterator[Words]:
    """Words of all texts, at most 65,536 texts at a time, as a shingle's number leaves 16 bits for its text."""
    for at in range(0, len(texts), 1 << 16):
        for _, _, words in word_chunks(texts.slice(at, 1 << 16), lower=True):
            yield words


def shingle_sets(text: Column | str) -> Column:
    """The distinct shingles of a text as an array of numbers; empty without words."""

    @F.arrow_udf("array<bigint>")
    def sets(texts: pa.Array) -> pa.Array:
        values, sizes = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        for words in _small_chunks(texts):
            shingles, owner = _shingles(words)
            values.append(shingles.astype(np.int64))
            sizes.append(np.bincount(owner, minlength=len(words.offsets) - 1))
        ends = np.cumsum(np.concatenate(sizes))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(values)))

    return sets(text)


def set_sketch(text: Column | str) -> Column:
    """``n_shingles``, the set's own hash ``set_id`` and its keys for the tables, NULL without words."""

    @F.arrow_udf("n_shingles bigint, set_id bigint, keys array<bigint>")
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, ids, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros((0, 2 * KEYS), np.uint64)]
        for words in _small_chunks(texts):
            n = len(words.offsets) - 1
            shingles, owner = _shingles(words)
            size = np.bincount(owner, minlength=n)
            full = np.flatnonzero(size)
            starts = (np.cumsum(size) - size)[full]
            own, own_keys = np.zeros(n, np.uint64), np.zeros((n, 2 * KEYS), np.uint64)
            if len(full):
                mixed = mix(shingles)
                own[full] = mix(np.add.reduceat(mixed, starts) + size[full].astype(np.uint64))
                short = (mixed >> np.uint64(32)).astype(np.uint32)
                for i in range(2 * KEYS):
                    key = np.full(len(full), i, np.uint64)
                    for j in range(i * HASHES, (i + 1) * HASHES):
                        least = np.minimum.reduceat((short ^ _SHIFTS[j]) * _FACTORS[j], starts)
                        key = mix(key + least)
                    own_keys[full, i] = key
            sizes.append(size)
            ids.append(own)
            keys.append(own_keys)
        size, table = np.concatenate(sizes), np.concatenate(keys).view(np.int64)
        ends = np.arange(0, table.size + 1, 2 * KEYS, dtype=np.int32)
        empty = pa.array(size == 0)
        return pa.StructArray.from_arrays(
            [pa.array(size), pa.array(np.concatenate(ids).view(np.int64), mask=size == 0),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(table.ravel()), mask=empty)],
            ["n_shingles", "set_id", "keys"])

    return sketch(text)


def _candidate_links(classes: DataFrame) -> DataFrame:
    """Links (a, b) that connect all classes which meet in a table, through the table's first class.

    Keys that only one class has can't meet anything, so they join no table.
    """
    keys = classes.select("set_id", F.posexplode("keys").alias("pos", "key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    sides = keys.join(shared, "key").groupBy("set_id").agg(
        F.collect_list(F.when(F.col("pos") < KEYS, F.col("key"))).alias("left"),
        F.collect_list(F.when(F.col("pos") >= KEYS, F.col("key"))).alias("right"),
    )
    tables = (
        sides.select("set_id", "right", F.explode("left").alias("x"))
        .select("set_id", "x", F.explode("right").alias("y"))
        .select("set_id", F.xxhash64("x", "y").alias("table"))
    )
    firsts = tables.groupBy("table").agg(F.min("set_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    links = tables.join(firsts, "table").where("set_id != first").select("set_id", "first").distinct()
    # A class and all its firsts connect as well through the least of these, with far fewer different links.
    least = links.withColumn("b", F.min("first").over(Window.partitionBy("set_id")))
    return least.select(F.col("set_id").alias("a"), "b").union(least.select("first", "b")).where("a != b").distinct()


def linked_sets(values: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first set that it is linked to, directly or through others; itself if none.

    Two sets are linked if their intersection is at least ``percent`` % of their union.
    ``values`` has the sets one after another.
    """
    n = len(sizes)
    owner = np.repeat(np.arange(n), sizes)
    _, code, seen = np.unique(values, return_inverse=True, return_counts=True)
    common = seen > 1
    column = (np.cumsum(common) - 1)[code]
    keep = common[code]
    owner, column = owner[keep], column[keep]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared, width = np.zeros((n, n), np.float32), max(64, (1 << 22) // max(n, 1))
    for low in range(0, int(common.sum()), width):
        a, b = np.searchsorted(column, [low, low + width])
        flags = np.zeros((n, width), np.float32)
        flags[owner[a:b], column[a:b] - low] = 1
        shared += flags @ flags.T
    inter = np.rint(shared).astype(np.int64)
    np.fill_diagonal(inter, sizes)
    linked = 100 * inter >= percent * (sizes[:, None] + sizes[None] - inter)
    label = np.arange(n)
    while True:
        new = np.where(linked, label[None], n).min(axis=1)
        if (new == label).all():
            return label
        label = new


def _exact_links(percent: int):
    def links(table: pa.Table) -> pa.Table:
        sets = table.column("shingles").combine_chunks()
        ids = table.column("set_id").to_numpy()
        sizes = sets.value_lengths().to_numpy()
        label = linked_sets(sets.flatten().to_numpy(), sizes.astype(np.int64), percent)
        moved = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": ids[moved], "b": ids[label[moved]]})

    return links


def near_duplicate_groups(docs: DataFrame, percent: int = 85, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` % (80 or more), directly or through others.

    Returns a row per document: ``doc_id``, ``doc_key`` (a hash of id and text),
    ``n_shingles``, ``component_id`` (the least id in its group) and ``first``, true for one
    document of each group: that with the least id (NULL last), then key.  A text without
    words, or NULL, is alone in its group.  Rows equal in id and text are one document and get equal results.
    """
    base = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("doc_key"), F.col(text).alias("text"))
    sketches = written(base.select("doc_id", "doc_key", set_sketch("text").alias("s")).select("doc_id", "doc_key", "s.*"),
                       "sketches")
    classes = sketches.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_key").alias("doc_key"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"))
    rough = connected_groups(_candidate_links(classes)).withColumnRenamed("node", "set_id")
    members = rough.join(classes.select("set_id", "doc_key", "n_shingles"), "set_id")
    blocks = members.groupBy("group").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = members.join(blocks, "group").select(
        "doc_key", "set_id", "group", "blocks", F.pmod(F.hash("set_id"), "blocks").alias("block"))
    sets = (
        base.select("doc_key", "text").join(placed, "doc_key")
        .select("set_id", "group", "block", "blocks", shingle_sets("text").alias("shingles"))
        .select("set_id", "group", "block", "shingles", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("set_id", "shingles", "group", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    )
    links = sets.groupBy("group", "i", "j").applyInArrow(_exact_links(percent), "a bigint, b bigint")
    linked = connected_groups(links).withColumnRenamed("node", "set_id")

    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "doc_key")
    heads = sketches.where("n_shingles > 0").groupBy("set_id").agg(F.min(order).alias("head"))
    heads = heads.join(linked, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    firsts = heads.groupBy("group").agg(F.min("head").alias("least"))
    found = heads.join(firsts, "group").select("set_id", "least")
    least = F.coalesce(F.col("least"), order)
    return sketches.join(found, "set_id", "left").select(
        "doc_id", "doc_key", "n_shingles", least["doc_id"].alias("component_id"),
        (least["doc_key"] == F.col("doc_key")).alias("first"))
