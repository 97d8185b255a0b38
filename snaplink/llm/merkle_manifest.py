"""A manifest of a dataset as a hash tree: one root that vouches for every row, and a short proof for each.

Rows are leaves.  Each group's leaves stand in the order of their keys, every ``FAN`` neighbours are hashed
into a node, and so on up to the group's root; the groups' roots are joined in the same way.

A leaf's place comes from bitmaps, not from sorting: the keys of a group are bits of 64-bit words, merged
across tasks, and a directory of counts tells how many leaves lie in the words before.  So a place is a
directory entry plus the number of lower bits.  The directory has levels, and no part of it has more than
32,768 entries, however many keys a group has.  Then leaves go into arrays by place, ``WIDTH`` at a
time, and each array is hashed up several levels at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplink.llm.groups import written
from snaplink.operators.indexing import dense_index

FAN = 3
LEVELS = 6  # hashed within one array
WIDTH = FAN ** LEVELS
PART_BITS = 15


def row_digest(*values: Column | str) -> Column:
    """Lower-case hex SHA-256 of a row: each value as its length in bytes, a colon and its text, or ``-`` if NULL."""
    def part(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def _joined(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """A join on columns of the same names in which NULL keys are equal."""
    right = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return left.join(right, same, how).drop(*[f"_{k}" for k in keys])


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


# ---------------------------------------------------------------- places


def _starts(words: DataFrame) -> DataFrame:
    """``group, word, start``: how many leaves of the group lie in the words before each one."""
    names = ["word", *[f"part{i}" for i in range(1, 5)]]
    parts = {name: F.shiftright("word", PART_BITS * i) for i, name in enumerate(names) if i}
    entries, found = words.select("group", "word", "n").withColumns(parts), None
    for i, name in enumerate(names):
        within, inner = names[i + 1:], f"before_{name}"
        before = Window.partitionBy("group", *within[:1]).orderBy(name).rowsBetween(Window.unboundedPreceding, -1)
        counted = entries.select("*", F.coalesce(F.sum("n").over(before), F.lit(0)).alias(inner)).drop("n")
        found = counted if found is None else _joined(found, counted.select("group", name, inner), ["group", name])
        entries = entries.groupBy("group", *within).agg(F.sum("n").alias("n"))
    return found.select("group", "word", sum(F.col(f"before_{name}") for name in names).alias("start"))


def places(leaves: DataFrame) -> DataFrame:
    """Add ``place``, the number of leaves of its ``group`` before each one, to ``group, key, node, ...``.

    Leaves are in order of ``key`` (a whole number, NULL first).  Those that share a key follow each other by
    ``node``; they are numbered apart, and the words of the bitmap list how many more leaves their keys have.
    """
    keyed = leaves.withColumn("word", F.shiftright("key", 6))
    bit = F.col("key").bitwiseAND(F.lit(63)).cast("int")
    shared = keyed.groupBy("group", "word", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = written(shared.select("group", "word", "key", (F.col("n") - 1).alias("more")), "shared-keys")
    words = keyed.groupBy("group", "word").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("bits"), F.count("*").alias("n"))
    words = written(words, "words")
    index = _joined(words, _starts(words), ["group", "word"])
    if shared.isEmpty():
        index, keyed = index.withColumn("shared", F.array().cast("array<struct<key:bigint,more:bigint>>")), keyed.withColumn("turn", F.lit(0))
    else:
        index = _joined(index, shared.groupBy("group", "word").agg(F.collect_list(F.struct("key", "more")).alias("shared")), ["group", "word"], "left")
        numbered = _joined(keyed, shared.select("group", "key", F.lit(True).alias("again")), ["group", "key"], "left")
        numbered = written(numbered, "numbered")
        again = dense_index(numbered.where("again"), ["group", "key"], ["node"], "turn")
        keyed = numbered.where("again IS NULL").withColumn("turn", F.lit(0).cast("bigint")).unionByName(again).drop("again")
    lower = F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("bigint"), bit))))
    more = F.aggregate(F.filter("shared", lambda s: s["key"] < F.col("key")), F.lit(0).cast("bigint"), lambda n, s: n + s["more"])
    place = F.col("start") + F.col("turn") + F.coalesce(lower, F.lit(0)) + F.coalesce(more, F.lit(0))
    placed = _joined(keyed, index.drop("n"), ["group", "word"])
    return placed.withColumn("place", place).drop("word", "bits", "start", "shared", "turn")


# ---------------------------------------------------------------- the tree


def _next_level(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FAN).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, i * FAN + 1, FAN), ""), 256))


def _levels(items: Column, block: Column) -> Column:
    """The nodes of an array and the levels over them up to its top.

    An array that is all its group has is hashed until one node remains, any other one ``LEVELS`` times.
    """
    alone = (block == 0) & (F.size(items) < WIDTH)

    def up(levels: Column, _: Column) -> Column:
        top = F.element_at(levels, -1)
        return F.when(alone & (F.size(top) == 1), levels).otherwise(F.concat(levels, F.array(_next_level(top))))

    start = F.array(F.transform(items, lambda item: item["node"]))
    return F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), start, up)


def _siblings(levels: Column, place: Column) -> Column:
    """For each level below the top, the nodes hashed together with that over ``place``: those to its left and right."""
    def around(level: Column, height: Column) -> Column:
        at = F.floor(place % WIDTH / F.pow(F.lit(FAN), height)).cast("int")
        first = at - at % FAN
        return F.struct(F.array_join(F.slice(level, first + 1, at - first), "").alias("left"),
                        F.array_join(F.slice(level, at + 2, first + FAN - 1 - at), "").alias("right"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), around)


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Arrays of the nodes ``group, place, node, ...``, then of those arrays' tops, until each group has one array.

    Every table has ``group, block, items, top``.
    """
    tables = []
    while True:
        rest = [c for c in nodes.columns if c not in ("group", "place")]
        arrays = nodes.groupBy("group", F.expr(f"place div {WIDTH}").alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("place", *rest))).alias("items"))
        top = F.get(F.element_at(_levels(F.col("items"), F.col("block")), -1), F.lit(0))
        tables.append(written(arrays.withColumn("top", top), "nodes"))
        if tables[-1].where("block > 0").isEmpty():
            return tables
        nodes = tables[-1].select("group", F.col("block").alias("place"), F.col("top").alias("node"))


def _descend(tables: list[DataFrame], tops: DataFrame, result: Callable[[Column, Column], Column]) -> DataFrame:
    """For each lowest item the struct ``result(item, path)``, where a path is the siblings from the item to the root.

    ``tops`` has the ``path`` of each group's top, and columns that its items inherit.
    """
    inherited = [c for c in tops.columns if c not in ("group", "path")]
    above = tops.withColumn("block", F.lit(0).cast("bigint"))
    for depth in reversed(range(len(tables))):
        def found(levels: Column) -> Column:
            def one(item: Column) -> Column:
                path = F.concat(_siblings(levels, item["place"]), F.col("path"))
                return F.struct(item["place"].alias("block"), path.alias("path")) if depth else _let(path, lambda p: result(item, p))

            return F.transform("items", one)

        joined = _joined(tables[depth], above, ["group", "block"]).drop("top")
        above = joined.select("group", *inherited, F.inline(_let(_levels(F.col("items"), F.col("block")), found)))
    return above


def manifest(leaves: DataFrame) -> DataFrame:
    """The tree over ``group, key, node, claim``: adds ``subroot, root, proof, folded`` to each row.

    ``node`` is a row's digest (see ``row_digest``), ``claim`` the digest of what is to be checked against
    it.  ``subroot`` is the root of the group, ``proof`` the SHA-256 of all siblings from the leaf to the root, left to
    right, and ``folded`` the root that follows from the claim and the siblings: it equals ``root`` if
    the claim is true.  Groups are in order of their names, NULL first.  Repeated rows are leaves of their own.
    """
    def folded(item: Column, path: Column) -> Column:
        proof = F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), "")
        root = F.aggregate(path, item["claim"], lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))
        return F.struct(item["key"].alias("key"), item["node"].alias("node"), F.sha2(proof, 256).alias("proof"), root.alias("folded"))

    tables = _climb(places(leaves))
    subroots = tables[-1].select(F.lit(0).alias("group"), F.col("group").alias("name"), F.col("top").alias("node"))
    groups = _climb(dense_index(subroots, ["group"], ["name"], "place"))
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    root = groups[-1].select("group", F.col("top").alias("root"), nothing.alias("path"))
    tops = _descend(groups, root, lambda item, path: F.struct(item["name"].alias("name"), item["node"].alias("subroot"), path.alias("path")))
    tops = written(tops.select(F.col("name").alias("group"), "subroot", "root", "path"), "subroots")
    return _descend(tables, tops, folded)
