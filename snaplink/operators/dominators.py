"""Dominator tree of a directed graph: which vertices lie on every path from a root.

The breadth-first tree comes first.  All dominators of a vertex lie on its path in that tree, so they are
a set of depths, held as bits.  A vertex is dominated by what dominates all its predecessors, so each round
takes the bitwise AND over them, cut off where the predecessors' tree paths part (above that, equal
depths mean equal vertices).  The sets only shrink; when none does, they are exact.

A round is one join of the edges with a small row per vertex and a map-side combined aggregate.  There are
about as many rounds as hops from the root to the farthest vertex, and a vertex holds that many bits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplink.operators.graph_algorithms import _save

WORD = 64


def search_tree(spark: SparkSession, links: DataFrame, root: int, run_dir: str) -> DataFrame:
    """``(id, path)`` of every vertex within reach: a shortest path from ``root`` in the tree of such paths."""
    start = spark.range(1).select(F.lit(root).cast("bigint").alias("id"))
    folders = [f"{run_dir}/reached-0"]
    level = _save(spark, start.select("id", F.array("id").alias("path")), folders[0])
    while not level.isEmpty():
        seen = spark.read.parquet(*folders).select("id")
        step = links.join(level.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(F.min("path").alias("path"))
        step = step.join(seen, "id", "left_anti").select("id", F.concat("path", F.array("id")).alias("path"))
        folders.append(f"{run_dir}/reached-{len(folders)}")
        level = _save(spark, step, folders[-1])
    return spark.read.parquet(*folders)


def _shared_length(a: str, b: str) -> Column:
    """How many first elements two arrays have in common."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differs == 0, F.size(a)).otherwise(differs - 1).cast("int")


def _bit(depth: Column, word: int) -> Column:
    """The bit of a depth in the given word, 0 if it lies in another."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(depth, F.lit(WORD)).cast("int"))
    return F.when(F.floor(depth / WORD) == word, bit).otherwise(F.lit(0).cast("bigint"))


def _bits_below(depth: Column, word: int) -> Column:
    """All bits of the given word for depths less than ``depth``."""
    inside = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("bigint"), (depth - word * WORD).cast("int")))
    return F.when(depth >= (word + 1) * WORD, F.lit(-1)).when(depth <= word * WORD, F.lit(0)).otherwise(inside).cast("bigint")


def dominator_tree(spark: SparkSession, edge_df: DataFrame, root: int, run_dir: str) -> DataFrame:
    """``(id, parent, level)`` of every vertex that ``root`` reaches, itself left out.

    ``parent`` is the last other vertex on all paths to ``id``; ``level`` counts the steps up to the root.
    """
    links = edge_df.where((F.col("src") != F.col("dst")) & (F.col("dst") != F.lit(root))).select("src", "dst").distinct()
    links = _save(spark, links, f"{run_dir}/links")
    tree = search_tree(spark, links, root, run_dir)
    depth = F.size("path") - 1
    words = range(tree.agg(F.max(depth)).first()[0] // WORD + 1)
    sets = [f"set{w}" for w in words]

    ends = links.join(tree.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(
        F.min("path").alias("_least"), F.max("path").alias("_most"))
    shared = ends.select("id", _shared_length("_least", "_most").alias("shared"))
    state = tree.select("id", depth.alias("depth")).join(shared, "id", "left").fillna(0, ["shared"])
    state = _save(spark, state.select("*", *[_bits_below(F.col("depth") + 1, w).alias(s) for w, s in zip(words, sets)]), f"{run_dir}/sets-0")
    done = 0
    while True:
        common = links.join(state.select(F.col("id").alias("src"), *sets), "src").groupBy(F.col("dst").alias("id")).agg(
            *[F.bit_and(s).alias(f"_{s}") for s in sets])
        new = [F.coalesce(F.col(f"_{s}").bitwiseAND(_bits_below(F.col("shared"), w)), F.lit(0)).bitwiseOR(_bit(F.col("depth"), w)).alias(s)
               for w, s in zip(words, sets)]
        changed = reduce(Column.__or__, [n != F.col(s) for n, s in zip(new, sets)])
        done += 1
        state = _save(spark, state.join(common, "id", "left").select("id", "depth", "shared", *new, changed.alias("changed")), f"{run_dir}/sets-{done}")
        if state.where("changed").isEmpty():
            break
    held = reduce(Column.__add__, [F.bit_count(s) for s in sets])

    def dominates(d: Column) -> Column:
        return reduce(Column.__or__, [F.col(s).bitwiseAND(_bit(d, w)) != 0 for w, s in zip(words, sets)])

    above = F.element_at(F.filter(F.sequence(F.lit(0), F.col("depth") - 1), dominates), -1)
    return state.where("depth > 0").select("id", above.alias("at"), (held - 1).cast("int").alias("level")).join(tree, "id").select(
        "id", F.get("path", F.col("at")).alias("parent"), "level")


def cut_off_counts(spark: SparkSession, tree: DataFrame, flagged: DataFrame, run_dir: str) -> DataFrame:
    """``(id, cut_off, flagged_cut_off)``: how many vertices, and flagged ones, lie below each one in the tree.

    Counts are handed up level by level, so no vertex is listed with everything above it.
    """
    marked = tree.join(flagged.select("id", F.lit(1).cast("bigint").alias("flag")), "id", "left").fillna(0, ["flag"])
    marked = _save(spark, marked, f"{run_dir}/tree")
    level = marked.agg(F.max("level")).first()[0] or 0
    below = spark.createDataFrame([], "id bigint, cut_off bigint, flagged_cut_off bigint")
    folders = []
    while level > 1:
        here = marked.where(F.col("level") == level).join(below, "id", "left").fillna(0, ["cut_off", "flagged_cut_off"])
        level -= 1
        folders.append(f"{run_dir}/below-{level}")
        below = _save(spark, here.groupBy(F.col("parent").alias("id")).agg(
            F.sum(F.col("cut_off") + 1).alias("cut_off"), F.sum(F.col("flagged_cut_off") + F.col("flag")).alias("flagged_cut_off")), folders[-1])
    return spark.read.parquet(*folders) if folders else below
