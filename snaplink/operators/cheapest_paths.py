"""Cheapest routes from one vertex through a graph with edge costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplink.operators.graph_algorithms import _save


def cheapest_costs(spark: SparkSession, edge_costs: DataFrame, source: int, run_dir: str) -> DataFrame:
    """``(id, cost, previous)``: the least cost from ``source`` to every vertex in reach, and the vertex before it.

    ``edge_costs`` has src, dst and a cost of 0 or more; of parallel edges the cheapest counts.  In each round the
    vertices that became cheaper make offers to their neighbours; it ends when no offer is taken.  Only
    offers that are really lower are taken, so the vertices before one another never form a circle.
    """
    links = edge_costs.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.min("cost").alias("step"))
    links = _save(spark, links, f"{run_dir}/links")
    start = spark.range(1).select(F.lit(source).cast("bigint").alias("id"), F.lit(0.0).alias("cost"),
                                  F.lit(None).cast("bigint").alias("previous"), F.lit(True).alias("new"))
    state, done = _save(spark, start, f"{run_dir}/costs-0"), 0
    while not state.where("new").isEmpty():
        ahead = state.where("new").select(F.col("id").alias("src"), F.col("cost").alias("_so_far"))
        offers = links.join(ahead, "src").groupBy(F.col("dst").alias("id")).agg(
            F.min(F.struct((F.col("_so_far") + F.col("step")).alias("cost"), F.col("src").alias("previous"))).alias("offer"))
        taken = F.col("offer").isNotNull() & (F.col("cost").isNull() | (F.col("offer.cost") < F.col("cost")))
        done += 1
        state = _save(spark, state.drop("new").join(offers, "id", "full").select(
            "id", F.when(taken, F.col("offer.cost")).otherwise(F.col("cost")).alias("cost"),
            F.when(taken, F.col("offer.previous")).otherwise(F.col("previous")).alias("previous"), taken.alias("new")), f"{run_dir}/costs-{done}")
    return state.select("id", "cost", "previous")


def trace_paths(spark: SparkSession, steps: DataFrame, run_dir: str) -> DataFrame:
    """``(id, path)`` from ``(id, previous)``: all vertices from the start, whose previous one is NULL, to ``id``.

    Each round puts the path of the vertex before a path's first one in front of it, which doubles the
    length, so the number of rounds is the logarithm of the longest path's.
    """
    start = F.col("s.id").isNotNull()
    first = steps.where("previous IS NULL").select("id")  # the start alone, which many paths lead to
    state = steps.alias("t").join(F.broadcast(first.alias("s")), F.col("t.previous") == F.col("s.id"), "left").select(
        "t.id", F.when(~start, F.col("t.previous")).alias("before"),
        F.when(start, F.array("t.previous", "t.id")).otherwise(F.array("t.id")).alias("path"))
    state, done = _save(spark, state, f"{run_dir}/paths-0"), 0
    while not state.where("before IS NOT NULL").isEmpty():
        front = state.select(F.col("id").alias("_id"), F.col("before").alias("_before"), F.col("path").alias("_front"))
        longer = state.where("before IS NOT NULL").join(front, F.col("before") == F.col("_id")).select(
            "id", F.col("_before").alias("before"), F.concat("_front", "path").alias("path"))
        done += 1
        state = _save(spark, state.where("before IS NULL").unionByName(longer), f"{run_dir}/paths-{done}")
    return state.select("id", "path")
