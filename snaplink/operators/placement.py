"""Choice of the places that together stop the most walks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplink.operators.graph_algorithms import _save


# The most visited vertices, among which the next choice is looked for first.
CANDIDATES = 1_000


def _most_visited(visits: DataFrame) -> DataFrame:
    return visits.groupBy("id").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "id")


def place_monitors(spark: SparkSession, visits: DataFrame, most: int, run_dir: str) -> DataFrame:
    """``(rank, id, stopped, total_share)`` of up to ``most`` vertices, chosen one after another.

    ``visits`` has a walker and the id of a vertex where it can be stopped.  Each choice is the vertex that stops most of the
    walkers that are left, the smallest id among equals.  ``stopped`` counts those, ``total_share`` is the share of all
    walkers stopped so far.  It ends early when no walker is left.

    Walks are written once, with their vertices in an array.  A vertex never stops more walkers than it did at first, so
    all vertices are counted again only if none of the ``CANDIDATES`` beats what the others had then.
    """
    walks = _save(spark, visits.groupBy("walker").agg(F.collect_set("id").alias("ids")), f"{run_dir}/attacks")
    total, chosen, stopped = walks.count(), [], 0
    top = _most_visited(walks.select(F.explode("ids").alias("id"))).limit(CANDIDATES + 1).collect()
    others = top.pop()["n"] if len(top) > CANDIDATES else 0
    while len(chosen) < most and stopped < total:
        taken = F.array(*[F.lit(c[1]).cast("bigint") for c in chosen]).cast("array<bigint>")
        left = walks.where(~F.arrays_overlap("ids", taken)).select(F.explode("ids").alias("id"))
        best = _most_visited(left.where(F.col("id").isin([r["id"] for r in top]))).first()
        if best is None or best["n"] <= others:
            best = _most_visited(left).first()
        stopped += best["n"]
        chosen.append((len(chosen) + 1, best["id"], best["n"], stopped / total))
    return spark.createDataFrame(chosen, "rank bigint, id bigint, stopped bigint, total_share double")
