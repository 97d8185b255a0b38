"""When each vertex can first be reached while links come and go."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplink.operators.graph_algorithms import _save
from snaplink.operators.ordered import running_totals, validity_periods

ALWAYS = -(1 << 62)  # the moment at which the links of the snapshot begin, in microseconds


def link_periods(edge_df: DataFrame, edge_changes: DataFrame) -> DataFrame:
    """``(src, dst, from, to)``: the longest periods in which a link exists, ``to`` being NULL for one that lasts.

    ``edge_df`` has a row per copy of a link in the snapshot, which comes before all changes.
    ``edge_changes`` has src, dst, ``at`` in microseconds and ``step``, 1 for a copy more and -1 for one less.
    A link exists while its copies add up to more than 0; sums below 0 are remembered.
    """
    counted = edge_df.select("src", "dst", F.lit(ALWAYS).alias("at"), F.lit(1).alias("step")).unionByName(edge_changes)
    counted = counted.where("src <> dst AND at IS NOT NULL").select(F.struct("src", "dst").alias("link"), "at", "step")
    copies = running_totals(counted, "link", "at", "step")
    states = copies.select("link", "at", F.when(F.col("total") > 0, True).alias("exists"))
    return validity_periods(states, "link", "at", "exists").select("link.src", "link.dst", "from", "to")


def earliest_arrivals(spark: SparkSession, periods: DataFrame, source: int, run_dir: str) -> DataFrame:
    """``(id, at, previous)``: the first moment at which ``source`` can have reached each vertex, and the vertex before it.

    Links are followed without delay, and a vertex once reached stays so.  In each round the
    vertices that are reached earlier than was known make offers over their links: now, or when the link begins.
    Only earlier offers are taken, so the vertices before one another always lead back to ``source``.
    """
    periods = _save(spark, periods, f"{run_dir}/periods")
    start = spark.range(1).select(F.lit(source).cast("bigint").alias("id"), F.lit(ALWAYS).alias("at"),
                                  F.lit(None).cast("bigint").alias("previous"), F.lit(True).alias("new"))
    state, done = _save(spark, start, f"{run_dir}/arrivals-0"), 0
    while not state.where("new").isEmpty():
        ahead = state.where("new").select(F.col("id").alias("src"), F.col("at").alias("_held"))
        offers = periods.join(ahead, "src").where(F.col("to").isNull() | (F.col("_held") < F.col("to"))).groupBy(F.col("dst").alias("id")).agg(
            F.min(F.struct(F.greatest("_held", "from").alias("at"), F.col("src").alias("previous"))).alias("offer"))
        taken = F.col("offer").isNotNull() & (F.col("at").isNull() | (F.col("offer.at") < F.col("at")))
        done += 1
        state = _save(spark, state.drop("new").join(offers, "id", "full").select(
            "id", F.when(taken, F.col("offer.at")).otherwise(F.col("at")).alias("at"),
            F.when(taken, F.col("offer.previous")).otherwise(F.col("previous")).alias("previous"), taken.alias("new")), f"{run_dir}/arrivals-{done}")
    return state.select("id", "at", "previous")
