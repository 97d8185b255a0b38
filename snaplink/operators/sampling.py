"""Keyed sampling: origins, starts, neighbours.

Every choice is ``pick(tag, a, b; list)`` with the keyed draw of
:mod:`snaplink.functions.draws`.  Lists are ordered (vertices by id, out-edges
by destination) and positions come from :func:`dense_index`, so a hub's
out-edges never have to fit in one task or one array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplink.functions.draws import HOP, ORIGIN, START, draw
from snaplink.operators.indexing import dense_index

# Up to this many walkers are sent to the tables they look something up in.  With the path that a walker carries
# (at most 40 vertices) that is about 100 MB.
FEW_WALKERS = 150_000


def hop_table(graph_vertices: DataFrame, edge_df: DataFrame) -> DataFrame:
    """The table every hop joins: ``(src, idx, dst, dst_degree, dst_single)``.

    One row per out-edge with its position ``idx`` among the source's
    out-edges ordered by destination, plus one "stay" row ``idx = -1,
    dst = src`` per graph vertex.  Each row carries the degree of ``dst`` and
    whether all of ``dst``'s out-edges lead to one vertex, so a walker knows
    its next draw's range without a second join.
    """
    stats = edge_df.groupBy("src").agg(
        F.count(F.lit(1)).alias("degree"), (F.min("dst") == F.max("dst")).alias("single")
    )
    largest = stats.agg(F.max("degree")).first()[0] or 0
    vstate = (
        graph_vertices.select("id")
        .join(stats, F.col("id") == F.col("src"), "left")
        .select(
            "id",
            F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"),
            F.coalesce("single", F.lit(False)).alias("single"),
        )
    )
    indexed = dense_index(edge_df.select("src", "dst"), ["src"], ["dst"], largest=largest)
    moves = indexed.join(vstate.withColumnRenamed("id", "dst"), "dst").select(
        "src", "idx", "dst", F.col("degree").alias("dst_degree"), F.col("single").alias("dst_single")
    )
    stays = vstate.select(
        F.col("id").alias("src"),
        F.lit(-1).cast("bigint").alias("idx"),
        F.col("id").alias("dst"),
        F.col("degree").alias("dst_degree"),
        F.col("single").alias("dst_single"),
    )
    return moves.unionByName(stays)


def vertex_state(hops: DataFrame) -> DataFrame:
    """``(id, degree, single)`` from the stay rows of a hop table."""
    return hops.where(F.col("idx") == -1).select(
        F.col("src").alias("id"), F.col("dst_degree").alias("degree"), F.col("dst_single").alias("single")
    )


def few_walkers(runs: DataFrame) -> bool:
    """Whether all runs together have few enough walkers to send them to every task."""
    return (runs.agg(F.sum("walkers")).first()[0] or 0) <= FEW_WALKERS


def sample_origins(vertex_df: DataFrame, runs: DataFrame, tag: str = ORIGIN) -> DataFrame:
    """For each run ``(run, walkers, seed, …)``: ``walkers`` draws with replacement among the
    vertices ordered by id, as ``(run, walker, id)`` plus the run's columns."""
    few = few_walkers(runs)
    total = vertex_df.count()
    ordered = dense_index(vertex_df.select("id").withColumn("_all", F.lit(0)), ["_all"], ["id"], largest=total)
    count = F.col("walkers").cast("bigint")  # a sequence from 1 to 0 would count down
    numbers = F.when(count >= 1, F.sequence(F.lit(1).cast("bigint"), F.greatest(count, F.lit(1).cast("bigint"))))
    walkers = runs.withColumn("walker", F.explode(numbers))
    if total == 0:
        return walkers.withColumn("id", F.lit(None).cast("bigint")).limit(0)
    walkers = walkers.withColumn("_idx", draw(F.col("seed"), tag, F.col("walker"), F.lit(0)) % F.lit(total))
    walkers = F.broadcast(walkers) if few else walkers
    return walkers.join(ordered.select(F.col("idx").alias("_idx"), "id"), "_idx").drop("_idx")


def one_run(spark, n: int, seed: int, max_steps: int = 0, threshold: float = 0.0) -> DataFrame:
    """A runs table with a single run 0."""
    return spark.createDataFrame(
        [(0, int(n), int(seed), int(max_steps), float(threshold))],
        "run bigint, walkers bigint, seed bigint, max_steps bigint, threshold double",
    )


def sample_vertices(vertex_df: DataFrame, n: int, seed: int, tag: str = ORIGIN) -> DataFrame:
    """Exactly ``n`` draws with replacement: ``(walker, id)`` for walker 1..n, by id order."""
    return sample_origins(vertex_df, one_run(vertex_df.sparkSession, n, seed), tag).select("walker", "id")


def sample_neighbor(
    rows: DataFrame, hops: DataFrame, seed: int, tag: str, a: str, b, vertex_col: str = "id", out_col: str = "dst",
    few: bool = False,
) -> DataFrame:
    """Add ``degree`` and ``out_col`` = pick(tag, a, b; out-edges of ``vertex_col`` by dst).

    Parallel edges add weight.  At a dead end the pick is NULL.  ``b`` is a
    column name or a constant.  ``few`` says that ``rows`` are at most ``FEW_WALKERS``: then they are sent
    to the hop table, which is scanned where it lies, and only what they ask for is joined.
    """
    b_col = F.col(b) if isinstance(b, str) else F.lit(b)
    def asked_for(table: DataFrame, asking: DataFrame, keys: list[str]) -> DataFrame:
        return table.join(F.broadcast(asking.select(*keys).distinct()), keys, "left_semi") if few else table

    state = asked_for(vertex_state(hops).withColumnRenamed("id", vertex_col), rows, [vertex_col])
    with_deg = rows.join(state.select(vertex_col, "degree"), vertex_col, "left").withColumn(
        "degree", F.coalesce("degree", F.lit(0)).cast("bigint")
    )
    with_deg = with_deg.withColumn(
        "_idx", F.when(F.col("degree") > 0, draw(seed, tag, F.col(a), b_col) % F.col("degree"))
    )
    targets = hops.where(F.col("idx") >= 0).select(
        F.col("src").alias(vertex_col), F.col("idx").alias("_idx"), F.col("dst").alias(out_col)
    )
    keys = [vertex_col, "_idx"]
    return with_deg.join(asked_for(targets, with_deg, keys), keys, "left").drop("_idx")


def sample_starts_runs(vertex_df: DataFrame, hops: DataFrame, runs: DataFrame) -> DataFrame:
    """Starts of every run: ``(run, walker, origin, id, …run columns)``; the start is a uniform
    out-edge target of a uniform origin, or the origin itself at a dead end."""
    origins = sample_origins(vertex_df, runs).withColumnRenamed("id", "origin")
    picked = sample_neighbor(origins, hops, F.col("seed"), START, "walker", 0, vertex_col="origin", out_col="_start",
                             few=few_walkers(runs))
    return picked.withColumn("id", F.coalesce("_start", "origin")).drop("_start", "degree")


def sample_starts(vertex_df: DataFrame, hops: DataFrame, n: int, seed: int) -> DataFrame:
    """``(walker, origin, id)``: a uniform origin, then a uniform out-edge of it, else the origin."""
    runs = one_run(vertex_df.sparkSession, n, seed)
    return sample_starts_runs(vertex_df, hops, runs).select("walker", "origin", "id")


def advance_frontier(frontier: DataFrame, hops: DataFrame, seed: int, few: bool = False) -> DataFrame:
    """Move each ``(walker, step, id)`` one hop along pick('hop', id, step); dead ends drop out.

    For ``few`` see :func:`sample_neighbor`.
    """
    moved = sample_neighbor(frontier, hops, seed, HOP, "id", "step", vertex_col="id", out_col="_next", few=few)
    return moved.where(F.col("_next").isNotNull()).select(
        "walker", (F.col("step") + 1).alias("step"), F.col("_next").alias("id")
    )
