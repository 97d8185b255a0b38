"""Bounded random walks with keyed draws, run as blocks of hop joins.

A walker stands on vertex ``v`` at step ``s``; its next vertex is
pick('hop', v, s; v's out-edges by destination).  Because the draw is keyed by
vertex and step, walkers that meet move together, and the walk of every
walker is fixed by the seed.

The walk is evaluated in blocks.  Each block chains ``block`` hop joins of the
small frontier (one row per live walker) against the hop table, with the
walker's recent path carried in an array, and is then written to the run
folder, which cuts the lineage.  After each block:

* the block's visits are emitted from the path arrays (``posexplode``);
* a walker that has come back to a vertex through a stretch of vertices whose
  out-edges all lead to a single vertex is on a cycle it can never leave; the
  rest of its walk up to ``max_steps`` is generated in closed form instead of
  being walked hop by hop;
* an optional ``stop`` function links the block's visits and ends walkers at
  their first stopping visit (the audit's unconfirmed links).

Finished blocks and the next frontier are written under ``run_dir``; a rerun
with the same folder resumes after the last finished block.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplink.functions.draws import HOP, draw
from snaplink.operators.sampling import FEW_WALKERS, vertex_state

# Steps of a locked walker's closed-form rest expanded by one task.
TAIL_CHUNK = 100_000
# A hop table up to this many rows is broadcast, so a whole block of hops runs in one stage.
BROADCAST_HOP_ROWS = 2_000_000
# Beyond it, the hop table is written partitioned by a hash bucket of ``(src, idx)``, about this many
# rows per bucket, so that dynamic partition pruning reads only the buckets of the walkers' next
# hops.  The frontier is broadcast to each hop's join if it has few enough walkers.
ROWS_PER_HOP_BUCKET = 100_000
MAX_HOP_BUCKETS = 65_536


def bucketed_hop_table(spark: SparkSession, hops: DataFrame, rows: int, run_dir: str) -> tuple[DataFrame, int]:
    """Write the hop table partitioned by ``_hb = pmod(xxhash64(src, idx), n)`` and read it back.

    A hub's edges lie in all buckets, so a walker on it needs no more than any other.  ``_hk`` is a short hash of
    ``(src, idx)``: it fits into one number with the bucket, and Spark looks up one number much faster than three.
    """
    n = max(1, min(MAX_HOP_BUCKETS, rows // ROWS_PER_HOP_BUCKET + 1))
    path = f"{run_dir}/hops-bucketed"
    out = hops.withColumn("_hb", F.pmod(F.xxhash64("src", "idx"), F.lit(n)).cast("int")).withColumn("_hk", F.hash("src", "idx"))
    out.repartition("_hb").sortWithinPartitions("src", "idx").write.mode("errorifexists").partitionBy("_hb").parquet(path)
    return spark.read.parquet(path), n

StopFn = Callable[[DataFrame], DataFrame]


@dataclass
class WalkSpec:
    """How to evaluate walks: hops chained per block and the path window kept per walker."""

    block: int = 8
    window: int = 32


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        reader.close()


def initial_frontier(starts: DataFrame, hops: DataFrame, few: bool = False) -> DataFrame:
    """Frontier rows for ``starts`` ``(run, walker, id, seed, max_steps)`` standing at step 0.

    ``few`` says that there are at most ``FEW_WALKERS`` starts.
    """
    state = vertex_state(hops)
    starts = F.broadcast(starts) if few else starts
    return starts.join(state, "id").select(
        F.col("run").cast("bigint").alias("run"),
        F.col("walker").cast("bigint").alias("walker"),
        F.col("seed").cast("bigint").alias("seed"),
        F.col("max_steps").cast("bigint").alias("max_steps"),
        F.lit(0).cast("bigint").alias("step"),
        F.col("id").alias("v"),
        F.col("degree").alias("deg"),
        F.col("single"),
        F.array(F.col("id")).alias("path"),
        F.array(F.col("single")).alias("singles"),
        F.lit(0).cast("bigint").alias("base"),
        F.lit(-1).cast("bigint").alias("emitted"),
    )


_CARRY = ["run", "walker", "seed", "max_steps"]


def _hop(frontier: DataFrame, hops: DataFrame, walkers: int | None, buckets: int | None = None) -> DataFrame:
    """One hop of every walker.

    ``walkers`` None means the hop table is broadcast.  Otherwise the frontier
    is broadcast; with ``buckets`` the hop table is partitioned by a hash
    bucket of ``(src, idx)`` and the bucket is a join key, so only the buckets
    of the walkers' next hops are read.
    """
    can_move = (F.col("step") < F.col("max_steps")) & (F.col("deg") > 0)
    f = frontier.withColumn(
        "_nidx", F.when(can_move, draw(F.col("seed"), HOP, F.col("v"), F.col("step")) % F.col("deg")).otherwise(F.lit(-1).cast("bigint"))
    )
    cols = [F.col("src").alias("_src"), F.col("idx").alias("_hidx"), "dst", "dst_degree", "dst_single"]
    cond = (F.col("v") == F.col("_src")) & (F.col("_nidx") == F.col("_hidx"))
    if buckets:
        f = f.withColumn("_fb", F.pmod(F.xxhash64("v", "_nidx"), F.lit(buckets)).cast("int")).withColumn("_fk", F.hash("v", "_nidx"))
        h = hops.select(*cols, "_hb", "_hk")
        # plain equalities would become join keys; these only check what the two short keys have found
        same = (F.col("v").bitwiseXOR(F.col("_src")) == 0) & (F.col("_nidx").bitwiseXOR(F.col("_hidx")) == 0)
        cond = (F.col("_fb") == F.col("_hb")) & (F.col("_fk") == F.col("_hk")) & same
    else:
        h = hops.select(*cols)
    if walkers is None:
        h = F.broadcast(h)
    elif walkers <= FEW_WALKERS:
        f = F.broadcast(f)
    j = f.join(h, cond)
    moved = F.col("_nidx") >= 0
    return j.select(
        *_CARRY,
        (F.col("step") + moved.cast("bigint")).alias("step"),
        F.col("dst").alias("v"),
        F.col("dst_degree").alias("deg"),
        F.col("dst_single").alias("single"),
        F.when(moved, F.concat(F.col("path"), F.array(F.col("dst")))).otherwise(F.col("path")).alias("path"),
        F.when(moved, F.concat(F.col("singles"), F.array(F.col("dst_single")))).otherwise(F.col("singles")).alias(
            "singles"
        ),
        "base",
        "emitted",
    )


def _with_cycle(frontier: DataFrame) -> DataFrame:
    """Flag walkers locked on a cycle of single-successor vertices and keep the cycle."""
    first = F.array_position(F.col("path"), F.col("v"))
    length = F.size(F.col("path")) - first
    locked = (
        F.col("single")
        & (F.col("step") < F.col("max_steps"))
        & (length > 0)
        & F.forall(F.slice(F.col("singles"), first.cast("int"), length.cast("int")), lambda s: s)
    )
    return frontier.withColumn("_locked", F.coalesce(locked, F.lit(False))).withColumn(
        "_cycle", F.when(F.col("_locked"), F.slice(F.col("path"), first.cast("int"), length.cast("int")))
    )


def _block_rows(frontier: DataFrame) -> DataFrame:
    """Visits ``(run, walker, step, id)`` of finished blocks, locked walkers' rest included."""
    walked = frontier.select(
        "run", "walker", "base", "emitted", F.posexplode(F.col("path")).alias("_pos", "id")
    ).select("run", "walker", (F.col("base") + F.col("_pos")).alias("step"), "id", "emitted")
    walked = walked.where(F.col("step") > F.col("emitted")).select("run", "walker", "step", "id")
    locked = frontier.where(F.col("_locked") & (F.col("step") < F.col("max_steps")))
    # the rest of a locked walk can be as long as the step cap: cut it into chunks of steps
    # spread over tasks first, then expand each chunk; without a number of tasks the few chunks would be joined into one again
    tasks = int(frontier.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk = F.lit(TAIL_CHUNK).cast("bigint")
    left = F.col("max_steps") - F.col("step")
    chunks = locked.select(
        "run", "walker", "step", "max_steps", "_cycle",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((left - 1) / chunk).cast("bigint"))).alias("_c"),
    ).repartition(tasks, "run", "walker", "_c")
    rest = chunks.select(
        "run",
        "walker",
        "step",
        "_cycle",
        F.explode(F.sequence(F.col("_c") * chunk + 1, F.least((F.col("_c") + 1) * chunk, left))).alias("_k"),
    ).select(
        "run",
        "walker",
        (F.col("step") + F.col("_k")).alias("step"),
        F.element_at(F.col("_cycle"), (F.col("_k") % F.size(F.col("_cycle")) + 1).cast("int")).alias("id"),
    )
    return walked.unionByName(rest)


def _live(end: DataFrame) -> DataFrame:
    return end.where((F.col("step") < F.col("max_steps")) & (F.col("deg") > 0) & ~F.col("_locked"))


def _next_frontier(live: DataFrame, spec: WalkSpec) -> DataFrame:
    n = F.size(F.col("path"))
    keep = F.least(n, F.lit(spec.window))
    return live.select(
        *_CARRY,
        "step",
        "v",
        "deg",
        "single",
        F.slice(F.col("path"), (n - keep + 1).cast("int"), keep.cast("int")).alias("path"),
        F.slice(F.col("singles"), (n - keep + 1).cast("int"), keep.cast("int")).alias("singles"),
        (F.col("base") + n - keep).alias("base"),
        F.col("step").alias("emitted"),
    )


class NoAdaptive:
    """Turn adaptive execution off while chains of short steps run: their joins are planned for good,
    and re-planning them after every stage only adds time."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def __enter__(self):
        self.old = self.spark.conf.get("spark.sql.adaptive.enabled")
        self.spark.conf.set("spark.sql.adaptive.enabled", "false")

    def __exit__(self, *exc):
        self.spark.conf.set("spark.sql.adaptive.enabled", self.old)


def run_walks(
    spark: SparkSession,
    hops: DataFrame,
    starts: DataFrame,
    run_dir: str,
    spec: WalkSpec | None = None,
    stop: StopFn | None = None,
    stop_every: int = 8,
    max_blocks: int | None = None,
) -> DataFrame | None:
    """Walk every start to a dead end or to its ``max_steps``: ``(run, walker, step, id)``.

    ``starts`` holds ``(run, walker, id, seed, max_steps)``: several runs (for
    instance one per seed) walk together and are told apart by ``run``.  Each
    block of ``spec.block`` hops is written to a new folder under ``run_dir``
    and a progress file naming the finished blocks is added after it, so a
    call with the same folder resumes after the last finished block; nothing
    already written is rewritten.  ``max_blocks`` limits the blocks run in one call; the
    result is then None until a later call finishes the walk.

    ``stop``, when given, receives visit rows ``(run, walker, step, id)`` every
    ``stop_every`` blocks and returns them with a boolean ``stop`` column;
    walkers with a stopping visit are not walked further.  This only saves
    work: the caller still cuts each walk after its first stop.
    """
    keys = ["run", "walker"]
    hop_rows = hops.count()
    small_graph = hop_rows <= BROADCAST_HOP_ROWS
    spec = spec or WalkSpec(block=8 if small_graph else 4)
    token = uuid.uuid4().hex[:10]
    buckets = None
    if not small_graph:
        hops, buckets = bucketed_hop_table(spark, hops, hop_rows, f"{run_dir}/tables-{token}")
    state = _last_progress(spark, run_dir) or {"blocks": 0, "done": False, "ends": [], "stopped": []}
    walkers = None if small_graph else starts.count()
    ran = 0
    while not state["done"]:
        if max_blocks is not None and ran >= max_blocks:
            return None
        b = state["blocks"]
        if b == 0:
            frontier = initial_frontier(starts, hops, few=walkers is not None and walkers <= FEW_WALKERS)
        else:
            frontier = _next_frontier(_live(spark.read.parquet(state["ends"][-1])), spec)
            if state["stopped"]:
                frontier = frontier.join(spark.read.parquet(*state["stopped"]), keys, "left_anti")
        end_path = f"{run_dir}/end/{b:06d}-{token}"
        with NoAdaptive(spark):
            f = frontier
            for _ in range(spec.block):
                f = _hop(f, hops, walkers, buckets)
            _with_cycle(f).write.mode("errorifexists").parquet(end_path)
        ends = state["ends"] + [end_path]
        stopped = list(state["stopped"])
        live = _live(spark.read.parquet(end_path))
        if stop is not None and (b + 1) % stop_every == 0:
            recent = spark.read.parquet(*ends[-stop_every:])
            rows = _block_rows(recent.join(live.select(*keys), keys, "left_semi"))
            flagged = stop(rows).where(F.col("stop")).select(*keys).distinct()
            path = f"{run_dir}/stopped/{b:06d}-{token}"
            flagged.write.mode("errorifexists").parquet(path)
            stopped.append(path)
            live = live.join(spark.read.parquet(path), keys, "left_anti")
        remaining = live.limit(1).count()
        state = {"blocks": b + 1, "done": remaining == 0, "ends": ends, "stopped": stopped}
        _write_text(spark, f"{run_dir}/progress/{b + 1:06d}-{token}.json", json.dumps(state))
        ran += 1
    return _block_rows(spark.read.parquet(*state["ends"]))


def _last_progress(spark: SparkSession, run_dir: str) -> dict | None:
    """The progress recorded after the last finished block, if any."""
    fs, p = _fs(spark, f"{run_dir}/progress")
    if not fs.exists(p):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(p) if st.getPath().getName().endswith(".json"))
    if not names:
        return None
    return json.loads(_read_text(spark, f"{run_dir}/progress/{names[-1]}"))


def single_run_starts(starts: DataFrame, seed: int, max_steps: int) -> DataFrame:
    """Starts ``(walker, id)`` of one run, as :func:`run_walks` takes them."""
    return starts.select(
        F.lit(0).cast("bigint").alias("run"), "walker", "id",
        F.lit(int(seed)).cast("bigint").alias("seed"), F.lit(int(max_steps)).cast("bigint").alias("max_steps"),
    )


def random_walks(
    spark: SparkSession,
    hops: DataFrame,
    starts: DataFrame,
    max_steps: int,
    seed: int,
    run_dir: str,
    spec: WalkSpec | None = None,
) -> DataFrame:
    """``(walker, step, id)`` for every step each walker reaches, step 0 at its start."""
    rows = run_walks(spark, hops, single_run_starts(starts, seed, max_steps), run_dir, spec)
    return rows.select("walker", "step", "id")


def truncate_walks(visits: DataFrame, stop_col: str = "stop", keys: list[str] | None = None, few: bool = False) -> DataFrame:
    """Keep each walk up to and including its first row where ``stop_col`` holds.

    Walks are told apart by ``keys`` (default ``run, walker`` when there is a
    ``run`` column, else ``walker``).  ``few`` says that there are at most ``FEW_WALKERS`` walks: then
    their ends are sent to the visits, and a long walk stays spread over tasks.
    """
    keys = keys or (["run", "walker"] if "run" in visits.columns else ["walker"])
    first = visits.where(F.col(stop_col)).groupBy(*keys).agg(F.min("step").alias("_first_stop"))
    kept = visits.join(F.broadcast(first) if few else first, keys, "left")
    return kept.where(F.col("_first_stop").isNull() | (F.col("step") <= F.col("_first_stop"))).drop("_first_stop")


def merge_visits(visits: DataFrame, keep: list[str] | None = None, by: list[str] | None = None) -> DataFrame:
    """One row per ``(step, id)`` (within each ``by`` group): ``walkers`` there, ``first_walker``,
    and the ``keep`` columns, which agree among walkers that met."""
    aggs = [F.count(F.lit(1)).alias("walkers"), F.min("walker").alias("first_walker")]
    aggs += [F.min(c).alias(c) for c in (keep or [])]
    return visits.groupBy(*(by or []), "step", "id").agg(*aggs)


def visited_vertices(visits: DataFrame) -> DataFrame:
    """``(id, first_step, last_step, n_visits)`` over distinct ``(step, id)`` visits."""
    return visits.groupBy("id").agg(
        F.min("step").alias("first_step"), F.max("step").alias("last_step"), F.count(F.lit(1)).alias("n_visits")
    )
