"""The walk audit: random walks over the current snapshot, linked to the baseline.

Walkers start at sampled hosts of the current snapshot and walk its edges with
keyed draws.  Every visit ``(step, vertex)`` is linked to one uniformly picked
baseline host with a similar stored value and labelled:

* ``no_match``: no similar baseline host (or the vertex is undeclared);
* ``not_flagged``: the visited host is not flagged;
* ``confirmed``: the picked baseline host is flagged;
* ``unconfirmed``: it is not; this ends the walk.

Walkers on the same vertex at the same step make one visit.  The counts of
confirmed and unconfirmed visits are the audit's result.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplink.operators.linkage import link_visits_by_threshold
from snaplink.operators.sampling import few_walkers, hop_table, one_run, sample_starts_runs
from snaplink.operators.snapshot import build_graph, edges, require_valid, vertices
from snaplink.operators.walks import WalkSpec, merge_visits, run_walks, truncate_walks
from snaplink.session import work_dir

DEFAULT_THRESHOLD = 0.999
DEFAULT_WALKERS = 100
DEFAULT_VISIT_MULTIPLE = 2
DEFAULT_SEED = 42


@dataclass
class Graph:
    """A cleaned snapshot: vertices, edges, the graph vertex set and the hop table."""

    vertices: DataFrame
    edges: DataFrame
    graph_vertices: DataFrame
    hops: DataFrame

    @classmethod
    def from_components(cls, components: DataFrame, cache: bool = True) -> "Graph":
        v = vertices(components)
        e = edges(components)
        if cache:
            v = v.persist(StorageLevel.MEMORY_AND_DISK)
            e = e.persist(StorageLevel.MEMORY_AND_DISK)
        gv = build_graph(v, e)
        h = hop_table(gv, e)
        if cache:
            h = h.persist(StorageLevel.MEMORY_AND_DISK)
        return cls(v, e, gv, h)

    def release(self) -> None:
        """Give up cached tables, once nothing that is still to be computed reads them."""
        for table in (self.hops, self.edges, self.vertices):
            table.unpersist()

    @classmethod
    def from_tables(cls, vertex_df: DataFrame, edge_df: DataFrame) -> "Graph":
        v = vertex_df.persist(StorageLevel.MEMORY_AND_DISK)
        e = edge_df.persist(StorageLevel.MEMORY_AND_DISK)
        gv = build_graph(v, e)
        return cls(v, e, gv, hop_table(gv, e).persist(StorageLevel.MEMORY_AND_DISK))


def resolve_max_steps(graph: Graph, max_steps: int | None, visit_multiple: int) -> int:
    """The explicit cap, or the budget: declared vertices times ``visit_multiple``."""
    if max_steps is not None:
        return int(max_steps)
    return int(graph.vertices.count()) * int(visit_multiple)


def audit_runs(
    spark: SparkSession,
    baseline_vertices: DataFrame,
    graph: Graph,
    runs: DataFrame,
    run_dir: str | None = None,
    spec: WalkSpec | None = None,
    max_blocks: int | None = None,
) -> DataFrame | None:
    """Linked visits of several audits at once: ``(run, walker, step, id, match_id, outcome, …)``.

    ``runs`` holds ``(run, walkers, seed, max_steps, threshold)``, one row per
    audit; it is a small parameter table.  All runs walk the same graph
    together; each walk is cut after its first unconfirmed visit.  Returns
    None when ``max_blocks`` paused the walk (call again with the same
    ``run_dir`` to go on).
    """
    run_dir = run_dir or work_dir(spark, "walk-audit")
    runs = runs.select("run", "walkers", "seed", "max_steps", "threshold").persist()
    thresholds = [r[0] for r in runs.select("threshold").distinct().collect()]
    few = few_walkers(runs)
    starts = sample_starts_runs(graph.vertices, graph.hops, runs).select("run", "walker", "id", "seed", "max_steps").persist()
    params = F.broadcast(runs.select("run", "seed", "threshold"))

    def link(rows: DataFrame) -> DataFrame:
        rows = rows.join(params, "run")
        out = link_visits_by_threshold(rows, graph.vertices, baseline_vertices, thresholds, F.col("seed"))
        return out.withColumn("stop", F.col("outcome") == "unconfirmed")

    walked = run_walks(spark, graph.hops, starts, run_dir, spec, stop=link, max_blocks=max_blocks)
    starts.unpersist()
    if walked is None:
        return None
    # link every visit once into a table of its own; cutting and merging then read that table
    linked_path = f"{run_dir}/linked-{uuid.uuid4().hex[:10]}"
    link(walked).write.mode("errorifexists").parquet(linked_path)
    runs.unpersist()
    return truncate_walks(spark.read.parquet(linked_path), few=few)


def audit_walks(
    spark: SparkSession,
    baseline_vertices: DataFrame,
    graph: Graph,
    threshold: float = DEFAULT_THRESHOLD,
    walkers: int = DEFAULT_WALKERS,
    max_steps: int = 0,
    seed: int = DEFAULT_SEED,
    run_dir: str | None = None,
    spec: WalkSpec | None = None,
    max_blocks: int | None = None,
) -> DataFrame | None:
    """Per-walker linked visits ``(walker, step, id, match_id, outcome, …)`` of one audit."""
    runs = one_run(spark, walkers, seed, max_steps, threshold)
    rows = audit_runs(spark, baseline_vertices, graph, runs, run_dir, spec, max_blocks)
    return None if rows is None else rows.drop("run")


def merged_audit(walk_rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One row per distinct visit ``([by…,] step, id, match_id, outcome)``."""
    merged = merge_visits(walk_rows, keep=["match_id", "outcome"], by=by)
    return merged.select(*(by or []), "step", "id", "match_id", "outcome")


def walk_audit(
    spark: SparkSession,
    baseline: DataFrame,
    current: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    walkers: int = DEFAULT_WALKERS,
    max_steps: int | None = None,
    visit_multiple: int = DEFAULT_VISIT_MULTIPLE,
    seed: int = DEFAULT_SEED,
    run_dir: str | None = None,
    spec: WalkSpec | None = None,
) -> DataFrame:
    """The walk audit of ``current`` against ``baseline`` (component tables).

    Both snapshots are validated first: one without node rows raises
    :class:`snaplink.operators.snapshot.InvalidSnapshot`.  ``max_steps``
    defaults to ``visit_multiple`` times the current vertex count.
    """
    require_valid(baseline, "baseline")
    require_valid(current, "current")
    base_v = vertices(baseline).persist(StorageLevel.MEMORY_AND_DISK)
    graph = Graph.from_components(current)
    steps = resolve_max_steps(graph, max_steps, visit_multiple)
    rows = audit_walks(spark, base_v, graph, threshold, walkers, steps, seed, run_dir, spec)  # written by then
    graph.release()
    base_v.unpersist()
    return merged_audit(rows)
