"""Jobs built on the keyed walks: samples, walks, the audit and its reports.

Defaults follow the shipped audit settings: threshold 0.999, 100 walkers,
seed 42 and a step cap of twice the current vertex count.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplink.functions.draws import HOP
from snaplink.operators import snapshot as snap
from snaplink.operators.graph_algorithms import _save, reachable
from snaplink.operators.linkage import OUTCOMES, link_visits
from snaplink.operators.placement import place_monitors
from snaplink.operators.sampling import (
    hop_table,
    sample_neighbor,
    sample_starts,
    sample_starts_runs,
    sample_vertices,
)
from snaplink.operators.walks import WalkSpec, random_walks, run_walks, visited_vertices
from snaplink.plans import tables
from snaplink.plans.oracle import draw as _draw
from snaplink.plans.oracle import edges_cte as _edges_cte
from snaplink.plans.oracle import graph_cte as _graph_cte
from snaplink.plans.oracle import vertices_cte as _vertices_cte
from snaplink.plans.audit import (
    DEFAULT_SEED,
    DEFAULT_THRESHOLD,
    DEFAULT_WALKERS,
    Graph,
    audit_runs,
    audit_walks,
    merged_audit,
    resolve_max_steps,
)
from snaplink.session import work_dir
from snaplink.sources import sinks


def _current_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph.from_components(tables.current(spark, data_dir))


def _base_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap.vertices(tables.baseline(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)


# ---------------------------------------------------------------- sampling


def sample_vertices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_vertices(snap.vertices(tables.current(spark, data_dir)), DEFAULT_WALKERS, DEFAULT_SEED)


def sample_neighbor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _current_graph(spark, data_dir)
    picked = sample_neighbor(g.vertices.select("id"), g.hops, DEFAULT_SEED, HOP, "id", 0)
    return picked.select("id", "degree", "dst")


def sample_starts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _current_graph(spark, data_dir)
    return sample_starts(g.vertices, g.hops, DEFAULT_WALKERS, DEFAULT_SEED)


def mark_starts(graph_vertices: DataFrame, starts: DataFrame) -> DataFrame:
    """Each graph vertex with ``is_start`` and ``walkers`` (walkers starting there)."""
    counts = starts.groupBy("id").agg(F.count(F.lit(1)).alias("walkers"))
    out = graph_vertices.select("id").join(counts, "id", "left").fillna(0, ["walkers"])
    return out.select("id", (F.col("walkers") > 0).alias("is_start"), F.col("walkers").cast("bigint"))


def mark_starts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _current_graph(spark, data_dir)
    return mark_starts(g.graph_vertices, sample_starts(g.vertices, g.hops, DEFAULT_WALKERS, DEFAULT_SEED))


def advance_frontier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from snaplink.operators.sampling import advance_frontier

    g = _current_graph(spark, data_dir)
    starts = sample_starts(g.vertices, g.hops, DEFAULT_WALKERS, DEFAULT_SEED).select(
        "walker", F.lit(0).cast("bigint").alias("step"), "id"
    )
    return advance_frontier(starts, g.hops, DEFAULT_SEED, few=True)


# ---------------------------------------------------------------- walks without linkage


def random_walks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _current_graph(spark, data_dir)
    steps = resolve_max_steps(g, None, 2)
    starts = sample_starts(g.vertices, g.hops, DEFAULT_WALKERS, DEFAULT_SEED).select("walker", "id")
    return random_walks(spark, g.hops, starts, steps, DEFAULT_SEED, work_dir(spark, "random-walks"))


def walk_visit_share(spark: SparkSession, graph: Graph, walkers: int, max_steps: int, seed: int) -> DataFrame:
    """``(id, visits, share)``: each vertex's share of all walker-step rows of many walks."""
    from snaplink.operators.sampling import one_run

    runs = one_run(spark, walkers, seed, max_steps)
    starts = sample_starts_runs(graph.vertices, graph.hops, runs).select("run", "walker", "id", "seed", "max_steps")
    rows = run_walks(spark, graph.hops, starts, work_dir(spark, "visit-share"), WalkSpec(block=8))
    counts = rows.groupBy("id").agg(F.count(F.lit(1)).alias("visits"))
    total = rows.agg(F.count(F.lit(1)).alias("_total"))
    return _share(counts, total)


def _share(counts: DataFrame, total: DataFrame) -> DataFrame:
    t = total.withColumn("_one", F.lit(1))
    j = counts.withColumn("_one", F.lit(1)).join(F.broadcast(t), "_one").drop("_one")
    return j.select("id", "visits", (F.col("visits") / F.col("_total")).alias("share"))


def walk_visit_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return walk_visit_share(spark, _current_graph(spark, data_dir), 10_000, 200, DEFAULT_SEED)


# ---------------------------------------------------------------- the audit and its views


def audit_rows(spark: SparkSession, data_dir: str, max_steps: int | None = None, run_dir: str | None = None,
               max_blocks: int | None = None):
    """Per-walker linked and cut visit rows of the default audit over a data folder."""
    baseline, current = tables.baseline(spark, data_dir), tables.current(spark, data_dir)
    snap.require_valid(baseline, "baseline")
    snap.require_valid(current, "current")
    g = Graph.from_components(current)
    steps = resolve_max_steps(g, max_steps, 2)
    return audit_walks(spark, _base_vertices(spark, data_dir), g, DEFAULT_THRESHOLD, DEFAULT_WALKERS, steps,
                       DEFAULT_SEED, run_dir, max_blocks=max_blocks), steps


def walk_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = audit_rows(spark, data_dir)
    return merged_audit(rows)


def truncate_walks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = audit_rows(spark, data_dir)
    return rows.select("walker", "step", "id", "outcome")


def merge_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from snaplink.operators.walks import merge_visits

    rows, _ = audit_rows(spark, data_dir)
    return merge_visits(rows, keep=["outcome"]).select("step", "id", "walkers", "first_walker", "outcome")


def visited_vertices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return visited_vertices(walk_audit_job(spark, data_dir))


def outcome_counts(visits: DataFrame) -> DataFrame:
    """``(outcome, visits, vertices)`` for all four outcomes, zeros included."""
    spark = visits.sparkSession
    names = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    counted = visits.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("id").alias("vertices")
    )
    return names.join(counted, "outcome", "left").fillna(0, ["visits", "vertices"])


def outcome_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcome_counts(walk_audit_job(spark, data_dir))


def audit_by_step(visits: DataFrame) -> DataFrame:
    return visits.groupBy("step").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(F.col("outcome") == "confirmed").cast("bigint").alias("confirmed"),
        F.count_if(F.col("outcome") == "unconfirmed").cast("bigint").alias("unconfirmed"),
    )


def audit_by_step_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_by_step(walk_audit_job(spark, data_dir))


def summary_counts(visits: DataFrame) -> DataFrame:
    """One row ``(confirmed, unconfirmed)`` of visit rows; zeros when none."""
    return visits.agg(
        F.count_if(F.col("outcome") == "confirmed").cast("bigint").alias("confirmed"),
        F.count_if(F.col("outcome") == "unconfirmed").cast("bigint").alias("unconfirmed"),
    )


def walk_audit_summary_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    counts = summary_counts(walk_audit_job(spark, data_dir)).persist()
    sinks.write_summary(spark, counts, path or work_dir(spark, "summary") + ".yaml")
    return counts


def write_summary_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    rows, _ = audit_rows(spark, data_dir, max_steps=10)
    counts = summary_counts(merged_audit(rows))
    return sinks.write_summary(spark, counts, path or work_dir(spark, "summary") + ".yaml")


def walk_paths(rows: DataFrame, starts: DataFrame) -> DataFrame:
    """Per walker: ``(walker, origin, path, length, confirmed, ended_by)``."""
    per = rows.groupBy("walker").agg(
        F.sort_array(F.collect_list(F.struct("step", "id"))).alias("_visits"),
        F.count_if(F.col("outcome") == "confirmed").cast("bigint").alias("confirmed"),
        F.max_by("outcome", "step").alias("_last_outcome"),
        F.max("step").alias("_last_step"),
        F.first("max_steps").alias("_max_steps"),
    )
    ended = (
        F.when(F.col("_last_outcome") == "unconfirmed", "unconfirmed")
        .when(F.col("_last_step") >= F.col("_max_steps"), "max_steps")
        .otherwise("dead_end")
    )
    out = per.join(starts.select("walker", "origin"), "walker")
    return out.select(
        "walker",
        "origin",
        F.transform("_visits", lambda v: v["id"]).alias("path"),
        F.size("_visits").cast("bigint").alias("length"),
        "confirmed",
        ended.alias("ended_by"),
    )


def walk_paths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _current_graph(spark, data_dir)
    steps = resolve_max_steps(g, None, 2)
    rows = audit_walks(spark, _base_vertices(spark, data_dir), g, max_steps=steps).withColumn(
        "max_steps", F.lit(steps).cast("bigint")
    )
    starts = sample_starts(g.vertices, g.hops, DEFAULT_WALKERS, DEFAULT_SEED)
    return walk_paths(rows, starts)


def resume_walk_audit_job(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                          blocks_per_call: int = 3) -> DataFrame:
    """The audit run in short calls of a few blocks each, every call resuming the last one."""
    run_dir = run_dir or work_dir(spark, "resumable-audit")
    baseline, current = tables.baseline(spark, data_dir), tables.current(spark, data_dir)
    snap.require_valid(baseline, "baseline")
    snap.require_valid(current, "current")
    graph, base_v = Graph.from_components(current), _base_vertices(spark, data_dir)  # once for all calls
    steps, rows = resolve_max_steps(graph, None, 2), None
    while rows is None:
        rows = audit_walks(spark, base_v, graph, max_steps=steps, run_dir=run_dir, max_blocks=blocks_per_call)
    graph.release()
    base_v.unpersist()
    return merged_audit(rows)


# ---------------------------------------------------------------- several audits at once


def runs_from_settings(settings: DataFrame, n_vertices: int) -> DataFrame:
    """Audit runs ``(run, walkers, seed, max_steps, threshold)`` from the settings table."""
    return settings.select(
        F.col("setting_id").alias("run"),
        F.col("walkers").cast("bigint").alias("walkers"),
        "seed",
        F.coalesce(F.col("max_steps").cast("bigint"), F.col("visit_multiple").cast("bigint") * F.lit(n_vertices)).alias(
            "max_steps"
        ),
        "threshold",
    )


def counts_by_run(visits: DataFrame) -> DataFrame:
    return visits.groupBy("run").agg(
        F.count(F.lit(1)).alias("visits"),
        *[F.count_if(F.col("outcome") == o).cast("bigint").alias(o) for o in ["confirmed", "unconfirmed", "no_match",
                                                                              "not_flagged"]],
    )


def audit_settings_sweep(spark: SparkSession, baseline_v: DataFrame, graph: Graph, settings: DataFrame) -> DataFrame:
    """One audit per setting, all walked together: counts per ``setting_id``."""
    n = graph.vertices.count()
    runs = runs_from_settings(settings, n)
    rows = audit_runs(spark, baseline_v, graph, runs)
    counts = counts_by_run(merged_audit(rows, by=["run"]))
    out = runs.select("run", "max_steps").join(counts, "run", "left").fillna(
        0, ["visits", "confirmed", "unconfirmed", "no_match", "not_flagged"]
    )
    return out.select(F.col("run").alias("setting_id"), "max_steps", "visits", "confirmed", "unconfirmed", "no_match",
                      "not_flagged")


def audit_settings_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base_v, graph = _base_vertices(spark, data_dir), _current_graph(spark, data_dir)
    sweep = audit_settings_sweep(spark, base_v, graph, tables.settings(spark, data_dir))
    graph.release()
    base_v.unpersist()
    return sweep


def record_audit_results_job(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Run the sweep and upsert one row per setting into a results table keyed by setting_id."""
    table_dir = table_dir or work_dir(spark, "audit-results")
    sweep = audit_settings_sweep_job(spark, data_dir).select("setting_id", "max_steps", "visits", "confirmed",
                                                             "unconfirmed")
    return sinks.upsert_by_key(spark, sweep, table_dir, "setting_id")


def audit_seed_spread_job(spark: SparkSession, data_dir: str, seeds: int = 32, max_steps: int = 50) -> DataFrame:
    g = _current_graph(spark, data_dir)
    runs = spark.range(1, seeds + 1).select(
        F.col("id").alias("run"), F.lit(DEFAULT_WALKERS).cast("bigint").alias("walkers"), F.col("id").alias("seed"),
        F.lit(max_steps).cast("bigint").alias("max_steps"), F.lit(DEFAULT_THRESHOLD).alias("threshold"),
    )
    rows = audit_runs(spark, _base_vertices(spark, data_dir), g, runs)
    counts = counts_by_run(merged_audit(rows, by=["run"]))
    out = runs.select("run").join(counts, "run", "left").fillna(0, ["visits", "confirmed", "unconfirmed"])
    return out.select(F.col("run").alias("seed"), "visits", "confirmed", "unconfirmed")


def self_audit_control_job(spark: SparkSession, data_dir: str) -> DataFrame:
    baseline = tables.baseline(spark, data_dir)
    snap.require_valid(baseline, "baseline")
    g = Graph.from_components(baseline)
    steps = resolve_max_steps(g, None, 2)
    rows = audit_walks(spark, g.vertices, g, max_steps=steps)
    visits = merged_audit(rows)
    return visits.agg(
        F.count(F.lit(1)).alias("visits"),
        *[F.count_if(F.col("outcome") == o).cast("bigint").alias(o) for o in ["confirmed", "unconfirmed", "not_flagged",
                                                                              "no_match"]],
        F.count_if(F.col("match_id") == F.col("id")).cast("bigint").alias("self_links"),
    )


# ---------------------------------------------------------------- DuckDB checks of the sampling jobs


_SAMPLING_CTE = f"""{_vertices_cte('current_snapshot', 'v')}, {_edges_cte('current_snapshot', 'e')},
vi AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS i, count(*) OVER () AS n FROM v),
ei AS (SELECT src, dst, row_number() OVER (PARTITION BY src ORDER BY dst) - 1 AS i,
              count(*) OVER (PARTITION BY src) AS deg FROM e),
deg AS (SELECT DISTINCT src, deg FROM ei),
w AS (SELECT range AS walker FROM range(1, 101)),
origins AS (SELECT w.walker, vi.id AS origin FROM w JOIN vi ON vi.i = {_draw('42', 'origin', 'w.walker', '0')} % vi.n),
starts AS (SELECT o.walker, o.origin, coalesce(ei.dst, o.origin) AS id
           FROM origins o LEFT JOIN deg ON deg.src = o.origin
           LEFT JOIN ei ON ei.src = o.origin AND ei.i = {_draw('42', 'start', 'o.walker', '0')} % deg.deg)"""

SAMPLE_VERTICES_SQL = f"WITH {_SAMPLING_CTE} SELECT walker, origin AS id FROM origins"

SAMPLE_NEIGHBOR_SQL = f"""WITH {_SAMPLING_CTE}
SELECT v.id, coalesce(deg.deg, 0) AS degree, ei.dst
FROM v LEFT JOIN deg ON deg.src = v.id
LEFT JOIN ei ON ei.src = v.id AND ei.i = {_draw('42', 'hop', 'v.id', '0')} % deg.deg"""

SAMPLE_STARTS_SQL = f"WITH {_SAMPLING_CTE} SELECT walker, origin, id FROM starts"

MARK_STARTS_SQL = f"""WITH {_SAMPLING_CTE}, {_graph_cte('v', 'e', 'g')},
c AS (SELECT id, count(*) AS n FROM starts GROUP BY id)
SELECT g.id, coalesce(c.n, 0) > 0 AS is_start, coalesce(c.n, 0) AS walkers FROM g LEFT JOIN c ON g.id = c.id"""

ADVANCE_FRONTIER_SQL = f"""WITH {_SAMPLING_CTE}
SELECT s.walker, CAST(1 AS BIGINT) AS step, ei.dst AS id
FROM starts s JOIN deg ON deg.src = s.id
JOIN ei ON ei.src = s.id AND ei.i = {_draw('42', 'hop', 's.id', '0')} % deg.deg"""


# ---------------------------------------------------------------- DuckDB checks of the walk jobs
# Walks as recursive CTEs with the step cap of twice the current vertex count; the audit links each
# visit inside the recursion so a walk stops after its first unconfirmed visit.

_BASE_CTE = _vertices_cte("baseline_snapshot", "bv")

_LINK_CTE = f"""{_BASE_CTE},
pairs AS (SELECT c.id, b.id AS match_id, b.stored_value AS match_value, b.valuable_data AS match_flagged
          FROM v c JOIN bv b ON c.stored_value IS NOT NULL AND NOT isnan(c.stored_value) AND NOT isinf(c.stored_value)
            AND b.stored_value IS NOT NULL AND NOT isnan(b.stored_value) AND NOT isinf(b.stored_value)
            AND 1e0 - abs(b.stored_value - c.stored_value) > 999e-3),
mi AS (SELECT id, match_id, match_flagged, row_number() OVER (PARTITION BY id ORDER BY match_value, match_id) - 1 AS i,
              count(*) OVER (PARTITION BY id) AS n FROM pairs)"""

_CAP = "(SELECT 2 * count(*) FROM v)"

RANDOM_WALKS_SQL = f"""WITH RECURSIVE {_SAMPLING_CTE},
walk(walker, step, id) AS (
  SELECT walker, CAST(0 AS BIGINT), id FROM starts
  UNION ALL
  SELECT w.walker, w.step + 1, ei.dst FROM walk w JOIN deg ON deg.src = w.id
  JOIN ei ON ei.src = w.id AND ei.i = {_draw('42', 'hop', 'w.id', 'w.step')} % deg.deg
  WHERE w.step < {_CAP})
SELECT walker, step, id FROM walk"""

_AUDIT_CTE = f"""{_SAMPLING_CTE}, {_LINK_CTE},
walk(walker, step, id, match_id, outcome) AS (
  SELECT s.walker, CAST(0 AS BIGINT), s.id, mi.match_id,
         CASE WHEN mi.match_id IS NULL THEN 'no_match' WHEN NOT vv.valuable_data THEN 'not_flagged'
              WHEN mi.match_flagged THEN 'confirmed' ELSE 'unconfirmed' END
  FROM starts s LEFT JOIN v vv ON vv.id = s.id
  LEFT JOIN (SELECT DISTINCT id, n FROM mi) mn ON mn.id = s.id
  LEFT JOIN mi ON mi.id = s.id AND mi.i = {_draw('42', 'match', 's.id', '0')} % mn.n
  UNION ALL
  SELECT w.walker, w.step + 1, ei.dst, mi.match_id,
         CASE WHEN mi.match_id IS NULL THEN 'no_match' WHEN NOT vv.valuable_data THEN 'not_flagged'
              WHEN mi.match_flagged THEN 'confirmed' ELSE 'unconfirmed' END
  FROM walk w JOIN deg ON deg.src = w.id
  JOIN ei ON ei.src = w.id AND ei.i = {_draw('42', 'hop', 'w.id', 'w.step')} % deg.deg
  LEFT JOIN v vv ON vv.id = ei.dst
  LEFT JOIN (SELECT DISTINCT id, n FROM mi) mn ON mn.id = ei.dst
  LEFT JOIN mi ON mi.id = ei.dst AND mi.i = {_draw('42', 'match', 'ei.dst', 'w.step + 1')} % mn.n
  WHERE w.step < {_CAP} AND w.outcome <> 'unconfirmed'),
visits AS (SELECT DISTINCT step, id, match_id, outcome FROM walk)"""

WALK_AUDIT_SQL = f"WITH RECURSIVE {_AUDIT_CTE} SELECT step, id, match_id, outcome FROM visits"

TRUNCATE_WALKS_SQL = f"WITH RECURSIVE {_AUDIT_CTE} SELECT walker, step, id, outcome FROM walk"

MERGE_VISITS_SQL = f"""WITH RECURSIVE {_AUDIT_CTE}
SELECT step, id, count(*) AS walkers, min(walker) AS first_walker, min(outcome) AS outcome FROM walk GROUP BY step, id"""

VISITED_VERTICES_SQL = f"""WITH RECURSIVE {_AUDIT_CTE}
SELECT id, min(step) AS first_step, max(step) AS last_step, count(*) AS n_visits FROM visits GROUP BY id"""

OUTCOME_COUNTS_SQL = f"""WITH RECURSIVE {_AUDIT_CTE},
names(outcome) AS (VALUES ('no_match'), ('not_flagged'), ('confirmed'), ('unconfirmed'))
SELECT names.outcome, count(visits.id) AS visits, count(DISTINCT visits.id) AS vertices
FROM names LEFT JOIN visits ON visits.outcome = names.outcome GROUP BY names.outcome"""

AUDIT_BY_STEP_SQL = f"""WITH RECURSIVE {_AUDIT_CTE}
SELECT step, count(*) AS visits, count(*) FILTER (WHERE outcome = 'confirmed') AS confirmed,
       count(*) FILTER (WHERE outcome = 'unconfirmed') AS unconfirmed FROM visits GROUP BY step"""

WALK_AUDIT_SUMMARY_SQL = f"""WITH RECURSIVE {_AUDIT_CTE}
SELECT count(*) FILTER (WHERE outcome = 'confirmed') AS confirmed,
       count(*) FILTER (WHERE outcome = 'unconfirmed') AS unconfirmed FROM visits"""


# ---------------------------------------------------------------- monitors

MONITORS = 20


def attack_visits(spark: SparkSession, graph: Graph, baseline_vertices: DataFrame, threshold: float, walkers: int,
                  max_steps: int, seed: int, run_dir: str) -> DataFrame:
    """``(walker, step, id)`` of the audit's walks that reach a confirmed visit, up to and including the first one.

    A flagged vertex with a match settles a walk, as its visit is either confirmed or unconfirmed.  So
    walks need no edges out of such vertices, nor out of vertices that lead to none, where a walk would go on to its step cap.
    """
    flagged = graph.vertices.where("valuable_data").select("id", F.lit(0).cast("bigint").alias("step"))
    settling = link_visits(flagged, graph.vertices, baseline_vertices, threshold, seed).where("match_id IS NOT NULL").select("id")
    settling = _save(spark, settling, f"{run_dir}/settling")
    backwards = graph.edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    leading = reachable(spark, backwards, settling, f"{run_dir}/leading").join(settling, "id", "left_anti")
    hops = hop_table(graph.graph_vertices, graph.edges.join(leading.withColumnRenamed("id", "src"), "src", "left_semi"))
    starts = sample_starts(graph.vertices, graph.hops, walkers, seed).select("walker", "id")
    hops.persist()
    rows = _save(spark, random_walks(spark, hops, starts, max_steps, seed, f"{run_dir}/walks"), f"{run_dir}/visits")
    hops.unpersist()
    settled = link_visits(rows.join(settling, "id", "left_semi"), graph.vertices, baseline_vertices, threshold, seed)
    return rows.join(settled.where("outcome = 'confirmed'").select("walker"), "walker", "left_semi")


def monitor_placement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 hosts whose monitors would stop most attacks, among as many walks as there are hosts.

    An attack is a walk with a confirmed visit; a monitor stops it when the walk comes by no later than that visit.
    """
    graph = _current_graph(spark, data_dir)
    hosts, run_dir = graph.vertices.count(), work_dir(spark, "monitors")
    visits = attack_visits(spark, graph, _base_vertices(spark, data_dir), DEFAULT_THRESHOLD, hosts, 2 * hosts, DEFAULT_SEED, run_dir)
    found = place_monitors(spark, visits, MONITORS, run_dir)
    graph.release()
    return found
