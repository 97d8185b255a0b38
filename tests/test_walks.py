"""Sampling and walk jobs against DuckDB (sampling) and the step-by-step model (walks)."""

import collections
import os

import pytest

from snaplink.operators import walks
from snaplink.operators.sampling import sample_starts
from snaplink.plans import tables
from snaplink.plans import walk_reports as W
from snaplink.plans.audit import Graph
from snaplink.session import work_dir
from tests.compare import assert_same_rows
from tests.conftest import duck
from tests.walk_model import Model

SAMPLING = {
    "sample_vertices": (W.sample_vertices_job, W.SAMPLE_VERTICES_SQL),
    "sample_neighbor": (W.sample_neighbor_job, W.SAMPLE_NEIGHBOR_SQL),
    "sample_starts": (W.sample_starts_job, W.SAMPLE_STARTS_SQL),
    "mark_starts": (W.mark_starts_job, W.MARK_STARTS_SQL),
    "advance_frontier": (W.advance_frontier_job, W.ADVANCE_FRONTIER_SQL),
}


@pytest.mark.parametrize("name", sorted(SAMPLING))
def test_sampling_matches_sql(spark, sf_dir, name):
    job, sql = SAMPLING[name]
    assert_same_rows(job(spark, sf_dir), duck(sf_dir), sql)


@pytest.fixture(scope="module")
def model(sf_dir):
    return Model(os.path.join(sf_dir, "baseline_snapshot.parquet"), os.path.join(sf_dir, "current_snapshot.parquet"))


def test_random_walks_match_model(spark, sf_dir, model):
    got = sorted(tuple(r) for r in W.random_walks_job(spark, sf_dir).collect())
    want = []
    for w, _, s in model.starts(100, 42):
        want += [(w, step, v) for step, v in model.walk(s, 2 * len(model.cur), 42)]
    assert got == sorted(want)


def test_audit_views_match_model(spark, sf_dir, model):
    per_walker = model.audit()
    rows = [(w, s, v, o) for w, (_, rs) in per_walker.items() for (s, v, _, o) in rs]
    assert sorted(tuple(r) for r in W.truncate_walks_job(spark, sf_dir).collect()) == sorted(rows)
    merged = collections.defaultdict(list)
    for w, s, v, o in rows:
        merged[(s, v)].append((w, o))
    want = sorted((s, v, len(ws), min(w for w, _ in ws), ws[0][1]) for (s, v), ws in merged.items())
    assert sorted(tuple(r) for r in W.merge_visits_job(spark, sf_dir).collect()) == want
    audit = sorted(tuple(r) for r in W.walk_audit_job(spark, sf_dir).collect())
    want_audit = sorted({(s, v, m, o) for _, rs in per_walker.values() for (s, v, m, o) in rs})
    assert audit == want_audit
    counts = {r["outcome"]: (r["visits"], r["vertices"]) for r in W.outcome_counts_job(spark, sf_dir).collect()}
    for o in ["no_match", "not_flagged", "confirmed", "unconfirmed"]:
        vs = [x for x in want_audit if x[3] == o]
        assert counts[o] == (len(vs), len({x[1] for x in vs}))


def test_sweep_matches_model(spark, sf_dir, model):
    import duckdb

    settings = duckdb.sql(f"SELECT * FROM '{sf_dir}/audit_settings.parquet'").fetchall()
    got = {r["setting_id"]: tuple(r)[1:] for r in W.audit_settings_sweep_job(spark, sf_dir).collect()}
    for sid, _, t, walkers, mult, max_steps, seed in settings:
        steps = max_steps if max_steps is not None else mult * len(model.cur)
        per = model.audit(threshold=t, walkers=walkers, max_steps=steps, seed=seed)
        visits = {(s, v, o) for _, rs in per.values() for (s, v, _, o) in rs}
        c = collections.Counter(o for _, _, o in visits)
        assert got[sid] == (steps, len(visits), c["confirmed"], c["unconfirmed"], c["no_match"], c["not_flagged"]), sid


def test_resumed_audit_equals_uninterrupted(spark, sf_dir):
    import tempfile

    run_dir = tempfile.mkdtemp(prefix="resume-")
    # stop after every block and start again from the same folder
    resumed = sorted(tuple(r) for r in W.resume_walk_audit_job(spark, sf_dir, run_dir, blocks_per_call=1).collect())
    assert resumed == sorted(tuple(r) for r in W.walk_audit_job(spark, sf_dir).collect())


def test_visit_share_matches_model(spark, sf_dir, model):
    got = {r["id"]: (r["visits"], r["share"]) for r in W.walk_visit_share_job(spark, sf_dir).collect()}
    counts = collections.Counter()
    for _, _, s in model.starts(10_000, 42):
        for _, v in model.walk(s, 200, 42):
            counts[v] += 1
    total = sum(counts.values())
    assert {k: v[0] for k, v in got.items()} == dict(counts)
    for k, (_, share) in got.items():
        assert abs(share - counts[k] / total) < 1e-12


def test_large_graph_path_gives_the_same_walks(spark, sf_dir, model, monkeypatch):
    small = sorted(tuple(r) for r in W.random_walks_job(spark, sf_dir).collect())
    monkeypatch.setattr(walks, "BROADCAST_HOP_ROWS", 0)
    monkeypatch.setattr(walks, "ROWS_PER_HOP_BUCKET", 50)
    large = sorted(tuple(r) for r in W.random_walks_job(spark, sf_dir).collect())
    assert large == small


def test_bucketed_hops_are_pruned_at_run_time(spark, sf_dir):
    g = Graph.from_components(tables.current(spark, sf_dir))
    hops, n = walks.bucketed_hop_table(spark, g.hops, g.hops.count() * 10, work_dir(spark, "hops-test"))
    starts = walks.single_run_starts(sample_starts(g.vertices, g.hops, 100, 42).select("walker", "id"), 42, 10)
    plan = walks._hop(walks.initial_frontier(starts, g.hops), hops, 100, n)._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan.lower()
    assert "HashedRelationBroadcastMode(List((shiftleft" in plan  # both keys are looked up as one number


def test_a_hub_lies_in_many_buckets(spark, sf_dir):
    g = Graph.from_components(tables.current(spark, sf_dir))
    hops, n = walks.bucketed_hop_table(spark, g.hops, 12 * walks.ROWS_PER_HOP_BUCKET, work_dir(spark, "hops-test"))
    assert n == 13
    sizes = [r["count"] for r in hops.where("src = 1").groupBy("_hb").count().collect()]
    assert len(sizes) == n and max(sizes) < 3 * sum(sizes) / n


def test_few_walkers_are_sent_to_the_hop_table(spark, sf_dir):
    g = Graph.from_components(tables.current(spark, sf_dir))
    path = work_dir(spark, "hops-test")
    g.hops.write.parquet(path)
    starts = sample_starts(g.vertices, spark.read.parquet(path), 100, 42)
    plan = starts._jdf.queryExecution().executedPlan().toString().split("\n")
    scans = [i for i, line in enumerate(plan) if "FileScan parquet" in line and "dst" in line]
    assert len(scans) >= 2
    for i in scans:  # the first thing above each scan, filters apart, is a join with the broadcast walkers
        above = next(line for line in reversed(plan[:i]) if not any(x in line for x in ("Project", "Filter", "ColumnarToRow", "FileScan")))
        assert "BroadcastHashJoin" in above and "LeftSemi" in above


def test_locked_walk_rest_in_small_chunks(spark, monkeypatch):
    from tests.conftest import data_root

    from snaplink.operators import walks

    folder = os.path.join(data_root(), "sf0.01")
    m = Model(os.path.join(folder, "baseline_snapshot.parquet"), os.path.join(folder, "current_snapshot.parquet"))
    want = []
    for w, _, s in m.starts(100, 42):
        want += [(w, step, v) for step, v in m.walk(s, 2 * len(m.cur), 42)]
    cap = 2 * len(m.cur)
    assert any(step == cap for _, step, _ in want)  # a walker is locked on a cycle up to the cap
    monkeypatch.setattr(walks, "TAIL_CHUNK", 7)
    assert sorted(tuple(r) for r in W.random_walks_job(spark, folder).collect()) == sorted(want)


def test_self_audit_matches_model(spark, sf_dir):
    base = os.path.join(sf_dir, "baseline_snapshot.parquet")
    m = Model(base, base)
    per = m.audit()
    visits = {(s, v, mid, o) for _, rs in per.values() for (s, v, mid, o) in rs}
    c = collections.Counter(o for *_, o in visits)
    row = W.self_audit_control_job(spark, sf_dir).first()
    assert tuple(row) == (len(visits), c["confirmed"], c["unconfirmed"], c["not_flagged"], c["no_match"],
                          sum(1 for s, v, mid, o in visits if mid == v))


def test_seed_spread_matches_model(spark, sf_dir, model):
    got = {r["seed"]: tuple(r)[1:] for r in W.audit_seed_spread_job(spark, sf_dir).collect()}
    assert sorted(got) == list(range(1, 33))
    for seed in [1, 7, 32]:
        per = model.audit(max_steps=50, seed=seed)
        visits = {(s, v, o) for _, rs in per.values() for (s, v, _, o) in rs}
        c = collections.Counter(o for *_, o in visits)
        assert got[seed] == (len(visits), c["confirmed"], c["unconfirmed"]), seed


def test_recorded_results_replace_rows_on_rerun(spark, sf_dir):
    import tempfile

    table = os.path.join(tempfile.mkdtemp(prefix="results-"), "audit")
    first = sorted(tuple(r) for r in W.record_audit_results_job(spark, sf_dir, table).collect())
    again = sorted(tuple(r) for r in W.record_audit_results_job(spark, sf_dir, table).collect())
    assert first == again and len(again) == 8


def test_audit_after_changes_matches_model_on_merged_snapshot(spark, sf_dir):
    import tempfile

    from snaplink.plans import change_reports as C
    from snaplink.sources import sinks

    target = os.path.join(tempfile.mkdtemp(prefix="next-"), "snapshot")
    C.write_next_snapshot_job(spark, sf_dir, target)
    m = Model(os.path.join(sf_dir, "baseline_snapshot.parquet"), sinks.current_version(spark, target))
    per = m.audit()
    visits = {(s, v, o) for _, rs in per.values() for (s, v, _, o) in rs}
    c = collections.Counter(o for *_, o in visits)
    row = C.audit_after_changes_job(spark, sf_dir).first()
    assert tuple(row) == (len(visits), c["confirmed"], c["unconfirmed"], c["not_flagged"], c["no_match"])


def test_walk_paths_match_model(spark, sf_dir, model):
    cap, want = 2 * len(model.cur), []
    for walker, (origin, rows) in model.audit().items():
        last_step, _, _, last = rows[-1]
        ended = "unconfirmed" if last == "unconfirmed" else "max_steps" if last_step == cap else "dead_end"
        want.append((walker, origin, [v for _, v, _, _ in rows], len(rows), sum(r[3] == "confirmed" for r in rows), ended))
    got = W.walk_paths_job(spark, sf_dir)
    assert got.columns == ["walker", "origin", "path", "length", "confirmed", "ended_by"]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_rest_of_a_locked_walk_is_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(walks, "TAIL_CHUNK", 10)
    end = spark.createDataFrame([(0, 1, 0, 0, -1, 500, [7], [7, 8], True)], "run bigint, walker bigint, step bigint, base bigint, emitted bigint, "
                                "max_steps bigint, path array<bigint>, _cycle array<bigint>, _locked boolean")
    rows = walks._block_rows(end).selectExpr("step", "id", "spark_partition_id() AS task").collect()
    assert sorted((r["step"], r["id"]) for r in rows) == [(k, 7 + k % 2) for k in range(501)]
    assert len({r["task"] for r in rows}) > 4
