"""Streaming jobs: final results equal the batch merge, also across a restart."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from snaplink.operators import snapshot as snap
from snaplink.plans import change_reports as C
from snaplink.plans import tables
from snaplink.streaming import changes as S
from tests.compare import assert_same_rows, normalise
from tests.conftest import data_root, duck


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def feed_parts(folder):
    """The feed cut into six files in arrival order, as a sensor pipeline would deliver it."""
    t = pq.read_table(os.path.join(folder, "topology_changes.parquet"))
    t = t.take(pc.sort_indices(t, sort_keys=[("received_ts", "ascending")]))
    out = tempfile.mkdtemp(prefix="feed-parts-")
    step = (t.num_rows + 5) // 6
    paths = []
    for i in range(6):
        p = os.path.join(out, f"part-{i:02d}.parquet")
        pq.write_table(t.slice(i * step, step), p)
        paths.append(p)
    return out, paths


def _rows(df):
    return normalise(tuple(r) for r in df.collect())


def test_stream_jobs_match_sql(spark, folder):
    con = duck(folder)
    assert_same_rows(S.dedup_change_stream_job(spark, folder), con, S.DEDUP_CHANGE_STREAM_SQL)
    assert_same_rows(S.change_counts_by_hour_job(spark, folder), con, S.CHANGE_COUNTS_BY_HOUR_SQL)
    assert_same_rows(S.stream_lookalike_alerts_job(spark, folder), con, S.STREAM_LOOKALIKE_ALERTS_SQL)


def test_restart_neither_loses_nor_reapplies(spark, folder, feed_parts):
    src_all, paths = feed_parts
    live = tempfile.mkdtemp(prefix="feed-live-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    # first run sees the first three files, one per micro-batch
    for p in paths[:3]:
        os.link(p, os.path.join(live, os.path.basename(p)))
    v = snap.vertices(tables.current(spark, folder))
    e = snap.edges(tables.current(spark, folder))
    base_v = snap.vertices(tables.baseline(spark, folder))
    runs = {
        "dedup": lambda: S.dedup_change_stream(spark, live, f"{work}/dedup", f"{work}/ck-dedup", files_per_batch=1),
        "hourly": lambda: S.change_counts_by_hour(spark, live, f"{work}/hourly", f"{work}/ck-hourly", files_per_batch=1),
        "nodes": lambda: S.stream_topology_changes(spark, v, live, f"{work}/nodes", f"{work}/ck-nodes", files_per_batch=1),
        "edges": lambda: S.stream_edge_changes(spark, e, live, f"{work}/edges", f"{work}/ck-edges", files_per_batch=1),
        "alerts": lambda: S.stream_lookalike_alerts(spark, base_v, live, f"{work}/alerts", f"{work}/ck-alerts",
                                                    files_per_batch=1),
    }
    for run in runs.values():
        run()
    # the rest arrives; every job restarts from its checkpoint
    for p in paths[3:]:
        os.link(p, os.path.join(live, os.path.basename(p)))
    final = {name: run() for name, run in runs.items()}
    con = duck(folder)
    assert_same_rows(final["dedup"], con, S.DEDUP_CHANGE_STREAM_SQL)
    assert_same_rows(final["hourly"], con, S.CHANGE_COUNTS_BY_HOUR_SQL)
    assert_same_rows(final["alerts"], con, S.STREAM_LOOKALIKE_ALERTS_SQL)
    assert _rows(final["nodes"]) == _rows(C.node_state_as_of_job(spark, folder).limit(0).unionByName(
        C.apply_topology_changes_job(spark, folder).select("id", "stored_value", "valuable_data")))
    assert _rows(final["edges"]) == _rows(C.apply_edge_changes_job(spark, folder))


def test_streamed_state_matches_sql(spark, folder):
    con = duck(folder)
    assert_same_rows(S.stream_topology_changes_job(spark, folder), con, S.STREAM_TOPOLOGY_CHANGES_SQL)
    assert_same_rows(S.stream_edge_changes_job(spark, folder), con, S.STREAM_EDGE_CHANGES_SQL)
