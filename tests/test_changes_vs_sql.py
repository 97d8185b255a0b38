"""Change-feed jobs against their DuckDB check queries."""

import datetime
import os

import pytest
from pyspark.sql import Row

from snaplink.operators import changes as ch
from snaplink.operators import snapshot as snap
from snaplink.operators.ordered import validity_periods
from snaplink.plans import tables
from snaplink.plans import change_reports as C
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck
from tests.walk_model import Model

CASES = {
    "apply_topology_changes": (C.apply_topology_changes_job, C.APPLY_TOPOLOGY_CHANGES_SQL),
    "node_state_as_of": (C.node_state_as_of_job, C.NODE_STATE_AS_OF_SQL),
    "node_history": (C.node_history_job, C.NODE_HISTORY_SQL),
    "apply_edge_changes": (C.apply_edge_changes_job, C.APPLY_EDGE_CHANGES_SQL),
    "late_change_report": (C.late_change_report_job, C.LATE_CHANGE_REPORT_SQL),
    "sensor_quality_report": (C.sensor_quality_report_job, C.SENSOR_QUALITY_REPORT_SQL),
    "edge_churn_by_node": (C.edge_churn_by_node_job, C.EDGE_CHURN_BY_NODE_SQL),
    "sensor_sessions": (C.sensor_sessions_job, C.SENSOR_SESSIONS_SQL),
    "node_change_bursts": (C.node_change_bursts_job, C.NODE_CHANGE_BURSTS_SQL),
    "approx_heavy_changed_nodes": (C.approx_heavy_changed_nodes_job, C.APPROX_HEAVY_CHANGED_NODES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_change_job_matches_sql(spark, name, folder):
    d = os.path.join(data_root(), folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("day, hour", [(1, 0), (2, 7), (5, 23), (9, 0)])
def test_history_at_a_moment_is_the_state_then(spark, odd_dir, day, hour):
    moment = datetime.datetime(2026, 6, day, hour, tzinfo=datetime.timezone.utc)
    current, changes = tables.current(spark, odd_dir), tables.changes(spark, odd_dir)
    history = C.node_history(snap.vertices(current), changes)
    then = f"timestamp_seconds({int(moment.timestamp())})"
    valid = history.where(f"(valid_from IS NULL OR valid_from <= {then}) AND (valid_to IS NULL OR valid_to > {then})")
    state = ch.apply_topology_changes(snap.vertices(current), changes, as_of=moment)
    columns = ["id", "stored_value", "valuable_data"]
    assert sorted(map(repr, valid.select(columns).collect())) == sorted(map(repr, state.select(columns).collect()))


def test_periods_of_a_key_that_spans_many_slices(spark):
    rows = [("hot", i, [None, 1, 1, 2, None, None][i * i % 6]) for i in range(300)] + [("b", 5, 1), ("c", 1, None)]
    want, version = [], 0
    for _, at, state in rows[:300]:
        if want and want[-1][3] is None and state != want[-1][4]:
            want[-1] = (*want[-1][:3], at, want[-1][4])
        if state is not None and (not want or want[-1][3] is not None):
            version += 1
            want.append(("hot", version, at, None, state))
    got = validity_periods(spark.createDataFrame(rows, "k string, at bigint, state int"), "k", "at", "state", partitions=7)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, [*want, ("b", 1, 5, None, 1)]))


def test_changed_nodes_are_relinked_as_in_the_model(spark, sf_dir):
    model = Model(os.path.join(sf_dir, "baseline_snapshot.parquet"), os.path.join(sf_dir, "current_snapshot.parquet"))
    want = []
    for node, value, flagged, changed in duck(sf_dir).execute(C.APPLY_TOPOLOGY_CHANGES_SQL).fetchall():
        if changed:
            model.cur[node] = (value, flagged)
            want.append((node, *model.link(node, 0, 0.999, 42)))
    got = C.relink_changed_nodes_job(spark, sf_dir)
    assert got.columns == ["id", "match_id", "outcome"]
    assert len(want) > 50 and sorted(got.collect(), key=repr) == sorted((Row(id=a, match_id=b, outcome=c) for a, b, c in want), key=repr)
