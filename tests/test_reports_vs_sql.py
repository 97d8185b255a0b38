"""Each report job against its DuckDB check query, on the small tables and on the odd ones."""

import pytest

from snaplink.operators.repair import repaired_records
from snaplink.plans import linkage_reports as L
from snaplink.plans import snapshot_reports as S
from snaplink.schema import COMPONENT_SCHEMA
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = {
    "validate_snapshot": (S.validate_snapshot_job, S.VALIDATE_SNAPSHOT_SQL),
    "split_components": (S.split_components_job, S.SPLIT_COMPONENTS_SQL),
    "project_vertices": (S.project_vertices_job, S.PROJECT_VERTICES_SQL),
    "project_edges": (S.project_edges_job, S.PROJECT_EDGES_SQL),
    "flagged_vertices": (S.flagged_vertices_job, S.FLAGGED_VERTICES_SQL),
    "build_graph": (S.build_graph_job, S.BUILD_GRAPH_SQL),
    "out_neighbors": (S.out_neighbors_job, S.OUT_NEIGHBORS_SQL),
    "step_budget": (S.step_budget_job, S.STEP_BUDGET_SQL),
    "settings_validation": (S.settings_validation_job, S.SETTINGS_VALIDATION_SQL),
    "value_similarity": (S.value_similarity_job, S.VALUE_SIMILARITY_SQL),
    "lookup_vertices": (S.lookup_vertices_job, S.LOOKUP_VERTICES_SQL),
    "snapshot_diff": (S.snapshot_diff_job, S.SNAPSHOT_DIFF_SQL),
    "edge_diff": (S.edge_diff_job, S.EDGE_DIFF_SQL),
    "value_drift_summary": (S.value_drift_summary_job, S.VALUE_DRIFT_SUMMARY_SQL),
    "degree_distribution": (S.degree_distribution_job, S.DEGREE_DISTRIBUTION_SQL),
    "dangling_edges": (S.dangling_edges_job, S.DANGLING_EDGES_SQL),
    "duplicate_node_conflicts": (S.duplicate_node_conflicts_job, S.DUPLICATE_NODE_CONFLICTS_SQL),
    "snapshot_profile": (S.snapshot_profile_job, S.SNAPSHOT_PROFILE_SQL),
    "endpoint_copy_check": (S.endpoint_copy_check_job, S.ENDPOINT_COPY_CHECK_SQL),
    "quarantine_components": (S.quarantine_components_job, S.QUARANTINE_COMPONENTS_SQL),
    "load_snapshot": (S.load_snapshot_job, S.LOAD_SNAPSHOT_SQL),
    "repair_snapshot": (S.repair_snapshot_job, S.REPAIR_SNAPSHOT_SQL),
    "similarity_join": (L.similarity_join_job, L.SIMILARITY_JOIN_SQL),
    "mark_known_flagged": (L.mark_known_flagged_job, L.MARK_KNOWN_FLAGGED_SQL),
    "sample_match": (L.sample_match_job, L.SAMPLE_MATCH_SQL),
    "classify_links": (L.classify_links_job, L.CLASSIFY_LINKS_SQL),
    "single_step_linkage": (L.single_step_linkage_job, L.SINGLE_STEP_LINKAGE_SQL),
    "expected_outcomes": (L.expected_outcomes_job, L.EXPECTED_OUTCOMES_SQL),
    "reidentification_risk": (L.reidentification_risk_job, L.REIDENTIFICATION_RISK_SQL),
    "identity_linkage_quality": (L.identity_linkage_quality_job, L.IDENTITY_LINKAGE_QUALITY_SQL),
    "lookalike_candidates": (L.lookalike_candidates_job, L.LOOKALIKE_CANDIDATES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, sf_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf_dir), duck(sf_dir), sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), sql)


def test_repair_prefers_confirmed_rows_and_restores_missing_hosts(spark):
    """Hosts made up for the test: two rows for host 1, none for host 2, and copies that name another host."""
    def node(i, value, flag=None):
        return (i, None, None, None, None, None, None, None, value, flag)

    def edge(start, end, start_copy, end_copy, cost):
        return ("edge", *[None] * 11, start_copy, end_copy, start, end, None, cost)

    nothing = (None,) * 7
    rows = [("node", *node(1, 5.0), *nothing), ("node", *node(1, 3.0), *nothing), ("node", *node(3, 1.0, True), *nothing)]
    rows += [edge(1, 2, node(1, 5.0), node(2, 7.0, True), 0.1)] * 2 + [edge(1, 2, node(None, 5.0), node(2, 8.0), 0.2), edge(2, 3, node(2, 8.0), node(4, 1.0), 0.3)]
    got = repaired_records(spark.createDataFrame(rows, COMPONENT_SCHEMA)).select("id", "stored_value", "valuable_data", "copies", "restored")
    assert sorted(map(tuple, got.collect())) == [(1, 5.0, None, 2, False), (2, 8.0, None, 2, True), (3, 1.0, True, 0, False)]
