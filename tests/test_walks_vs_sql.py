"""Walk jobs against recursive DuckDB queries."""

import os

import pytest

from snaplink.plans import walk_reports as W
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck

CASES = {
    "random_walks": (W.random_walks_job, W.RANDOM_WALKS_SQL),
    "walk_audit": (W.walk_audit_job, W.WALK_AUDIT_SQL),
    "truncate_walks": (W.truncate_walks_job, W.TRUNCATE_WALKS_SQL),
    "merge_visits": (W.merge_visits_job, W.MERGE_VISITS_SQL),
    "visited_vertices": (W.visited_vertices_job, W.VISITED_VERTICES_SQL),
    "outcome_counts": (W.outcome_counts_job, W.OUTCOME_COUNTS_SQL),
    "audit_by_step": (W.audit_by_step_job, W.AUDIT_BY_STEP_SQL),
    "walk_audit_summary": (W.walk_audit_summary_job, W.WALK_AUDIT_SUMMARY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_walk_job_matches_sql(spark, sf_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf_dir), duck(sf_dir), sql)


def test_audit_matches_sql_with_a_locked_walker(spark):
    folder = os.path.join(data_root(), "sf0.01")
    assert_same_rows(W.walk_audit_job(spark, folder), duck(folder), W.WALK_AUDIT_SQL)
