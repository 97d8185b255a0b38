"""Approximate reports stay within their stated error bounds of the exact answers."""

import os

import pytest

from snaplink.plans import change_reports as C
from snaplink.plans import linkage_reports as L
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_threshold_sensitivity_matches_sql(spark, folder):
    assert_same_rows(L.threshold_sensitivity_job(spark, folder), duck(folder), L.THRESHOLD_SENSITIVITY_SQL)


def test_value_quantiles_rank_error(spark, folder):
    con = duck(folder)
    got = L.approx_value_quantiles_job(spark, folder).collect()
    assert len(got) == 14
    for r in got:
        table = "baseline_snapshot" if r["snapshot"] == "baseline" else "current_snapshot"
        vals = sorted(x[0] for x in con.execute(f"""
            SELECT stored_value FROM (SELECT id, stored_value, row_number() OVER (PARTITION BY id ORDER BY
              stored_value ASC NULLS LAST, valuable_data ASC NULLS LAST) rn FROM {table}
              WHERE kind = 'node' AND id IS NOT NULL) WHERE rn = 1 AND NOT isnan(stored_value)
              AND NOT isinf(stored_value)""").fetchall())
        n = len(vals)
        lo = sum(v < r["value"] for v in vals)
        hi = sum(v <= r["value"] for v in vals)
        target = r["q"] * n
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1, r


def test_lag_quantiles_rank_error(spark, folder):
    con = duck(folder)
    got = C.change_lag_quantiles_job(spark, folder).collect()
    for r in got:
        cond = ("op_norm IN ('node_upsert','node_delete','edge_add','edge_remove') AND op_norm = '%s'" % r["op"]
                if r["op"] != "invalid" else
                "(op_norm IS NULL OR op_norm NOT IN ('node_upsert','node_delete','edge_add','edge_remove'))")
        vals = sorted(x[0] for x in con.execute(f"""
            SELECT (epoch_us(received_ts) - epoch_us(event_ts)) / 1e6 FROM (
              SELECT DISTINCT ON (change_id) *, lower(trim(op)) AS op_norm FROM topology_changes) WHERE {cond}""").fetchall())
        n = len(vals)
        for q, col in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            lo = sum(v < r[col] - 1e-6 for v in vals)
            hi = sum(v <= r[col] + 1e-6 for v in vals)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (r, q)


def test_distinct_changed_nodes_error(spark, folder):
    con = duck(folder)
    exact = dict(con.execute("""
        WITH dc AS (SELECT DISTINCT ON (change_id) *, lower(trim(op)) AS op_norm FROM topology_changes),
        t AS (SELECT event_ts, node_id AS n FROM dc WHERE op_norm IN ('node_upsert','node_delete') AND node_id IS NOT NULL
              UNION ALL SELECT event_ts, from_id FROM dc WHERE op_norm IN ('edge_add','edge_remove') AND from_id IS NOT NULL
              UNION ALL SELECT event_ts, to_id FROM dc WHERE op_norm IN ('edge_add','edge_remove') AND to_id IS NOT NULL)
        SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE), count(DISTINCT n) FROM t GROUP BY 1""").fetchall())
    got = {r["day"]: r["nodes"] for r in C.approx_distinct_changed_nodes_job(spark, folder).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.02 * n, (d, got[d], n)


def test_match_pair_counts_exact(spark, folder):
    con = duck(folder)
    got = {r["threshold"]: r["pairs"] for r in L.approx_match_pairs_job(spark, folder).collect()}
    for t, lit in [(0.999, "999e-3"), (0.99, "99e-2")]:
        sql = L.SIMILARITY_JOIN_SQL.replace("999e-3", lit)
        exact = con.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0]
        assert abs(got[t] - exact) <= 0.05 * exact, (t, got[t], exact)
