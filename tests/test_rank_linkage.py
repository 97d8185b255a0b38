"""Rank-range linkage gives the same counts and picks as listing pairs."""

import os

import pytest
from pyspark.sql import functions as F

from snaplink.operators import linkage
from snaplink.operators import snapshot as snap
from snaplink.operators.linkage import link_visits, link_visits_by_threshold
from snaplink.plans import linkage_reports as L
from snaplink.plans import tables
from tests.compare import normalise
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def _rows(df):
    return normalise(tuple(r) for r in df.collect())


@pytest.mark.parametrize("threshold", [0.999, 0.99, -2.5, 1.0])
def test_counts_agree(spark, folder, threshold):
    b = snap.vertices(tables.baseline(spark, folder))
    c = snap.vertices(tables.current(spark, folder))
    assert _rows(L.match_counts(c, b, threshold, "ranks")) == _rows(L.match_counts(c, b, threshold, "pairs"))


def test_all_thresholds_are_counted_in_one_sort(spark):
    values = [0.0, 0.1, 0.3 - 0.2, 1e-20, -0.0, 1.1, 1.0, 0.9, 999.9, 1000.0, 1e300, float("nan"), None] * 3
    hosts = spark.createDataFrame([(i, v, i % 2 == 0) for i, v in enumerate(values)], "id bigint, stored_value double, valuable_data boolean")
    thresholds = [0.9, 0.99, 0.0, 1.0, -1e9, 1 - 2**-53]
    finite = [(v, i % 2 == 0) for i, v in enumerate(values) if v is not None and v == v]
    want = []
    for t in thresholds:
        found = [(flag, [f for y, f in finite if 1 - abs(y - x) > t]) for x, flag in finite]
        rates = [sum(m) / len(m) for flag, m in found if flag and m]
        want.append((t, sum(len(m) for _, m in found), len(values) - sum(bool(m) for _, m in found), sum(rates, 0.0), len(rates) - sum(rates, 0.0)))
    result = L.threshold_sensitivity(hosts, hosts, thresholds)
    assert _rows(result) == normalise(want)
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") <= 4


def test_picks_agree(spark, folder):
    b = snap.vertices(tables.baseline(spark, folder))
    c = snap.vertices(tables.current(spark, folder))
    assert _rows(L.sample_match(c, b, 0.999, 42, "ranks")) == _rows(L.sample_match(c, b, 0.999, 42, "pairs"))
    visits = c.select("id").withColumn("step", F.pmod(F.col("id"), F.lit(7)).cast("bigint")).withColumn(
        "walker", F.lit(1).cast("bigint"))
    cols = ["walker", "step", "id", "n_matches", "match_id", "match_flagged", "outcome"]
    by_ranks = link_visits(visits, c, b, 0.999, 42, method="ranks").select(*cols)
    by_pairs = link_visits(visits, c, b, 0.999, 42, method="pairs").select(*cols)
    assert _rows(by_ranks) == _rows(by_pairs)


@pytest.mark.parametrize("method", ["auto", "ranks"])
def test_thresholds_together_link_as_each_alone(spark, folder, method):
    b, c = snap.vertices(tables.baseline(spark, folder)), snap.vertices(tables.current(spark, folder))
    thresholds = [0.999, 0.99, 1.0, float("nan"), 0.9999]
    visits = c.select("id", F.lit(3).cast("bigint").alias("step"), F.explode(F.array(*map(F.lit, thresholds))).alias("threshold"))
    cols = ["step", "id", "threshold", "n_matches", "match_id", "match_flagged", "outcome"]
    alone = [link_visits(visits.where(F.col("threshold").eqNullSafe(F.lit(t))), c, b, t, 42).select(*cols) for t in thresholds]
    together = link_visits_by_threshold(visits, c, b, thresholds, 42, method).select(*cols)
    assert _rows(together) == sorted([r for part in alone for r in _rows(part)], key=repr)


def test_matches_dealt_over_tasks_are_picked_alike(spark, folder, monkeypatch):
    b, c = snap.vertices(tables.baseline(spark, folder)), snap.vertices(tables.current(spark, folder))
    visits = c.select("id", F.lit(3).cast("bigint").alias("step"), F.explode(F.array(F.lit(0.999), F.lit(0.99))).alias("threshold"))
    cols = ["step", "id", "threshold", "n_matches", "match_id", "match_flagged", "outcome"]
    want = _rows(link_visits_by_threshold(visits, c, b, [0.999, 0.99], 42).select(*cols))
    monkeypatch.setattr(linkage, "PAIRS_PER_TASK", 100)
    assert _rows(link_visits_by_threshold(visits, c, b, [0.999, 0.99], 42).select(*cols)) == want


def test_one_plan_for_any_number_of_thresholds(spark, folder):
    b, c = snap.vertices(tables.baseline(spark, folder)), snap.vertices(tables.current(spark, folder))

    def joins(thresholds):
        visits = c.select("id", F.lit(0).alias("step"), F.explode(F.array(*map(F.lit, thresholds))).alias("threshold"))
        linked = link_visits_by_threshold(visits, c, b, thresholds, 42)
        return linked._jdf.queryExecution().optimizedPlan().toString().count("Join ")

    assert joins([0.999, 0.99]) == joins([0.999, 0.99, 0.95, 0.9995, 0.9999, 0.98])


def test_estimate_bounds_the_pairs(spark, folder):
    from snaplink.operators.linkage import candidate_pair_estimate, similarity_join

    b = snap.vertices(tables.baseline(spark, folder))
    c = snap.vertices(tables.current(spark, folder))
    assert candidate_pair_estimate(c, b, 0.99) >= similarity_join(c, b, 0.99).count()


def test_identity_and_lookalikes_agree(spark, folder):
    b = snap.vertices(tables.baseline(spark, folder))
    c = snap.vertices(tables.current(spark, folder))
    for t in [0.999, 0.99]:
        assert _rows(L.identity_linkage_quality(c, b, t, "ranks")) == _rows(L.identity_linkage_quality(c, b, t, "pairs"))
        assert _rows(L.lookalike_candidates(c, b, t, "ranks")) == _rows(L.lookalike_candidates(c, b, t, "pairs"))


def test_pair_counts_agree(spark, folder):
    b = snap.vertices(tables.baseline(spark, folder))
    c = snap.vertices(tables.current(spark, folder))
    assert _rows(L.match_pair_count(c, b, 0.99, "ranks")) == _rows(L.match_pair_count(c, b, 0.99, "pairs"))


def test_visits_of_one_host_are_linked_where_they_lie(spark):
    hosts = spark.createDataFrame([(1, 5.0, False), (2, 7.0, True)], "id bigint, stored_value double, valuable_data boolean")
    visits = spark.range(0, 4000, 1, 8).selectExpr("1.0D - 0.001D AS threshold", "id AS step", "1L AS id")
    linked = link_visits_by_threshold(visits, hosts, hosts, [1.0 - 0.001], 42).selectExpr("outcome", "match_id", "spark_partition_id() AS task").collect()
    assert len(linked) == 4000 and {(r["outcome"], r["match_id"]) for r in linked} == {("not_flagged", 1)}
    assert len({r["task"] for r in linked}) == 8
