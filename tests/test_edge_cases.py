"""Cases at the edges: NULL group keys, zero walkers, clean input, broken files and time zones."""

import os

import pytest
from pyspark.sql import functions as F

from snaplink.operators import indexing
from snaplink.operators import snapshot as snap
from snaplink.operators.linkage import _bucket
from snaplink.operators.sampling import sample_vertices
from snaplink.plans import change_reports, snapshot_reports, tables
from snaplink.session import work_dir
from snaplink.sources.components import read_components_json


def test_sliced_positions_keep_null_groups(spark):
    df = spark.createDataFrame([(g, i) for g in ("a", None, "b") for i in range(20)], "g string, v int")
    plain = indexing.dense_index(df, ["g"], ["v"], size_col="n")
    sliced = indexing.dense_index(df, ["g"], ["v"], size_col="n", largest=indexing.PLAIN_WINDOW_ROWS + 1)
    columns = ["g", "v", "idx", "n"]
    assert sorted(map(str, plain.select(columns).collect())) == sorted(map(str, sliced.select(columns).collect()))


def test_no_walkers_give_no_rows(spark):
    assert sample_vertices(spark.range(5), 0, 1).count() == 0
    assert sample_vertices(spark.range(5), 3, 1).count() == 3


def test_clean_snapshot_has_only_its_good_rows(spark, sf_dir):
    clean = snapshot_reports.quarantine_reason(tables.baseline(spark, sf_dir)).where("reason = 'ok'").drop("reason")
    found = snapshot_reports.quarantine_components(spark, [("clean", clean)], work_dir(spark, "quarantine")).collect()
    assert [tuple(r) for r in found] == [("clean", "ok", clean.count())]


def test_broken_json_line_raises(spark, tmp_path):
    (tmp_path / "part.json").write_text('{"kind": "node", "id": 1}\n{"kind": "node", "id": \n')
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        read_components_json(spark, str(tmp_path)).collect()


def test_reports_by_day_ignore_the_session_time_zone(spark, sf_dir):
    jobs = [change_reports.late_change_report_job, change_reports.approx_distinct_changed_nodes_job]
    before = [sorted(map(tuple, job(spark, sf_dir).collect())) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert [sorted(map(tuple, job(spark, sf_dir).collect())) for job in jobs] == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_strip_buckets_stay_small(spark, sf_dir):
    hosts = snap.vertices(tables.baseline(spark, sf_dir)).where("stored_value BETWEEN 0 AND 1000")
    distinct = hosts.select("stored_value").distinct().count()
    buckets = hosts.select(_bucket(F.col("stored_value"), 1e-10).alias("b")).distinct().count()
    assert buckets > 0.9 * distinct
