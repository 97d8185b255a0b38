"""Readers, writers and the failure paths of the jobs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from snaplink.operators.snapshot import InvalidSnapshot
from snaplink.plans import change_reports as C
from snaplink.plans import snapshot_reports as S
from snaplink.plans import tables
from snaplink.plans.audit import walk_audit
from snaplink.schema import COMPONENT_SCHEMA
from snaplink.sources import sinks
from snaplink.sources.components import read_components
from tests.compare import normalise


def _rows(df):
    return normalise(tuple(r) for r in df.collect())


def test_json_round_trip_keeps_rows_and_non_finite_values(spark, odd_dir):
    raw = S.read_components_job(spark, odd_dir)
    back = S.read_components_json_job(spark, odd_dir)
    assert _rows(back) == _rows(raw)
    assert back.where(F.isnan("stored_value")).count() == raw.where(F.isnan("stored_value")).count()


def test_corrupt_file_is_skipped_only_when_asked(spark, sf_dir):
    folder = tempfile.mkdtemp(prefix="components-")
    good = os.path.join(folder, "part-0.parquet")
    tables.current(spark, sf_dir).limit(50).coalesce(1).write.parquet(os.path.join(folder, "good"))
    src = [f for f in os.listdir(os.path.join(folder, "good")) if f.endswith(".parquet")][0]
    os.rename(os.path.join(folder, "good", src), good)
    with open(os.path.join(folder, "part-1.parquet"), "wb") as fh:
        fh.write(b"this is not a parquet file")  # made up for the test: an unreadable export
    assert read_components(spark, folder, skip_corrupt=True).count() == 50
    with pytest.raises(Exception):
        read_components(spark, folder, skip_corrupt=False).count()


def test_summary_to_unwritable_path_raises(spark):
    blocker = tempfile.NamedTemporaryFile(delete=False)
    counts = spark.createDataFrame([(3, 4)], "confirmed bigint, unconfirmed bigint")
    with pytest.raises(Exception):
        sinks.write_summary(spark, counts, os.path.join(blocker.name, "summary.yaml"))


def test_summary_has_exactly_two_lines(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="summary-"), "results.yaml")
    counts = spark.createDataFrame([(3, 4)], "confirmed bigint, unconfirmed bigint")
    lines = [tuple(r) for r in sinks.write_summary(spark, counts, path).orderBy("line_no").collect()]
    assert lines == [(1, "Successful attacks: 3"), (2, "Unsuccessful attacks: 4")]
    assert open(path).read() == "Successful attacks: 3\nUnsuccessful attacks: 4\n"


def test_snapshot_without_nodes_is_rejected(spark, sf_dir):
    current = tables.current(spark, sf_dir)
    no_nodes = current.where(F.col("kind") == "edge")
    with pytest.raises(InvalidSnapshot):
        walk_audit(spark, tables.baseline(spark, sf_dir), no_nodes)
    out = os.path.join(tempfile.mkdtemp(prefix="load-"), "tables")
    with pytest.raises(InvalidSnapshot):
        S.load_snapshot(spark, [("baseline", tables.baseline(spark, sf_dir)), ("current", no_nodes)], out)
    assert not os.path.exists(out)


def test_upsert_is_idempotent_and_keeps_other_keys(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="results-"), "t")
    first = spark.createDataFrame([(1, 10), (2, 20)], "setting_id bigint, visits bigint")
    sinks.upsert_by_key(spark, first, table, "setting_id")
    again = spark.createDataFrame([(2, 25)], "setting_id bigint, visits bigint")
    sinks.upsert_by_key(spark, again, table, "setting_id")
    sinks.upsert_by_key(spark, again, table, "setting_id")
    assert sorted(tuple(r) for r in sinks.read_versioned(spark, table).collect()) == [(1, 10), (2, 25)]


def test_next_snapshot_switches_atomically_and_reads_back(spark, sf_dir):
    target = os.path.join(tempfile.mkdtemp(prefix="next-"), "snapshot")
    out = C.write_next_snapshot_job(spark, sf_dir, target)
    merged_v = C.apply_topology_changes_job(spark, sf_dir)
    merged_e = C.apply_edge_changes_job(spark, sf_dir)
    assert out.where(F.col("kind") == "node").count() == merged_v.count()
    assert out.where(F.col("kind") == "edge").count() == merged_e.agg(F.sum("copies")).first()[0]
    version = sinks.current_version(spark, target)
    again = read_components(spark, version)
    assert again.schema == COMPONENT_SCHEMA
    second = C.write_next_snapshot_job(spark, sf_dir, target)
    assert sinks.current_version(spark, target) != version
    assert os.path.exists(version)
    assert _rows(second) == _rows(out)
