"""Placement of monitors against a plain count over the model's walks."""

import collections
import os

import pytest

from snaplink.operators import placement
from snaplink.operators.placement import place_monitors
from snaplink.plans import walk_reports as W
from snaplink.session import work_dir
from tests.walk_model import Model


def placed(attacks, most):
    """Greedy choice over a dict of walker to the set of vertices that it visits."""
    left, rows, stopped = dict(attacks), [], 0
    while left and len(rows) < most:
        counts = collections.Counter(v for visited in left.values() for v in visited)
        best = min(counts, key=lambda v: (-counts[v], v))
        stopped += counts[best]
        rows.append((len(rows) + 1, best, counts[best], stopped / len(attacks)))
        left = {w: visited for w, visited in left.items() if best not in visited}
    return rows


def test_choices_and_ties(spark):
    attacks = {1: {5, 7}, 2: {5, 7}, 3: {7, 9}, 4: {5, 9}, 5: {2}, 6: {1}}
    visits = spark.createDataFrame([(w, v) for w, vs in attacks.items() for v in vs] * 2, "walker bigint, id bigint")
    for most in (1, 3, 20):
        assert [tuple(r) for r in place_monitors(spark, visits, most, work_dir(spark, "monitors-test")).collect()] == placed(attacks, most)
    assert place_monitors(spark, visits.limit(0), 20, work_dir(spark, "monitors-test")).count() == 0


def test_few_candidates_give_the_same_choices_from_one_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(placement, "CANDIDATES", 2)
    attacks = {1: {5, 7}, 2: {5, 7}, 3: {7, 9}, 4: {5, 9}, 5: {2}, 6: {1}}
    visits = spark.createDataFrame([(w, v) for w, vs in attacks.items() for v in vs], "walker bigint, id bigint")
    assert [tuple(r) for r in place_monitors(spark, visits, 20, str(tmp_path)).collect()] == placed(attacks, 20)
    assert [folder.name for folder in tmp_path.iterdir()] == ["attacks"]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_monitor_placement(spark, request, folder):
    d = request.getfixturevalue(folder)
    model = Model(os.path.join(d, "baseline_snapshot.parquet"), os.path.join(d, "current_snapshot.parquet"))
    attacks = {}
    for walker, (_, rows) in model.audit(walkers=len(model.cur)).items():
        outcomes = [r[-1] for r in rows]
        if "confirmed" in outcomes:
            attacks[walker] = {r[1] for r in rows[: outcomes.index("confirmed") + 1]}
    got = W.monitor_placement_job(spark, d)
    assert got.columns == ["rank", "id", "stopped", "total_share"]
    assert attacks and [tuple(r) for r in got.collect()] == placed(attacks, 20)
