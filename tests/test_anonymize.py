"""The published snapshot: new ids, shared values and the same links."""

import collections
import functools
import os
import random

import pytest

from snaplink.operators.anonymize import coarse_values
from snaplink.plans import snapshot_reports as S
from snaplink.session import work_dir
from tests.walk_model import load


def least_spread(values, least):
    """Total squared distance to the group means for the best groups of sorted values, each possible group tried."""
    values = sorted(values)

    def spread(a, b):
        mean = sum(values[a:b]) / (b - a)
        return sum((x - mean) ** 2 for x in values[a:b])

    @functools.cache
    def best(end):
        return min((best(a) + spread(a, end) for a in range(end - least + 1) if a == 0 or a >= least), default=float("inf")) if end else 0.0

    return best(len(values))


def check_groups(rows, least):
    """Groups of ``least`` or more (id, value, released) rows, released as their mean; returns the total spread."""
    groups = collections.defaultdict(list)
    for _, value, released in rows:
        groups[released].append(value)
    for released, values in groups.items():
        assert len(values) >= least and released == pytest.approx(sum(values) / len(values), rel=1e-12, abs=1e-12)
    return sum((value - released) ** 2 for _, value, released in rows)


@pytest.mark.parametrize("n, slice_rows", [(5, 10), (9, 10), (19, 10), (83, 10), (83, 17), (120, 1000)])
def test_groups_have_the_least_spread(spark, n, slice_rows):
    draw = random.Random(n)
    values = {i: draw.choice([draw.random(), draw.gauss(0, 50), float(draw.randrange(4))]) for i in range(n)}
    odd = [(1000, None), (1001, float("nan")), (1002, float("-inf"))]
    df = spark.createDataFrame([*values.items(), *odd], "id bigint, stored_value double")
    got = {r["id"]: r["released_value"] for r in coarse_values(df, 5, slice_rows).collect()}
    assert got.keys() == values.keys()
    total = check_groups([(i, values[i], got[i]) for i in got], 5)
    assert total == pytest.approx(least_spread(values.values(), 5), rel=1e-9, abs=1e-12)


def test_too_few_values_are_not_released(spark):
    df = spark.createDataFrame([(i, 1.0) for i in range(4)], "id bigint, stored_value double")
    assert coarse_values(df).count() == 0 and coarse_values(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_release(spark, request, folder):
    d = request.getfixturevalue(folder)
    verts, edges = load(os.path.join(d, "current_snapshot.parquet"))
    release = work_dir(spark, "release-test")
    rows = [tuple(r) for r in S.release_anonymous_snapshot_job(spark, d, release).collect()]
    ids = {i: new for i, new, _ in rows}
    assert ids.keys() == verts.keys() | {v for edge in edges for v in edge} and len(rows) == len(ids)
    assert sorted(ids.values()) == list(range(1, len(rows) + 1)) and sorted(ids, key=ids.get) != sorted(ids)
    finite = {i: value for i, (value, _) in verts.items() if value is not None and abs(value) < float("inf")}
    assert {i for i, _, value in rows if value is not None} == finite.keys()
    check_groups([(i, finite[i], value) for i, _, value in rows if value is not None], 5)
    nodes, links = spark.read.parquet(f"{release}/nodes"), spark.read.parquet(f"{release}/edges")
    assert nodes.columns == ["released_id", "released_value"] and links.columns == ["released_src", "released_dst"]
    assert sorted(map(tuple, links.collect())) == sorted((ids[s], ids[t]) for s, t in edges)
