"""First arrivals over changing links, against a replay of all moments in order."""

import collections
import os
import random

import duckdb
import pytest

from snaplink.operators.earliest_arrivals import ALWAYS, earliest_arrivals, link_periods
from snaplink.operators.ordered import running_totals
from snaplink.session import work_dir


def replay(edges, changes, source):
    """First moment for every vertex in reach, and the links that exist at each moment."""
    copies, moments = collections.Counter(edges), collections.defaultdict(list)
    for s, d, at, step in changes:
        if at is not None:
            moments[at].append((s, d, step))
    held, links = {source: ALWAYS}, {}
    for at in [ALWAYS, *sorted(moments)]:
        for s, d, step in moments.get(at, ()):
            copies[s, d] += step
        links[at] = {link for link, n in copies.items() if n > 0}
        after = collections.defaultdict(list)
        for s, d in links[at]:
            after[s].append(d)
        todo = list(held)
        while todo:
            for d in after[todo.pop()]:
                if d not in held:
                    held[d] = at
                    todo.append(d)
    return held, links


def check_arrivals(rows, edges, changes, source):
    held, links = replay(edges, changes, source)
    assert {i: at for i, at, _ in rows} == held and len(rows) == len(held)
    via = {i: v for i, _, v in rows}
    for i, at, before in rows:
        if i == source:
            assert before is None
            continue
        assert held[before] <= at and (before, i) in links[at]
        steps = 0
        while i != source:
            i, steps = via[i], steps + 1
            assert steps <= len(rows)


@pytest.mark.parametrize("seed", range(3))
def test_first_arrivals_equal_a_replay(spark, seed):
    draw, n = random.Random(seed), [6, 15, 40][seed]
    edges = [(draw.randrange(n), draw.randrange(n)) for _ in range(n)] + [(0, 1), (0, 1)]
    changes = [(draw.randrange(n), draw.randrange(n), draw.choice([None, *range(25)]), draw.choice([1, 1, -1])) for _ in range(5 * n)]
    changes += [(s, d, draw.randrange(25), -1) for s, d in edges]
    periods = link_periods(spark.createDataFrame(edges, "src bigint, dst bigint"),
                           spark.createDataFrame(changes, "src bigint, dst bigint, at bigint, step int"))
    found = earliest_arrivals(spark, periods, 0, work_dir(spark, "arrivals-test"))
    check_arrivals([tuple(r) for r in found.collect()], edges, changes, 0)


def test_totals_of_a_key_that_spans_many_slices(spark):
    rows = [("hot", i // 2, i % 5 - 1) for i in range(300)] + [("b", 3, 7)]
    want = [("b", 3, 7)] + [("hot", t, sum(i % 5 - 1 for i in range(2 * t + 2))) for t in range(150)]
    got = running_totals(spark.createDataFrame(rows, "k string, at bigint, n int"), "k", "at", "n", partitions=7)
    assert sorted(map(tuple, got.collect())) == want
