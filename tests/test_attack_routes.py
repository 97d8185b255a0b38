"""Chokepoints and cheapest routes against plain-Python graph searches."""

import collections
import heapq
import math
import os
import random

import pyarrow.parquet as pq
import pytest

from snaplink.operators import cheapest_paths, dominators
from snaplink.session import work_dir
from tests.walk_model import load


def reached(edges, root, without=None):
    after = collections.defaultdict(list)
    for s, d in edges:
        after[s].append(d)
    found, todo = {root}, [root]
    while todo:
        for d in after[todo.pop()]:
            if d not in found and d != without:
                found.add(d)
                todo.append(d)
    return found


def chokepoints(edges, root, flagged):
    """Remove each vertex in turn and see what is out of reach."""
    everything = reached(edges, root)
    for v in sorted(everything - {root}):
        lost = everything - reached(edges, root, without=v) - {v}
        if lost:
            yield v, len(lost), len(lost & flagged)


def random_edges(seed):
    draw = random.Random(seed)
    n = draw.choice([8, 30, 60])
    return [(draw.randrange(n), draw.randrange(n)) for _ in range(int(n * draw.choice([1.2, 1.6, 2.5])))] + [(0, 1), (0, 1), (2, 2)]


def run_chokepoints(spark, edges, root, flagged):
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    f = spark.createDataFrame([(x,) for x in flagged], "id bigint")
    path = work_dir(spark, "chokepoints-test")
    return sorted(map(tuple, dominators.cut_off_counts(spark, dominators.dominator_tree(spark, e, root, path), f, path).collect()))


@pytest.mark.parametrize("seed", range(3))
def test_chokepoints_equal_removing_each_vertex(spark, seed):
    edges, flagged = random_edges(seed), set(range(0, 60, 3))
    assert run_chokepoints(spark, edges, 0, flagged) == list(chokepoints(edges, 0, flagged))


def test_information_that_travels_backwards(spark):
    # The way round over 9 to 5 shows only late that 3 isn't needed for 4.
    edges = [(0, 1), (1, 2), (2, 3), (3, 4), (0, 6), (6, 7), (7, 8), (8, 9), (9, 5), (5, 4), (4, 10), (10, 3), (10, 11), (11, 2)]
    assert run_chokepoints(spark, edges, 0, {11}) == list(chokepoints(edges, 0, {11}))


def test_long_chain_needs_several_words_of_bits(spark, monkeypatch):
    paths = {v: list(range(v + 1)) if v < 67 else [*range(66), *range(67, v + 1)] for v in range(71)}
    found = spark.createDataFrame(list(paths.items()), "id bigint, path array<bigint>")
    monkeypatch.setattr(dominators, "search_tree", lambda *_: found)
    edges = spark.createDataFrame([(i, i + 1) for i in range(70)] + [(65, 67), (69, 3)], "src bigint, dst bigint")
    tree = dominators.dominator_tree(spark, edges, 0, work_dir(spark, "chokepoints-test")).collect()
    assert sorted(map(tuple, tree)) == [(v, 65 if v == 67 else v - 1, v if v < 67 else v - 1) for v in range(1, 71)]


def test_root_without_edges(spark):
    assert run_chokepoints(spark, [(5, 6), (6, 0)], 0, set()) == []


def dijkstra(costs, source):
    after = collections.defaultdict(list)
    for (s, d), c in costs.items():
        after[s].append((d, c))
    best, queue = {}, [(0.0, source)]
    while queue:
        cost, v = heapq.heappop(queue)
        if v not in best:
            best[v] = cost
            for d, c in after[v]:
                heapq.heappush(queue, (cost + c, d))
    return best


def check_paths(rows, costs, best, source):
    """Every path is one of edges, visits nothing twice and has the least cost."""
    for end, total, path in rows:
        assert path[0] == source and path[-1] == end and len(set(path)) == len(path)
        assert math.isclose(sum(costs[s, d] for s, d in zip(path, path[1:])), total, abs_tol=1e-12)
        assert math.isclose(total, best[end], rel_tol=1e-12, abs_tol=1e-12)


@pytest.mark.parametrize("seed", range(3))
def test_cheapest_paths_equal_dijkstra(spark, seed):
    draw = random.Random(seed)
    edges = [(s, d, draw.choice([0.0, 0.0, 0.5, draw.random()])) for s, d in random_edges(seed)]
    costs = {}
    for s, d, c in edges:
        costs[s, d] = min(c, costs.get((s, d), c))
    path = work_dir(spark, "paths-test")
    found = cheapest_paths.cheapest_costs(spark, spark.createDataFrame(edges, "src bigint, dst bigint, cost double"), 0, path)
    traced = cheapest_paths.trace_paths(spark, found, path)
    rows = [tuple(r) for r in found.join(traced, "id").select("id", "cost", "path").collect()]
    best = dijkstra(costs, 0)
    assert sorted(r[0] for r in rows) == sorted(best)
    check_paths(rows, costs, best, 0)
