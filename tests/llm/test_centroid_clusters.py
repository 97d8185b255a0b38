"""Clustering against a comparison of every vector with every centroid."""

import hashlib
import math

import numpy as np
import pytest

from snaplink.llm import centroid_clusters as cc
from snaplink.llm.jobs import centroid_clusters_job


def brute_force(rows, k, rounds, dims, scale=1024):
    """Vector id, cluster and squared distance of each usable row, and the centroids."""
    kept = [(i, [math.floor(x * scale) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) and abs(x * scale) < 1 << 26 for x in v)]
    ids, x = [i for i, _ in kept], np.array([v for _, v in kept], np.int64).reshape(len(kept), dims)
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"3:{'' if ids[i] is None else ids[i]}".encode()).hexdigest(), list(x[i])))
    centroids = x[order[:k]]
    for r in range(rounds + 1):
        squares = ((x[:, None] - centroids[None]) ** 2).sum(2)
        cluster = squares.argmin(1)
        if r < rounds:
            centroids = np.array([x[cluster == c].sum(0) // (cluster == c).sum() if (cluster == c).any() else centroids[c] for c in range(len(centroids))])
    return sorted(zip(map(str, ids), cluster.tolist(), squares.min(1).tolist())), centroids.tolist()


def check(spark, rows, k, rounds, dims):
    found = cc.cluster_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, cluster string"), k, rounds, dims)
    got = sorted((str(r["vec_id"]), r["cluster"], r["distance"]) for r in found.vectors.collect())
    want, centroids = brute_force([r[:2] for r in rows], k, rounds, dims)
    assert (got, found.centroids.tolist()) == (want, centroids)


def test_same_as_brute_force(spark):
    random = np.random.default_rng(5)
    middles = random.normal(size=(6, 4)) * 3
    points = (middles[random.integers(0, 6, 900)] + random.normal(size=(900, 4)) * 0.4).astype(np.float32)
    rows = [(i, p.tolist(), "clash") for i, p in enumerate(points)]
    # Rows made up for the test: unusable vectors, repeats and a missing id.
    rows += [(2000, None, None), (2001, [], None), (2002, [1.0] * 3, None), (2003, [1.0, None, 0.0, 0.0], None), (2004, [math.nan] * 4, None),
             (2005, [math.inf, 0.0, 0.0, 0.0], None), (2006, [3e38, 0.0, 0.0, 0.0], None), (None, [0.5] * 4, None), rows[0], rows[0]]
    check(spark, rows, k=6, rounds=18, dims=4)


def test_ties_go_to_the_first_cluster_and_empty_ones_stay(spark):
    check(spark, [(i, [float(i % 3)], None) for i in range(12)], k=5, rounds=4, dims=1)


def test_few_or_no_vectors(spark):
    check(spark, [(1, [1.0, 2.0], None), (2, [3.0, 4.0], None)], k=5, rounds=3, dims=2)
    check(spark, [(1, [1.0, 2.0], None), (2, [3.0, 4.0], None)], k=1, rounds=3, dims=2)
    empty = cc.cluster_vectors(spark.createDataFrame([(1, [1.0])], "vec_id bigint, embedding array<float>"), 2, 3, 64)
    assert empty.vectors.count() == 0 and len(empty.centroids) == 0


@pytest.mark.parametrize("seed", range(20))
def test_lower_bounds_hold_and_lose_less_than_the_full_way(seed):
    random = np.random.default_rng(seed)
    old = random.normal(size=(7, 3)) * 5
    new = old + random.normal(size=(7, 3)) * random.choice([0.1, 1, 4])
    radius = random.uniform(0.1, 4, 7)
    loose = cc.loosening(old, new, radius)
    ways = np.sqrt(((new - old) ** 2).sum(1))
    for c in range(7):
        inside = random.normal(size=(3000, 3))
        inside *= (radius[c] * random.uniform(0, 1, 3000) ** (1 / 3) / np.sqrt((inside ** 2).sum(1)))[:, None]
        x = old[c] + inside
        nearer = np.sqrt(((x[:, None] - old) ** 2).sum(2)) - np.sqrt(((x[:, None] - new) ** 2).sum(2))
        others = np.arange(7) != c
        assert nearer[:, others].max() <= loose[c] + 1e-9
        assert loose[c] <= ways[others].max() * (1 + 1e-6)
    assert loose.sum() < 0.999 * sum(ways[np.arange(7) != c].max() for c in range(7))


def test_job_reports_every_usable_vector(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").select("vec_id", "embedding").collect()]
    want, centroids = brute_force(rows, 8, 10, 64)
    spread = [sum(d for _, c, d in want if c == i) for i in range(8)]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    got = centroid_clusters_job(spark, odd_dir)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted((str(r[0]), *r[1:]) for r in got.collect()) == [(i, c, d, spread[c], sum(spread), digests[c]) for i, c, d in want]
