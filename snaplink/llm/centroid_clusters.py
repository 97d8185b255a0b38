"""Exact k-means over whole numbers, with bounds that spare most vectors a scan of all centroids.

Each vector keeps an upper bound of the distance to its own centroid and a lower bound of that to all
others.  When centroids move, the upper bound grows by its centroid's way.  The lower bound need not
shrink by the others' full way: a cluster's vectors lie in a sphere, and seen from the middle of a
centroid's way, the angle between the way and the sphere limits how much nearer the centroid can have come
to any of them (``loosening``).  Vectors whose bounds still tell are left alone; the others are compared
with the centroids exactly.  So the result is that of comparing every vector with every centroid.

Vectors stay on the executors.  What travels is one row of sums per cluster and task, and the centroids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplink.llm.groups import written

LARGEST = 1 << 26  # squared distances over up to 256 such components fit into 64 bits
SLACK = 1e-9  # share by which bounds are widened against rounding; far above what sums of square roots lose
CUT_EVERY = 16  # rounds after which the lineage is cut
STATE = "vec_id bigint, vector array<int>, cluster int, before int, upper double, lower double, distance bigint"


@dataclass(frozen=True)
class Clustering:
    """``vectors`` has vec_id, cluster and distance (squared); ``centroids`` has a row per cluster."""

    vectors: DataFrame
    centroids: np.ndarray


def whole_vectors(rows: DataFrame, vec_id: str, embedding: str, dims: int, scale: int) -> DataFrame:
    """``vec_id, vector``: components times ``scale``, rounded down.

    Vectors of another length, with a component that is NULL, NaN or infinite, or too large for exact
    distances in 64 bits (2^26 after scaling), are left out.
    """
    def fits(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST)

    return rows.where((F.size(embedding) == dims) & F.forall(embedding, fits)).select(
        F.col(vec_id).cast("bigint").alias("vec_id"),
        F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector"))


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, the most by which another centroid can have come nearer to a vector of it.

    With ``m`` the middle of a centroid's way of length ``d``, a vector seen from ``m`` at the angle ``a`` to the way
    comes nearer by ``d cos(a)`` at most.  All vectors within ``radius`` of the cluster's old centroid are
    seen at the centroid's angle less that of the sphere, or more.
    """
    way = new - old
    d = np.sqrt((way ** 2).sum(1))
    middle = (old + new) / 2
    view = old[:, None, :] - middle[None, :, :]
    far = np.sqrt((view ** 2).sum(2))
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((view * way[None]).sum(2) / (far * d), -1, 1))
        sphere = np.arcsin(np.clip(radius[:, None] / far, 0, 1))
    nearer = np.where((far > radius[:, None]) & (angle > sphere), np.maximum(np.cos(angle - sphere), 0), 1.0)
    nearer = np.where(d > 0, nearer * d, 0.0)
    np.fill_diagonal(nearer, 0)
    return nearer.max(1) * (1 + SLACK)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def _assigner(centroids: np.ndarray, ways: np.ndarray | None, loose: np.ndarray | None, exact: bool):
    """A function for ``mapInArrow`` that brings clusters and bounds up to date; ``exact`` asks for all distances."""
    def squares(x: np.ndarray, cluster: np.ndarray) -> np.ndarray:
        return ((x - centroids[cluster]) ** 2).sum(1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            if ways is None:
                before = np.full(len(x), -1, np.int32)
                cluster, upper, lower = np.zeros(len(x), np.int32), np.full(len(x), np.inf), np.zeros(len(x))
                doubt = np.arange(len(x))
            else:
                before, _, upper, lower = (batch.column(i).to_numpy() for i in range(2, 6))
                cluster, upper, lower = before.copy(), upper + ways[before], lower - loose[before]
                doubt = np.flatnonzero(upper * (1 + SLACK) >= lower)
                upper[doubt] = np.sqrt(squares(x[doubt], cluster[doubt]))
                doubt = doubt[upper[doubt] * (1 + SLACK) >= lower[doubt]]
            if len(doubt):
                distances = np.stack([((x[doubt] - c) ** 2).sum(1) for c in centroids], 1)
                cluster[doubt] = distances.argmin(1)  # the first of equal ones
                least = np.partition(distances, min(1, len(centroids) - 1), 1)
                upper[doubt] = np.sqrt(least[:, 0])
                lower[doubt] = np.sqrt(least[:, 1]) * (1 - SLACK) if len(centroids) > 1 else np.inf
            distance = pa.array(squares(x, cluster) if exact else np.zeros(len(x), np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(cluster), pa.array(before), pa.array(upper), pa.array(lower), distance],
                ["vec_id", "vector", "cluster", "before", "upper", "lower", "distance"])

    return assign


def _moves(k: int, dims: int):
    """A function for ``mapInArrow``: per cluster what joined less what left, as count and sums, and its radius."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total, radius = np.zeros(k, np.int64), np.zeros((k, dims), np.int64), np.zeros(k)
        for batch in batches:
            cluster, before, upper = (batch.column(i).to_numpy() for i in (2, 3, 4))
            np.maximum.at(radius, cluster, upper)
            moved = np.flatnonzero(cluster != before)
            x = _matrix(batch.column(1).take(pa.array(moved))) if len(moved) else np.zeros((0, dims), np.int64)
            for c in range(k):
                came, left = cluster[moved] == c, before[moved] == c
                count[c] += came.sum() - left.sum()
                total[c] += x[came].sum(0) - x[left].sum(0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(k, dtype=np.int32)), pa.array(count), pa.array(radius), pa.array(list(total), pa.list_(pa.int64()))],
            ["cluster", "n", "radius", "sums"])

    return sums


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the least SHA-256 digests after ``seed:``, or all if there are fewer."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r["vector"] for r in vectors.orderBy(digest, "vector").limit(k).collect()], np.int64)


def cluster_vectors(rows: DataFrame, k: int, rounds: int, dims: int, scale: int = 1024, seed: int = 3,
                    vec_id: str = "vec_id", embedding: str = "embedding") -> Clustering:
    """Assign every usable vector to the nearest of ``k`` centroids that follow their vectors for some rounds.

    Ties go to the smaller cluster number, centroids are the means rounded down, and one that has lost all
    its vectors stays where it is.  Rows may repeat and ids may be NULL; each usable row (see
    ``whole_vectors``) is in the result.  Without usable rows there are no clusters.
    """
    vectors = whole_vectors(rows, vec_id, embedding, dims, scale)
    centroids = first_centroids(vectors, k, seed)
    if not len(centroids):
        return Clustering(vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), centroids)
    k = len(centroids)
    count, total = [0] * k, [[0] * dims for _ in range(k)]
    state, kept, ways, loose = vectors, None, None, None
    for done in range(rounds):
        state = state.mapInArrow(_assigner(centroids, ways, loose, False), STATE)
        if done % CUT_EVERY == CUT_EVERY - 1:
            state = state.checkpoint()
        state = state.persist(StorageLevel.MEMORY_AND_DISK)
        change = (
            state.mapInArrow(_moves(k, dims), "cluster int, n bigint, radius double, sums array<bigint>")
            .groupBy("cluster").agg(F.sum("n").alias("n"), F.max("radius").alias("radius"),
                                    F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(dims)]).alias("sums"))
            .collect()  # one row per cluster
        )
        if kept is not None:
            kept.unpersist()
        kept, moved, radius = state, centroids.copy(), np.zeros(k)
        for r in change:
            c = r["cluster"]
            count[c] += r["n"]
            total[c] = [a + b for a, b in zip(total[c], r["sums"])]
            radius[c] = r["radius"] * (1 + SLACK)
            if count[c]:
                moved[c] = [s // count[c] for s in total[c]]
        ways = np.sqrt(((moved - centroids) ** 2).sum(1)) * (1 + SLACK)
        loose = loosening(centroids.astype(float), moved.astype(float), radius)
        centroids = moved
    final = state.mapInArrow(_assigner(centroids, ways, loose, True), STATE).select("vec_id", "cluster", "distance")
    final = written(final, "clusters")
    if kept is not None:
        kept.unpersist()
    return Clustering(final, centroids)
