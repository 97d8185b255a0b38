"""Match counts and picks without listing pairs, for dense values at scale.

The baseline hosts similar to a value ``x`` are those with
``1 - |b - x| > t``, and the score falls as ``|b - x|`` grows, so they form one
contiguous range of the baseline sorted by ``(value, id)``.  The range is
found from counts: ``L(x)`` is the number of baseline values below the lower
edge of the band, and ``R(x) + 1`` the number at or below the upper edge.
Values in a thin strip around each edge are checked with the exact
predicate, so rounding can never move a boundary.  The k-th match is the
baseline host at rank ``L + k``, and the flagged matches are a difference of
flagged counts before the two ends.  The work is a few sorts and joins of
the inputs, whatever the number of similar pairs.
"""

from __future__ import annotations

import math
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplink.functions.similarity import is_finite, value_similarity
from snaplink.operators.indexing import dense_index

# Relative half-width of the strip around each band edge that is checked exactly.
EDGE_MARGIN = 1e-6


def ranked_baseline(baseline_vertices: DataFrame) -> DataFrame:
    """Finite baseline hosts by ``(value, id)``: ``(rank, match_id, match_value, flagged, flagged_before)``."""
    b = baseline_vertices.where(is_finite(F.col("stored_value"))).select(
        F.col("id").alias("match_id"), F.col("stored_value").alias("match_value"),
        F.coalesce("valuable_data", F.lit(False)).alias("flagged"), F.lit(0).alias("_g"),
    )
    ranked = dense_index(b, ["_g"], ["match_value", "match_id"], idx_col="rank")
    flagged_pos = dense_index(ranked.where("flagged").select("_g", "rank"), ["_g"], ["rank"], idx_col="_fpos")
    plain_pos = dense_index(ranked.where(~F.col("flagged")).select("_g", "rank"), ["_g"], ["rank"], idx_col="_upos")
    out = ranked.join(flagged_pos.drop("_g"), "rank", "left").join(plain_pos.drop("_g"), "rank", "left")
    before = F.when(F.col("flagged"), F.col("_fpos")).otherwise(F.col("rank") - F.col("_upos"))
    return out.select("rank", "match_id", "match_value", "flagged", before.cast("bigint").alias("flagged_before"))


def _edge_nonmatches(queries: DataFrame, ranked: DataFrame, edge: str, width: float, threshold: float) -> DataFrame:
    """Per query, baseline values inside the strip around one band edge that do not match."""
    from snaplink.operators.linkage import _bucket

    w = max(width, 1e-300) * 1.01
    q = queries.select("qid", "x", F.col(edge).alias("_e")).withColumn("_b", _bucket(F.col("_e"), w))
    q = q.withColumn("_b", F.explode(F.array(F.col("_b") - 1, F.col("_b"), F.col("_b") + 1)))
    b = ranked.select("match_value").withColumn("_b", _bucket(F.col("match_value"), w))
    j = q.join(b, "_b").where(F.abs(F.col("match_value") - F.col("_e")) <= F.lit(width))
    j = j.where(F.col("match_value") != F.col("x"))
    j = j.where(~(value_similarity(F.col("x"), F.col("match_value")) > F.lit(threshold)))
    lower = edge == "_lo"
    j = j.where((F.col("match_value") < F.col("x")) if lower else (F.col("match_value") > F.col("x")))
    return j.groupBy("qid").agg(F.count(F.lit(1)).alias(f"_bad{edge}"))


def match_ranges(queries: DataFrame, ranked: DataFrame, threshold: float) -> DataFrame:
    """For queries ``(qid, x)``: ``(qid, lo, n)``, the first match rank and the number of matches."""
    t = float(threshold)
    if math.isnan(t) or t >= 1.0:
        return queries.select("qid", F.lit(0).cast("bigint").alias("lo"), F.lit(0).cast("bigint").alias("n"))
    delta = 1.0 - t
    q = queries.where(is_finite(F.col("x")))
    q = q.withColumn("_lo", F.col("x") - F.lit(delta * (1 + EDGE_MARGIN))).withColumn(
        "_hi", F.col("x") + F.lit(delta * (1 + EDGE_MARGIN))
    )
    # positions of the band edges among the baseline values: strict below the lower edge,
    # at or below the upper edge (kind orders edges before / after equal baseline values)
    points = q.select(F.col("_lo").alias("v"), F.lit(0).alias("kind"), "qid").unionByName(
        q.select(F.col("_hi").alias("v"), F.lit(2).alias("kind"), "qid")
    )
    base = ranked.select(F.col("match_value").alias("v"), F.lit(1).alias("kind"), F.lit(None).cast("bigint").alias("qid"))
    allp = dense_index(points.unionByName(base).withColumn("_g", F.lit(0)), ["_g"], ["v", "kind", "qid"], idx_col="_pos")
    only = dense_index(points.withColumn("_g", F.lit(0)), ["_g"], ["v", "kind", "qid"], idx_col="_qpos")
    counted = allp.where(F.col("kind") != 1).join(only.select("qid", "kind", "_qpos"), ["qid", "kind"])
    counted = counted.select("qid", "kind", (F.col("_pos") - F.col("_qpos")).alias("_below"))
    lo_cnt = counted.where(F.col("kind") == 0).select("qid", F.col("_below").alias("_lo_cnt"))
    hi_cnt = counted.where(F.col("kind") == 2).select("qid", F.col("_below").alias("_hi_cnt"))
    strip = 2 * delta * EDGE_MARGIN
    bad_lo = _edge_nonmatches(q, ranked, "_lo", strip, t)
    bad_hi = _edge_nonmatches(q, ranked, "_hi", strip, t)
    r = q.select("qid").join(lo_cnt, "qid").join(hi_cnt, "qid").join(bad_lo, "qid", "left").join(bad_hi, "qid", "left")
    lo = F.col("_lo_cnt") + F.coalesce("_bad_lo", F.lit(0))
    hi_excl = F.col("_hi_cnt") - F.coalesce("_bad_hi", F.lit(0))
    n = F.greatest(hi_excl - lo, F.lit(0))
    ranged = r.select("qid", lo.cast("bigint").alias("lo"), n.cast("bigint").alias("n"))
    missing = queries.join(ranged.select("qid"), "qid", "left_anti").select(
        "qid", F.lit(0).cast("bigint").alias("lo"), F.lit(0).cast("bigint").alias("n")
    )
    return ranged.unionByName(missing)


def _ordered_bits(bits: np.ndarray) -> np.ndarray:
    """The bits of doubles as integers in the same order as the doubles, and back again."""
    return np.where(bits < 0, np.iinfo(np.int64).min - bits, bits)


def _furthest_match(x: np.ndarray, threshold: float, side: float) -> np.ndarray:
    """The last double below (``side`` -1) or above (1) each finite ``x`` that still matches it, by bisection."""
    near = _ordered_bits(x.view(np.int64))
    far = _ordered_bits(np.full(len(x), side * np.finfo(float).max).view(np.int64))
    with np.errstate(over="ignore"):
        for _ in range(66):
            middle = (near >> 1) + (far >> 1) + (near & far & 1)
            middle = np.where((middle == near) & (near != far), far, middle)
            matches = 1.0 - np.abs(_ordered_bits(middle).view(np.float64) - x) > threshold
            near, far = np.where(matches, middle, near), np.where(matches, far, np.where(middle == far, near, middle))
    return _ordered_bits(near).view(np.float64)


def _counted_so_far(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each band edge of a sorted slice, the baseline hosts before it in the slice; last, those in all of it."""
    part, seen, flagged = TaskContext.get().partitionId(), 0, 0

    def rows(ids, thresholds, signs, n, f):
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(n), part, np.int32)), ids, thresholds, signs, pa.array(n, pa.int64()), pa.array(f, pa.int64())],
                                          names=["slice", "id", "threshold", "sign", "n", "f"])

    for batch in batches:
        kind = batch["kind"].to_numpy()
        n = seen + np.cumsum(kind == 0)
        f = flagged + np.cumsum(batch["flagged"].to_numpy())
        if len(n):
            seen, flagged = int(n[-1]), int(f[-1])
        edge = pa.array(kind != 0)
        edges = batch.filter(edge)
        yield rows(edges["id"], edges["threshold"], edges["kind"], n[kind != 0], f[kind != 0])
    yield rows(pa.nulls(1, pa.int64()), pa.nulls(1, pa.int32()), pa.array([0], pa.int32()), [seen], [flagged])


def counts_by_threshold(hosts: DataFrame, baseline_vertices: DataFrame, thresholds: list[float]) -> DataFrame:
    """``(id, threshold, n, f)``: each host's matches and flagged matches, ``threshold`` being a position in the list.

    Hosts without a finite value have no row, nor has a threshold that nothing can exceed.  The two ends of each host's band are the
    last doubles that match, so they are sorted among the baseline values once, for all thresholds, and counts
    before them are subtracted.
    """
    usable = [(i, float(t)) for i, t in enumerate(thresholds) if t < 1.0]

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["stored_value"].to_numpy()
            for i, t in usable:
                for side in (-1, 1):
                    yield pa.RecordBatch.from_arrays(
                        [batch["id"], pa.array(np.full(len(x), i, np.int32)), pa.array(np.full(len(x), side, np.int32)), pa.array(_furthest_match(x, t, side)),
                         pa.array(np.zeros(len(x), np.int32))], names=["id", "threshold", "kind", "v", "flagged"])

    finite = is_finite(F.col("stored_value"))
    points = hosts.where(finite).select("id", "stored_value").mapInArrow(edges, "id bigint, threshold int, kind int, v double, flagged int")
    known = baseline_vertices.where(finite).select(
        "id", F.lit(None).cast("int").alias("threshold"), F.lit(0).alias("kind"),
        F.col("stored_value").alias("v"), F.coalesce("valuable_data", F.lit(False)).cast("int").alias("flagged"))
    slices = int(hosts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # equal values may be many, so they can span slices: the hash only deals them out
    placed = points.unionByName(known).repartitionByRange(slices, "v", "kind", F.xxhash64("id")).sortWithinPartitions("v", "kind")
    counted = placed.mapInArrow(_counted_so_far, "slice int, id bigint, threshold int, sign int, n bigint, f bigint").checkpoint(eager=True)
    whole = sorted(counted.where("sign = 0").select("slice", "n", "f").collect())  # one row per slice
    before, n, f = [], 0, 0
    for row in whole:
        before.append((row["slice"], n, f))
        n, f = n + row["n"], f + row["f"]
    offsets = F.broadcast(hosts.sparkSession.createDataFrame(before, "slice int, _n bigint, _f bigint"))
    return counted.where("sign != 0").join(offsets, "slice").groupBy("id", "threshold").agg(
        F.sum(F.col("sign") * (F.col("n") + F.col("_n"))).alias("n"), F.sum(F.col("sign") * (F.col("f") + F.col("_f"))).alias("f"))


def pick_in_range(rows: DataFrame, ranked: DataFrame, draw_col: str) -> DataFrame:
    """Add ``match_id`` = the baseline host at rank ``lo + draw mod n`` (NULL when n is 0)."""
    r = rows.withColumn("_rank", F.when(F.col("n") > 0, F.col("lo") + F.col(draw_col) % F.col("n")))
    chosen = ranked.select(F.col("rank").alias("_rank"), "match_id", F.col("flagged").alias("match_flagged"))
    return r.join(chosen, "_rank", "left").drop("_rank")


def _count_at_or_below(points: DataFrame, ranked: DataFrame) -> DataFrame:
    """For points ``(qid, v)``: ``(qid, le)``, the number of baseline values ``<= v``."""
    pts = points.select("v", F.lit(2).alias("kind"), "qid")
    base = ranked.select(F.col("match_value").alias("v"), F.lit(1).alias("kind"), F.lit(None).cast("bigint").alias("qid"))
    allp = dense_index(pts.unionByName(base).withColumn("_g", F.lit(0)), ["_g"], ["v", "kind", "qid"], idx_col="_pos")
    only = dense_index(pts.withColumn("_g", F.lit(0)), ["_g"], ["v", "kind", "qid"], idx_col="_qpos")
    j = allp.where(F.col("kind") == 2).join(only.select("qid", "_qpos"), "qid")
    return j.select("qid", (F.col("_pos") - F.col("_qpos")).alias("le"))


def nearest_baseline(queries: DataFrame, ranked: DataFrame) -> DataFrame:
    """For queries ``(qid, x)``: the nearest finite baseline host by ``|b - x|``, ties to the
    smaller id: ``(qid, nearest_id, nearest_flagged, nearest_diff, nearest_ties)``, where
    ``nearest_ties`` counts the baseline hosts at that same distance."""
    q = queries.where(is_finite(F.col("x")))
    le = _count_at_or_below(q.select("qid", F.col("x").alias("v")), ranked)
    groups = ranked.groupBy("match_value").agg(F.min("rank").alias("_first"), F.count(F.lit(1)).alias("_size"))
    rows = ranked.join(groups, "match_value")
    below = rows.select(F.col("rank").alias("_p"), F.col("match_value").alias("_vp"), F.col("_first").alias("_fp"),
                        F.col("_size").alias("_sp"))
    above = rows.select(F.col("rank").alias("_q"), F.col("match_value").alias("_vq"), F.col("_size").alias("_sq"))
    firsts = ranked.select(F.col("rank").alias("_fp"), F.col("match_id").alias("_idp"), F.col("flagged").alias("_flp"))
    seconds = ranked.select(F.col("rank").alias("_q"), F.col("match_id").alias("_idq"), F.col("flagged").alias("_flq"))
    r = q.join(le, "qid").withColumn("_p", F.col("le") - 1).withColumn("_q", F.col("le"))
    r = r.join(below, "_p", "left").join(above, "_q", "left").join(firsts, "_fp", "left").join(seconds, "_q", "left")
    dp = F.abs(F.col("_vp") - F.col("x"))
    dq = F.abs(F.col("_vq") - F.col("x"))
    take_p = F.col("_idq").isNull() | (F.col("_idp").isNotNull() & (
        (dp < dq) | ((dp == dq) & (F.col("_idp") < F.col("_idq")))))
    diff = F.when(take_p, dp).otherwise(dq)
    ties = F.coalesce(F.when(dp == diff, F.col("_sp")), F.lit(0)) + F.coalesce(F.when(dq == diff, F.col("_sq")), F.lit(0))
    return r.select(
        "qid",
        F.when(take_p, F.col("_idp")).otherwise(F.col("_idq")).alias("nearest_id"),
        F.when(take_p, F.col("_flp")).otherwise(F.col("_flq")).alias("nearest_flagged"),
        diff.alias("nearest_diff"),
        ties.cast("bigint").alias("nearest_ties"),
    ).where(F.col("nearest_id").isNotNull())
