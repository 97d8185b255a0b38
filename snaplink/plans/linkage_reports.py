"""Linkage reports: similar pairs, sampled links, expected outcomes and link quality.

Every report links current hosts to baseline hosts by value similarity (see
:mod:`snaplink.operators.linkage`) with the shipped threshold of 0.999 unless
it sweeps thresholds itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplink.operators import snapshot as snap
from snaplink.operators.linkage import (
    OUTCOMES,
    choose_method,
    classify_links,
    mark_known_flagged,
    match_index,
    pick_by_ranks,
    pick_matches,
    similarity_join,
)
from snaplink.operators.rank_linkage import counts_by_threshold
from snaplink.plans import tables
from snaplink.plans.oracle import BOTH_VERTICES, draw, similar

THRESHOLD = 0.999
SEED = 42


def _vertices(spark: SparkSession, data_dir: str):
    return snap.vertices(tables.baseline(spark, data_dir)), snap.vertices(tables.current(spark, data_dir))


PAIRS_CTE = f"""{BOTH_VERTICES},
p AS (SELECT c.id, b.id AS match_id, c.stored_value AS value, b.stored_value AS match_value,
             1e0 - abs(b.stored_value - c.stored_value) AS score, b.valuable_data AS match_flagged
      FROM cur_v c JOIN base_v b ON {similar('c.stored_value', 'b.stored_value', '999e-3')})"""


def similarity_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base_v, cur_v = _vertices(spark, data_dir)
    return similarity_join(cur_v, base_v, THRESHOLD)


SIMILARITY_JOIN_SQL = f"WITH {PAIRS_CTE} SELECT id, match_id, value, match_value, score FROM p"


def mark_known_flagged_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base_v, cur_v = _vertices(spark, data_dir)
    pairs = similarity_join(cur_v, base_v, THRESHOLD)
    return mark_known_flagged(pairs, snap.flagged_vertices(base_v)).select("id", "match_id", "match_flagged")


MARK_KNOWN_FLAGGED_SQL = f"WITH {PAIRS_CTE} SELECT id, match_id, match_flagged FROM p"


def sample_match(cur_v: DataFrame, base_v: DataFrame, threshold: float, seed: int, method: str = "auto") -> DataFrame:
    """``(id, valuable_data, n_matches, match_id)``: one uniform match per current vertex, at step 0.

    Pairs are listed when their checked number is small, else matches are
    picked by rank range (see :mod:`snaplink.operators.rank_linkage`).
    """
    rows = cur_v.select("id", "valuable_data")
    chosen, estimate = choose_method(cur_v, base_v, threshold, method)
    if chosen == "ranks":
        return pick_by_ranks(rows, cur_v, base_v, threshold, seed, step_col=None).drop("match_flagged")
    pairs = similarity_join(cur_v, base_v, threshold)
    return pick_matches(rows, match_index(pairs, estimate), seed, step_col=None)


def sample_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base_v, cur_v = _vertices(spark, data_dir)
    return sample_match(cur_v, base_v, THRESHOLD, SEED).select("id", "n_matches", "match_id")


PICKS_CTE = f"""{PAIRS_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY match_value, match_id) - 1 AS idx,
             count(*) OVER (PARTITION BY id) AS n FROM p),
pick AS (SELECT id, match_id, match_flagged, n FROM r WHERE idx = {draw('42', 'match', 'id', '0')} % n),
links AS (SELECT c.id, c.valuable_data, coalesce(pick.n, 0) AS n_matches, pick.match_id, pick.match_flagged,
                 CASE WHEN pick.match_id IS NULL THEN 'no_match' WHEN NOT c.valuable_data THEN 'not_flagged'
                      WHEN pick.match_flagged THEN 'confirmed' ELSE 'unconfirmed' END AS outcome
          FROM cur_v c LEFT JOIN pick ON c.id = pick.id)"""

SAMPLE_MATCH_SQL = f"WITH {PICKS_CTE} SELECT id, n_matches, match_id FROM links"


def classify_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base_v, cur_v = _vertices(spark, data_dir)
    picked = sample_match(cur_v, base_v, THRESHOLD, SEED)
    marked = mark_known_flagged(picked, snap.flagged_vertices(base_v))
    return classify_links(marked).select("id", "valuable_data", "match_id", "match_flagged", "outcome")


CLASSIFY_LINKS_SQL = f"WITH {PICKS_CTE} SELECT id, valuable_data, match_id, match_flagged, outcome FROM links"


def single_step_linkage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    links = classify_links_job(spark, data_dir)
    return links.groupBy("outcome").agg(F.count(F.lit(1)).alias("vertices"))


SINGLE_STEP_LINKAGE_SQL = f"WITH {PICKS_CTE} SELECT outcome, count(*) AS vertices FROM links GROUP BY 1"


def match_counts(cur_v: DataFrame, base_v: DataFrame, threshold: float, method: str = "auto") -> DataFrame:
    """Per current vertex: ``(id, valuable_data, n, f)`` = matches and flagged matches (0 if none).

    Counted from the ends of each vertex's band among the sorted baseline values, or from listed pairs (``method`` "pairs").
    """
    if method != "pairs":
        counts = counts_by_threshold(cur_v, base_v, [threshold]).drop("threshold")
        return cur_v.select("id", "valuable_data").join(counts, "id", "left").fillna(0, ["n", "f"])
    pairs = similarity_join(cur_v, base_v, threshold)
    flagged = base_v.where(F.col("valuable_data")).select(F.col("id").alias("match_id"), F.lit(1).alias("_f"))
    per = pairs.join(flagged, "match_id", "left").groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.col("_f")).alias("f")
    )
    return cur_v.select("id", "valuable_data").join(per, "id", "left").fillna(0, ["n", "f"])


def expected_outcomes(cur_v: DataFrame, base_v: DataFrame, threshold: float) -> DataFrame:
    """``(outcome, expected_vertices)``: expected vertices per outcome over all uniform picks."""
    spark = cur_v.sparkSession
    m = match_counts(cur_v, base_v, threshold)
    has = F.col("n") > 0
    flagged_with = has & F.col("valuable_data")
    totals = m.agg(
        F.sum(F.when(~has, 1.0).otherwise(0.0)).alias("no_match"),
        F.sum(F.when(has & ~F.col("valuable_data"), 1.0).otherwise(0.0)).alias("not_flagged"),
        F.sum(F.when(flagged_with, F.col("f") / F.col("n")).otherwise(0.0)).alias("confirmed"),
        F.sum(F.when(flagged_with, (F.col("n") - F.col("f")) / F.col("n")).otherwise(0.0)).alias("unconfirmed"),
    )
    stacked = totals.select(
        F.explode(
            F.array(*[F.struct(F.lit(o).alias("outcome"), F.coalesce(F.col(o), F.lit(0.0)).alias("expected_vertices"))
                      for o in OUTCOMES])
        ).alias("r")
    ).select("r.*")
    return stacked


def expected_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base_v, cur_v = _vertices(spark, data_dir)
    return expected_outcomes(cur_v, base_v, THRESHOLD)


COUNTS_CTE = f"""{PAIRS_CTE},
m AS (SELECT c.id, c.valuable_data, count(p.match_id) AS n, count(p.match_id) FILTER (WHERE p.match_flagged) AS f
      FROM cur_v c LEFT JOIN p ON c.id = p.id GROUP BY c.id, c.valuable_data)"""

EXPECTED_OUTCOMES_SQL = f"""WITH {COUNTS_CTE}
SELECT 'no_match' AS outcome, coalesce(sum(CASE WHEN n = 0 THEN 1e0 ELSE 0e0 END), 0e0) AS expected_vertices FROM m
UNION ALL SELECT 'not_flagged', coalesce(sum(CASE WHEN n > 0 AND NOT valuable_data THEN 1e0 ELSE 0e0 END), 0e0) FROM m
UNION ALL SELECT 'confirmed', coalesce(sum(CASE WHEN n > 0 AND valuable_data THEN f / n ELSE 0e0 END), 0e0) FROM m
UNION ALL SELECT 'unconfirmed', coalesce(sum(CASE WHEN n > 0 AND valuable_data THEN (n - f) / n ELSE 0e0 END), 0e0) FROM m
"""


def reidentification_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base_v, cur_v = _vertices(spark, data_dir)
    m = match_counts(cur_v, base_v, THRESHOLD).where(F.col("n") > 0)
    return m.select(
        "id", "valuable_data", F.col("n").cast("bigint").alias("n_matches"), F.col("f").cast("bigint").alias("n_flagged"),
        (F.col("f") / F.col("n")).alias("confirm_probability"),
    )


REIDENTIFICATION_RISK_SQL = f"""WITH {COUNTS_CTE}
SELECT id, valuable_data, n AS n_matches, f AS n_flagged, f / n AS confirm_probability FROM m WHERE n > 0"""

SENSITIVITY_THRESHOLDS = [0.9, 0.99, 0.999, 0.9999]


def threshold_sensitivity(cur_v: DataFrame, base_v: DataFrame, thresholds: list[float]) -> DataFrame:
    """Per threshold: ``(threshold, pairs, no_match, expected_confirmed, expected_unconfirmed)``."""
    total = cur_v.agg(F.count("*").alias("_total"))
    flags = cur_v.where("valuable_data").select("id", F.lit(True).alias("_flag"))
    matched = counts_by_threshold(cur_v, base_v, thresholds).where("n > 0").join(flags, "id", "left")
    sums = matched.groupBy("threshold").agg(
        F.sum("n").alias("pairs"), F.count("*").alias("_matched"),
        F.sum(F.when(F.col("_flag"), F.col("f") / F.col("n"))).alias("expected_confirmed"),
        F.sum(F.when(F.col("_flag"), (F.col("n") - F.col("f")) / F.col("n"))).alias("expected_unconfirmed"))
    listed = cur_v.sparkSession.createDataFrame([(i, float(t)) for i, t in enumerate(thresholds)], "_i int, threshold double")
    out = listed.join(sums.withColumnRenamed("threshold", "_i"), "_i", "left").crossJoin(F.broadcast(total)).fillna(0)
    return out.select("threshold", "pairs", (F.col("_total") - F.col("_matched")).alias("no_match"), "expected_confirmed", "expected_unconfirmed")


def threshold_sensitivity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base_v, cur_v = _vertices(spark, data_dir)
    return threshold_sensitivity(cur_v, base_v, SENSITIVITY_THRESHOLDS)


def _sensitivity_sql(t: str) -> str:
    return f"""SELECT CAST({t} AS DOUBLE) AS threshold, CAST(coalesce(sum(n), 0) AS BIGINT) AS pairs,
       count(*) FILTER (WHERE n = 0) AS no_match,
       coalesce(sum(CASE WHEN n > 0 AND valuable_data THEN f / n END), 0e0) AS expected_confirmed,
       coalesce(sum(CASE WHEN n > 0 AND valuable_data THEN (n - f) / n END), 0e0) AS expected_unconfirmed
FROM (SELECT c.id, c.valuable_data, count(b.id) AS n, count(b.id) FILTER (WHERE b.valuable_data) AS f
      FROM cur_v c LEFT JOIN base_v b ON {similar('c.stored_value', 'b.stored_value', t)}
      GROUP BY c.id, c.valuable_data)"""


THRESHOLD_SENSITIVITY_SQL = f"WITH {BOTH_VERTICES} " + "\nUNION ALL\n".join(
    _sensitivity_sql(t) for t in ["9e-1", "99e-2", "999e-3", "9999e-4"]
)


def identity_linkage_quality(cur_v: DataFrame, base_v: DataFrame, threshold: float, method: str = "auto") -> DataFrame:
    """How often a host in both snapshots is recognised as itself: one row of counts.

    With many candidate pairs (checked) the counts come from rank ranges and
    the nearest baseline value instead of from listed pairs.
    """
    shared = cur_v.select("id").join(base_v.select("id"), "id")
    if choose_method(cur_v.join(shared, "id", "left_semi"), base_v, threshold, method)[0] == "ranks":
        return _identity_by_ranks(cur_v, base_v, shared, threshold)
    pairs = similarity_join(cur_v.join(shared, "id", "left_semi"), base_v, threshold)
    pairs = pairs.withColumn("_d", F.abs(F.col("match_value") - F.col("value")))
    per = pairs.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.when(F.col("match_id") == F.col("id"), F.col("_d"))).alias("_self_d"),
        F.min("_d").alias("_min_d"),
    )
    at_min = pairs.join(per.select("id", "_min_d"), "id").where(F.col("_d") == F.col("_min_d")).groupBy("id").agg(
        F.count(F.lit(1)).alias("_n_min")
    )
    per = per.join(at_min, "id", "left")
    s = shared.join(per, "id", "left")
    self_matched = F.col("_self_d").isNotNull()
    self_nearest = self_matched & (F.col("_self_d") == F.col("_min_d")) & (F.col("_n_min") == 1)
    return s.agg(
        F.count(F.lit(1)).alias("shared"),
        F.count_if(self_matched).cast("bigint").alias("self_matched"),
        F.count_if(F.coalesce(self_nearest, F.lit(False))).cast("bigint").alias("self_nearest"),
        F.count_if(self_matched & (F.col("n") > 1)).cast("bigint").alias("ambiguous"),
        F.count_if(F.col("n").isNull()).cast("bigint").alias("unmatched"),
    )


def identity_linkage_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base_v, cur_v = _vertices(spark, data_dir)
    return identity_linkage_quality(cur_v, base_v, THRESHOLD)


IDENTITY_LINKAGE_QUALITY_SQL = f"""WITH {PAIRS_CTE},
s AS (SELECT c.id FROM cur_v c JOIN base_v b ON c.id = b.id),
d AS (SELECT p.id, p.match_id, abs(p.match_value - p.value) AS d FROM p JOIN s ON p.id = s.id),
per AS (SELECT id, count(*) AS n, max(CASE WHEN match_id = id THEN d END) AS self_d, min(d) AS min_d FROM d GROUP BY id),
nm AS (SELECT d.id, count(*) AS n_min FROM d JOIN per ON d.id = per.id AND d.d = per.min_d GROUP BY d.id),
j AS (SELECT s.id, per.n, per.self_d, per.min_d, nm.n_min FROM s LEFT JOIN per ON s.id = per.id LEFT JOIN nm ON s.id = nm.id)
SELECT count(*) AS shared, count(*) FILTER (WHERE self_d IS NOT NULL) AS self_matched,
       count(*) FILTER (WHERE self_d IS NOT NULL AND self_d = min_d AND n_min = 1) AS self_nearest,
       count(*) FILTER (WHERE self_d IS NOT NULL AND n > 1) AS ambiguous,
       count(*) FILTER (WHERE n IS NULL) AS unmatched
FROM j"""


def _identity_by_ranks(cur_v: DataFrame, base_v: DataFrame, shared: DataFrame, threshold: float) -> DataFrame:
    from snaplink.functions.similarity import similar
    from snaplink.operators.rank_linkage import match_ranges, nearest_baseline, ranked_baseline

    ranked = ranked_baseline(base_v)
    hosts = cur_v.join(shared, "id", "left_semi").select(F.col("id").alias("qid"), F.col("stored_value").alias("x"))
    ranges = match_ranges(hosts, ranked, threshold)
    near = nearest_baseline(hosts, ranked)
    own = base_v.select(F.col("id").alias("qid"), F.col("stored_value").alias("_own"))
    s = hosts.join(ranges, "qid", "left").join(near, "qid", "left").join(own, "qid")
    self_matched = similar(F.col("x"), F.col("_own"), threshold)
    self_nearest = self_matched & (F.col("nearest_id") == F.col("qid")) & (F.col("nearest_ties") == 1)
    return s.agg(
        F.count(F.lit(1)).alias("shared"),
        F.count_if(self_matched).cast("bigint").alias("self_matched"),
        F.count_if(F.coalesce(self_nearest, F.lit(False))).cast("bigint").alias("self_nearest"),
        F.count_if(self_matched & (F.col("n") > 1)).cast("bigint").alias("ambiguous"),
        F.count_if(F.coalesce(F.col("n"), F.lit(0)) == 0).cast("bigint").alias("unmatched"),
    )


def lookalike_candidates(cur_v: DataFrame, base_v: DataFrame, threshold: float, method: str = "auto") -> DataFrame:
    """New flagged current hosts imitating a baseline host: ``(id, stored_value, n_matches,
    nearest_id, nearest_flagged)``; from rank ranges when the checked pair count is large."""
    new_flagged = cur_v.where(F.col("valuable_data")).join(base_v.select("id"), "id", "left_anti")
    if choose_method(new_flagged, base_v, threshold, method)[0] == "ranks":
        from snaplink.operators.rank_linkage import match_ranges, nearest_baseline, ranked_baseline

        ranked = ranked_baseline(base_v)
        q = new_flagged.select(F.col("id").alias("qid"), F.col("stored_value").alias("x"))
        r = match_ranges(q, ranked, threshold).where(F.col("n") > 0).join(nearest_baseline(q, ranked), "qid")
        return r.join(new_flagged.select(F.col("id").alias("qid"), "stored_value"), "qid").select(
            F.col("qid").alias("id"), "stored_value", F.col("n").alias("n_matches"), "nearest_id", "nearest_flagged")
    pairs = similarity_join(new_flagged, base_v, threshold)
    pairs = mark_known_flagged(pairs, snap.flagged_vertices(base_v))
    best = F.min(F.struct(F.abs(F.col("match_value") - F.col("value")).alias("d"), F.col("match_id"), F.col("match_flagged")))
    g = pairs.groupBy("id").agg(F.count(F.lit(1)).alias("n_matches"), best.alias("_best"))
    return g.join(new_flagged.select("id", "stored_value"), "id").select(
        "id", "stored_value", "n_matches", F.col("_best.match_id").alias("nearest_id"),
        F.col("_best.match_flagged").alias("nearest_flagged"),
    )


def lookalike_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base_v, cur_v = _vertices(spark, data_dir)
    return lookalike_candidates(cur_v, base_v, THRESHOLD)


LOOKALIKE_CANDIDATES_SQL = f"""WITH {PAIRS_CTE},
n AS (SELECT p.*, abs(p.match_value - p.value) AS d FROM p JOIN cur_v c ON p.id = c.id
      WHERE c.valuable_data AND c.id NOT IN (SELECT id FROM base_v)),
r AS (SELECT *, count(*) OVER (PARTITION BY id) AS n_matches,
             row_number() OVER (PARTITION BY id ORDER BY d, match_id) AS rn FROM n)
SELECT id, value AS stored_value, n_matches, match_id AS nearest_id, match_flagged AS nearest_flagged FROM r WHERE rn = 1"""

APPROX_THRESHOLDS = [0.999, 0.99]


def match_pair_count(cur_v: DataFrame, base_v: DataFrame, threshold: float, method: str = "auto") -> DataFrame:
    """The number of matching pairs: the sum of per-host match counts, which come from listed
    pairs or, when the checked pair count is large, from rank ranges."""
    counts = match_counts(cur_v, base_v, threshold, method)
    return counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("pairs")).select(
        F.lit(float(threshold)).alias("threshold"), "pairs"
    )


def approx_match_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base_v, cur_v = _vertices(spark, data_dir)
    parts = [match_pair_count(cur_v, base_v, t) for t in APPROX_THRESHOLDS]
    return parts[0].unionByName(parts[1])


def approx_value_quantiles(vertex_df: DataFrame, name: str, qs: list[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of finite stored values; rank error at most ``count / accuracy``."""
    from snaplink.functions.similarity import is_finite

    finite = vertex_df.where(is_finite(F.col("stored_value")))
    agg = finite.agg(F.percentile_approx("stored_value", F.array(*[F.lit(q) for q in qs]), accuracy).alias("v"))
    return agg.select(
        F.lit(name).alias("snapshot"),
        F.posexplode("v").alias("_i", "value"),
    ).select("snapshot", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"), "value")


QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_value_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base_v, cur_v = _vertices(spark, data_dir)
    return approx_value_quantiles(base_v, "baseline", QUANTILES).unionByName(
        approx_value_quantiles(cur_v, "current", QUANTILES)
    )
