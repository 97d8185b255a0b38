"""Record linkage by value similarity.

A current host links to baseline hosts whose stored value is similar:
``1 - |b - x| > threshold``, strictly and in doubles, both values finite.  The
band join is planned as an equi-join on value buckets of width slightly above
``1 - threshold``: each candidate falls in the probe's bucket or a neighbour,
so the exploded side is matched by hash join and the exact predicate filters
the candidates.  No nested loop or Cartesian product is planned.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplink.functions.draws import MATCH, draw
from snaplink.functions.similarity import is_finite, value_similarity
from snaplink.operators.indexing import dense_index

# Bucket numbers are clamped so that floor() of a huge value cannot overflow a BIGINT.  Up to this
# limit a double still tells neighbouring buckets apart.
_BUCKET_LIMIT = float(2**52)
# Buckets are 1 % wider than the match band, so rounding cannot push a match two buckets away.
_BUCKET_SLACK = 1.01

OUTCOMES = ["no_match", "not_flagged", "confirmed", "unconfirmed"]

# Above this many candidate pairs, counts and picks use rank ranges instead of listing pairs.
PAIR_LIMIT = 50_000_000
# Few bytes can make many pairs, so tasks are planned by the pairs they make.
PAIRS_PER_TASK = 500_000
# Up to this many candidate pairs, or hosts to link, are sent to every task (about 80 MB).
FEW_PAIRS = 1_000_000


def _bucket(value, width):
    q = value / (width if isinstance(width, Column) else F.lit(width))
    return F.floor(F.least(F.greatest(q, F.lit(-_BUCKET_LIMIT)), F.lit(_BUCKET_LIMIT))).cast("bigint")


def similarity_join(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    left_id: str = "id",
    left_value: str = "stored_value",
    right_id: str = "id",
    right_value: str = "stored_value",
) -> DataFrame:
    """Every pair ``(id, match_id, value, match_value, score)`` with ``score > threshold``.

    ``left`` is the probe side (current hosts), ``right`` the matched side
    (baseline hosts).  NULL, NaN and infinite values take part in no pair.
    A threshold of 1 or more, or NaN, gives no rows.
    """
    spark = left.sparkSession
    out_schema = "id bigint, match_id bigint, value double, match_value double, score double"
    t = float(threshold)
    if math.isnan(t) or t >= 1.0:
        return spark.createDataFrame([], out_schema)
    width = _BUCKET_SLACK * (1.0 - t)
    probe = left.where(is_finite(F.col(left_value))).select(
        F.col(left_id).alias("id"), F.col(left_value).alias("value")
    ).withColumn("_b", _bucket(F.col("value"), width))
    build = right.where(is_finite(F.col(right_value))).select(
        F.col(right_id).alias("match_id"), F.col(right_value).alias("match_value")
    ).withColumn("_b0", _bucket(F.col("match_value"), width))
    build = build.withColumn("_b", F.explode(F.array(F.col("_b0") - 1, F.col("_b0"), F.col("_b0") + 1)))
    pairs = probe.join(build, "_b").withColumn("score", value_similarity(F.col("value"), F.col("match_value")))
    return pairs.where(F.col("score") > F.lit(t)).select("id", "match_id", "value", "match_value", "score")


def candidate_pair_estimate(left: DataFrame, right: DataFrame, threshold: float,
                            left_value: str = "stored_value", right_value: str = "stored_value") -> int:
    """The number of candidate pairs the bucketed join would produce, from bucket histograms.

    An upper bound on the matching pairs, computed from two small aggregates.
    """
    t = float(threshold)
    if math.isnan(t) or t >= 1.0:
        return 0
    width = _BUCKET_SLACK * (1.0 - t)
    lh = left.where(is_finite(F.col(left_value))).groupBy(_bucket(F.col(left_value), width).alias("_b")).agg(
        F.count(F.lit(1)).alias("_l"))
    rh = right.where(is_finite(F.col(right_value))).groupBy(_bucket(F.col(right_value), width).alias("_b0")).agg(
        F.count(F.lit(1)).alias("_r"))
    rh = rh.withColumn("_b", F.explode(F.array(F.col("_b0") - 1, F.col("_b0"), F.col("_b0") + 1)))
    est = lh.join(rh, "_b").agg(F.sum(F.col("_l").cast("double") * F.col("_r"))).first()[0]
    return int(est or 0)


def choose_method(left: DataFrame, right: DataFrame, threshold: float, method: str = "auto") -> tuple[str, int | None]:
    """``("pairs", estimate)`` when the checked candidate count is at most ``PAIR_LIMIT``,
    else ``("ranks", estimate)``; a forced method comes back with no estimate."""
    if method != "auto":
        return method, None
    est = candidate_pair_estimate(left, right, threshold)
    return ("pairs" if est <= PAIR_LIMIT else "ranks"), est


def match_index(pairs: DataFrame, largest: int | None = None, keys: list[str] | None = None) -> DataFrame:
    """Number each host's matches by ``(match_value, match_id)``: adds ``idx`` and ``n_matches``.

    ``largest`` is a known bound on any host's matches (such as the candidate estimate); ``keys`` tell
    hosts apart, by default their ids."""
    return dense_index(pairs, keys or ["id"], ["match_value", "match_id"], idx_col="idx", size_col="n_matches",
                       largest=largest)


def pick_matches(visits: DataFrame, indexed: DataFrame, seed, step_col: str | None = "step",
                 keys: list[str] | None = None, extra: list[str] | None = None, few: bool = False) -> DataFrame:
    """Add ``n_matches`` and ``match_id`` = pick('match', id, step) among the visit's matches.

    ``indexed`` is the output of :func:`match_index`; ``seed`` is a number or
    a column (one seed per visit row).  Visits without matches
    get ``n_matches = 0`` and a NULL ``match_id``.  The columns ``extra`` of the picked match are added too.
    ``few`` says that there are at most ``FEW_PAIRS`` matches: then they are sent to the visits, so that a vertex
    with a large share of all visits doesn't land in one task.
    """
    keys = keys or ["id"]

    def sent(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if few else table

    counts = sent(indexed.select(*keys, "n_matches").distinct())
    step = F.col(step_col) if step_col else F.lit(0)
    with_n = visits.join(counts, keys, "left").withColumn("n_matches", F.coalesce("n_matches", F.lit(0)).cast("bigint"))
    with_n = with_n.withColumn(
        "_idx", F.when(F.col("n_matches") > 0, draw(seed, MATCH, F.col("id"), step) % F.col("n_matches"))
    )
    chosen = sent(indexed.select(*keys, F.col("idx").alias("_idx"), "match_id", *(extra or [])))
    return with_n.join(chosen, [*keys, "_idx"], "left").drop("_idx")


def mark_known_flagged(links: DataFrame, flagged: DataFrame, match_col: str = "match_id") -> DataFrame:
    """Add ``match_flagged``: the match is in the flagged set (NULL when there is no match)."""
    known = flagged.select(F.col("id").alias("_flagged_id")).distinct().withColumn("_known", F.lit(True))
    joined = links.join(known, F.col(match_col) == F.col("_flagged_id"), "left")
    return joined.withColumn(
        "match_flagged", F.when(F.col(match_col).isNotNull(), F.coalesce("_known", F.lit(False)))
    ).drop("_flagged_id", "_known")


def outcome(match_id, valuable_data, match_flagged):
    """The link outcome: no_match, not_flagged, confirmed or unconfirmed, first that applies."""
    return (
        F.when(match_id.isNull(), F.lit("no_match"))
        .when(~F.coalesce(valuable_data, F.lit(False)), F.lit("not_flagged"))
        .when(match_flagged, F.lit("confirmed"))
        .otherwise(F.lit("unconfirmed"))
    )


def classify_links(links: DataFrame) -> DataFrame:
    """Add ``outcome`` to rows with ``match_id``, ``valuable_data`` and ``match_flagged``."""
    return links.withColumn("outcome", outcome(F.col("match_id"), F.col("valuable_data"), F.col("match_flagged")))


def pick_by_ranks(rows: DataFrame, hosts: DataFrame, baseline_vertices: DataFrame, threshold: float, seed,
                  step_col: str | None = "step") -> DataFrame:
    """Like :func:`pick_matches` but from rank ranges: adds ``n_matches``, ``match_id`` and
    ``match_flagged`` without listing pairs.  ``hosts`` gives ``(id, stored_value)``."""
    from snaplink.operators.rank_linkage import match_ranges, pick_in_range, ranked_baseline

    ranked = ranked_baseline(baseline_vertices)
    queries = hosts.select(F.col("id").alias("qid"), F.col("stored_value").alias("x"))
    ranges = match_ranges(queries, ranked, threshold).withColumnRenamed("qid", "id")
    step = F.col(step_col) if step_col else F.lit(0)
    r = rows.join(ranges, "id", "left").fillna(0, ["n", "lo"])
    r = r.withColumn("_d", draw(seed, MATCH, F.col("id"), step))
    out = pick_in_range(r, ranked, "_d").drop("_d", "lo")
    out = out.withColumn("match_flagged", F.when(F.col("match_id").isNotNull(), F.col("match_flagged")))
    return out.withColumnRenamed("n", "n_matches")


def link_visits(
    visits: DataFrame,
    current_vertices: DataFrame,
    baseline_vertices: DataFrame,
    threshold: float,
    seed,
    step_col: str = "step",
    method: str = "auto",
) -> DataFrame:
    """Link each visit ``(…, step, id)`` to one similar baseline vertex and label it.

    Only the visited ids are matched.  With few candidate pairs (checked) the
    pairs are listed; otherwise matches are picked by rank range.  Adds
    ``valuable_data``, ``n_matches``, ``match_id``, ``match_flagged`` and ``outcome``.
    """
    visited = visits.select("id").distinct().join(current_vertices.select("id", "stored_value", "valuable_data"), "id")
    attrs = current_vertices.select("id", "valuable_data")
    chosen, estimate = choose_method(visited, baseline_vertices, threshold, method)
    if chosen == "ranks":
        picked = pick_by_ranks(visits, visited, baseline_vertices, threshold, seed, step_col)
        return classify_links(picked.join(attrs, "id", "left"))
    pairs = similarity_join(visited, baseline_vertices, threshold)
    picked = pick_matches(visits, match_index(pairs, estimate), seed, step_col)
    picked = picked.join(attrs, "id", "left")
    marked = mark_known_flagged(picked, baseline_vertices.where(F.col("valuable_data")))
    return classify_links(marked)


def _sides_by_threshold(left: DataFrame, right: DataFrame, thresholds: list[float]) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join on ``(threshold, _b)`` that finds the candidates for several thresholds.

    ``left`` has ``id``, ``stored_value`` and a ``threshold`` of its own in each row, one of ``thresholds``; the right side
    is put into buckets once for each of them.
    """
    width = F.lit(_BUCKET_SLACK) * (F.lit(1.0) - F.col("threshold"))
    finite = is_finite(F.col("stored_value"))
    probe = left.where(finite & (F.col("threshold") < 1)).select("threshold", "id", F.col("stored_value").alias("value"))
    probe = probe.withColumn("_own", _bucket(F.col("value"), width))
    probe = probe.withColumn("_b", F.explode(F.array(F.col("_own") - 1, F.col("_own"), F.col("_own") + 1))).drop("_own")
    usable = [F.lit(float(t)) for t in thresholds if t is not None and t < 1] or [F.lit(None).cast("double")]
    build = right.where(finite).select(
        F.col("id").alias("match_id"), F.col("stored_value").alias("match_value"), F.coalesce("valuable_data", F.lit(False)).alias("match_flagged"),
        F.explode(F.array(*usable)).alias("threshold"))
    return probe, build.withColumn("_b", _bucket(F.col("match_value"), width))


def link_visits_by_threshold(visits: DataFrame, current_vertices: DataFrame, baseline_vertices: DataFrame,
                             thresholds: list[float], seed, method: str = "auto") -> DataFrame:
    """:func:`link_visits` for visits that each have a ``threshold``, one of the few in ``thresholds``.

    All are linked in one plan, whose size doesn't depend on how many there are.  Only if the buckets
    hold too many candidate pairs for that is each threshold linked by rank ranges.  The hosts are matched first, each once,
    however often it was visited; a walk that circles for millions of steps only looks its few hosts up.
    """
    hosts = current_vertices.select("id", "stored_value", "valuable_data")
    keys, bucket = ["threshold", "id"], ["threshold", "_b"]
    visited = visits.select(*keys).distinct().checkpoint(eager=True)
    few_hosts = visited.count() <= FEW_PAIRS // 10

    def sent(table: DataFrame, few: bool) -> DataFrame:
        return F.broadcast(table) if few else table

    visited = sent(visited, few_hosts).join(hosts, "id").checkpoint(eager=True)
    probe, build = _sides_by_threshold(visited, baseline_vertices, thresholds)
    if few_hosts:
        build = build.join(F.broadcast(probe.select(*bucket).distinct()), bucket, "left_semi")
    number = largest = None
    if method == "auto":
        sizes = [side.groupBy(*bucket).agg(F.count("*").cast("double").alias(f"_n{i}")) for i, side in enumerate([probe, build])]
        found = sizes[0].join(sizes[1], bucket).agg(F.sum(F.col("_n0") * F.col("_n1")), F.max("_n1")).first()
        number, largest = int(found[0] or 0), 3 * int(found[1] or 0)  # a host looks into three buckets
    if method == "ranks" or (number or 0) > PAIR_LIMIT:
        parts = [link_visits(visits.where(F.col("threshold").eqNullSafe(F.lit(t))), current_vertices, baseline_vertices, t, seed, method="ranks")
                 for t in thresholds]
        return reduce(DataFrame.unionByName, parts)
    tasks = (number or 0) // PAIRS_PER_TASK

    def dealt(table: DataFrame, by: list[str]) -> DataFrame:
        return table.repartition(tasks, *by) if tasks > 1 else table

    pairs = dealt(probe, bucket).join(dealt(build, bucket), bucket).where(
        value_similarity(F.col("value"), F.col("match_value")) > F.col("threshold"))
    pairs = dealt(pairs.select(*keys, "match_id", "match_value", "match_flagged"), keys)
    few_pairs = number is not None and number <= FEW_PAIRS
    indexed = match_index(pairs, largest, keys).checkpoint(eager=True)
    picked = pick_matches(visits, indexed, seed, keys=keys, extra=["match_flagged"], few=few_pairs)
    flags = sent(visited.select("id", "valuable_data").distinct(), few_hosts)
    return classify_links(picked.join(flags, "id", "left"))
