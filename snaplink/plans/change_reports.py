"""Batch jobs over the topology change feed: merged snapshots and feed-quality reports."""

from __future__ import annotations

import datetime

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplink.functions.changes import EDGE_OPS, NODE_OPS, VALID_OPS
from snaplink.operators import changes as ch
from snaplink.operators import snapshot as snap
from snaplink.operators.ordered import session_starts, validity_periods
from snaplink.plans import tables
from snaplink.plans.oracle import edges_cte, vertices_cte
from snaplink.schema import SHORT_COMPONENT_COLUMNS
from snaplink.session import work_dir
from snaplink.sources import sinks
from snaplink.sources.components import read_components, to_component_rows

AS_OF = datetime.datetime(2026, 6, 4, tzinfo=datetime.timezone.utc)


def utc_day(timestamp: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def _dc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.distinct_changes(tables.changes(spark, data_dir))


# ---------------------------------------------------------------- merging the feed


def apply_topology_changes_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    merged = ch.apply_topology_changes(snap.vertices(tables.current(spark, data_dir)), tables.changes(spark, data_dir))
    out_dir = out_dir or work_dir(spark, "merged-vertices")
    merged.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


_CHANGES_CTE = """dc AS (SELECT DISTINCT ON (change_id) *, lower(trim(op)) AS op_norm FROM topology_changes)"""

_MERGE_CTE = f"""{vertices_cte('current_snapshot', 'v')}, {_CHANGES_CTE},
nc AS (SELECT node_id, event_ts, change_id, op_norm, node.stored_value AS sv, coalesce(node.valuable_data, false) AS vd
       FROM dc WHERE op_norm IN ('node_upsert', 'node_delete') AND node_id IS NOT NULL
         AND (op_norm <> 'node_upsert' OR node IS NOT NULL) {{cut}}),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY event_ts DESC, change_id DESC) AS rn
                     FROM nc) WHERE rn = 1),
merged AS (SELECT coalesce(v.id, w.node_id) AS id,
                  CASE WHEN w.node_id IS NOT NULL THEN w.sv ELSE v.stored_value END AS stored_value,
                  CASE WHEN w.node_id IS NOT NULL THEN w.vd ELSE v.valuable_data END AS valuable_data,
                  w.node_id IS NOT NULL AS changed
           FROM v FULL JOIN w ON v.id = w.node_id
           WHERE w.op_norm IS NULL OR w.op_norm = 'node_upsert')"""

APPLY_TOPOLOGY_CHANGES_SQL = "WITH " + _MERGE_CTE.format(cut="") + " SELECT * FROM merged"


def node_state_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = ch.apply_topology_changes(
        snap.vertices(tables.current(spark, data_dir)), tables.changes(spark, data_dir), as_of=AS_OF
    )
    return merged.select("id", "stored_value", "valuable_data")


NODE_STATE_AS_OF_SQL = (
    "WITH " + _MERGE_CTE.format(cut="AND event_ts <= TIMESTAMPTZ '2026-06-04 00:00:00+00'")
    + " SELECT id, stored_value, valuable_data FROM merged"
)


def node_history(vertex_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Every node's record over time: ``(id, version, valid_from, valid_to, stored_value, valuable_data)``.

    The snapshot comes first, then the changes by event time; of several at one moment the last counts.  Periods
    begin with ``valid_from`` (NULL: with the snapshot) and end before ``valid_to`` (NULL: still valid).  A
    change to the same values doesn't begin a new one, and nothing is returned for times when a node is deleted.
    """
    record = F.struct("stored_value", "valuable_data")
    start = F.lit(-(1 << 63))  # before any change
    moments = ch.node_changes(changes).groupBy(F.col("node_id").alias("id"), F.unix_micros("event_ts").alias("at")).agg(
        F.max(F.struct("change_id", F.when(F.col("op_norm") == "node_upsert", record).alias("state"))).alias("last"))
    states = vertex_df.select("id", start.alias("at"), record.alias("state")).unionByName(moments.select("id", "at", "last.state"))
    periods = validity_periods(states, "id", "at", "state")
    return periods.select(
        "id", "version", F.when(F.col("from") > start, F.timestamp_micros("from")).alias("valid_from"),
        F.timestamp_micros("to").alias("valid_to"), "state.stored_value", "state.valuable_data")


def node_history_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the history table of the current snapshot and its change feed, and return it as written."""
    history = node_history(snap.vertices(tables.current(spark, data_dir)), tables.changes(spark, data_dir))
    out_dir = out_dir or work_dir(spark, "node-history")
    history.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


NODE_HISTORY_SQL = f"""WITH {vertices_cte('current_snapshot', 'v')}, {_CHANGES_CTE},
s AS (SELECT id, NULL AS since, true AS here, stored_value AS sv, valuable_data AS vd FROM v
      UNION ALL
      SELECT node_id, event_ts, op_norm = 'node_upsert', CASE WHEN op_norm = 'node_upsert' THEN node.stored_value END,
             CASE WHEN op_norm = 'node_upsert' THEN coalesce(node.valuable_data, false) END
      FROM dc WHERE node_id IS NOT NULL AND (op_norm = 'node_delete' OR op_norm = 'node_upsert' AND node IS NOT NULL)
      QUALIFY row_number() OVER (PARTITION BY node_id, event_ts ORDER BY change_id DESC) = 1),
p AS (SELECT *, lag(here, 1, false) OVER w AS h0, lag(sv) OVER w AS sv0, lag(vd) OVER w AS vd0 FROM s WINDOW w AS (PARTITION BY id ORDER BY since NULLS FIRST)),
c AS (SELECT *, lead(since) OVER (PARTITION BY id ORDER BY since NULLS FIRST) AS until FROM p
      WHERE (here, sv, vd) IS DISTINCT FROM (h0, sv0, vd0))
SELECT id, row_number() OVER (PARTITION BY id ORDER BY since NULLS FIRST) AS version, since AS valid_from, until AS valid_to,
       sv AS stored_value, vd AS valuable_data FROM c WHERE here"""


def apply_edge_changes_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    merged = ch.apply_edge_changes(snap.edges(tables.current(spark, data_dir)), tables.changes(spark, data_dir))
    out_dir = out_dir or work_dir(spark, "merged-edges")
    merged.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


APPLY_EDGE_CHANGES_SQL = f"""WITH {edges_cte('current_snapshot', 'e')}, {_CHANGES_CTE},
b AS (SELECT src, dst, count(*) AS n FROM e GROUP BY ALL),
c AS (SELECT from_id AS src, to_id AS dst, count(*) FILTER (WHERE op_norm = 'edge_add') AS a,
             count(*) FILTER (WHERE op_norm = 'edge_remove') AS r
      FROM dc WHERE op_norm IN ('edge_add', 'edge_remove') AND from_id IS NOT NULL AND to_id IS NOT NULL GROUP BY ALL),
j AS (SELECT coalesce(b.src, c.src) AS src, coalesce(b.dst, c.dst) AS dst,
             greatest(coalesce(b.n, 0) + coalesce(c.a, 0) - coalesce(c.r, 0), 0) AS copies
      FROM b FULL JOIN c ON b.src = c.src AND b.dst = c.dst)
SELECT src, dst, copies FROM j WHERE copies > 0"""


def write_next_snapshot(spark: SparkSession, current: DataFrame, changes: DataFrame, target_dir: str) -> DataFrame:
    """Write the current snapshot plus the feed as a new component snapshot version.

    The new version is written beside the old ones and readers are switched
    to it in one step (see :func:`snaplink.sources.sinks.replace_table`), so
    they see either the old or the new snapshot.  Returns the rows read back
    with the fixed component schema.
    """
    merged_v = ch.apply_topology_changes(snap.vertices(current), changes)
    merged_e = ch.expand_copies(ch.apply_edge_changes(snap.edges(current), changes))
    rows = to_component_rows(merged_v.select("id", "stored_value", "valuable_data"), merged_e)
    sinks.replace_table(spark, rows, target_dir)
    return read_components(spark, sinks.current_version(spark, target_dir)).select(*SHORT_COMPONENT_COLUMNS)


def write_next_snapshot_job(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    return write_next_snapshot(
        spark, tables.current(spark, data_dir), tables.changes(spark, data_dir), target_dir or work_dir(spark, "next")
    )


def relink_changed_nodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from snaplink.plans.linkage_reports import SEED, THRESHOLD, sample_match
    from snaplink.operators.linkage import classify_links, mark_known_flagged

    base_v = snap.vertices(tables.baseline(spark, data_dir))
    merged = apply_topology_changes_job(spark, data_dir).where(F.col("changed"))
    picked = sample_match(merged.select("id", "stored_value", "valuable_data"), base_v, THRESHOLD, SEED)
    marked = classify_links(mark_known_flagged(picked, snap.flagged_vertices(base_v)))
    return marked.select("id", "match_id", "outcome")


def audit_after_changes_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the feed into the current snapshot, write the merged tables, then audit them."""
    from snaplink.plans.audit import Graph, audit_walks, merged_audit, resolve_max_steps

    out_dir = out_dir or work_dir(spark, "audit-after-changes")
    current, changes = tables.current(spark, data_dir), tables.changes(spark, data_dir)
    merged_v = ch.apply_topology_changes(snap.vertices(current), changes).select("id", "stored_value", "valuable_data")
    merged_e = ch.expand_copies(ch.apply_edge_changes(snap.edges(current), changes))
    merged_v.write.mode("errorifexists").parquet(f"{out_dir}/vertices")
    merged_e.write.mode("errorifexists").parquet(f"{out_dir}/edges")
    g = Graph.from_tables(spark.read.parquet(f"{out_dir}/vertices"), spark.read.parquet(f"{out_dir}/edges"))
    base_v = snap.vertices(tables.baseline(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    rows = audit_walks(spark, base_v, g, max_steps=resolve_max_steps(g, None, 2), run_dir=f"{out_dir}/walks")
    merged_audit(rows).write.mode("errorifexists").parquet(f"{out_dir}/visits")
    visits = spark.read.parquet(f"{out_dir}/visits")
    return visits.agg(
        F.count(F.lit(1)).alias("visits"),
        *[F.count_if(F.col("outcome") == o).cast("bigint").alias(o)
          for o in ["confirmed", "unconfirmed", "not_flagged", "no_match"]],
    )


# ---------------------------------------------------------------- feed reports


def late_change_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _dc(spark, data_dir)
    delay = F.unix_micros("received_ts") - F.unix_micros("event_ts")
    return c.groupBy("sensor", utc_day("received_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(delay > F.lit(3600 * 1_000_000)).cast("bigint").alias("late"),
        F.floor(F.max(delay) / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )


LATE_CHANGE_REPORT_SQL = f"""WITH {_CHANGES_CTE}
SELECT sensor, CAST(received_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS changes,
       count(*) FILTER (WHERE epoch_us(received_ts) - epoch_us(event_ts) > 3600000000) AS late,
       CAST(floor(max(epoch_us(received_ts) - epoch_us(event_ts)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM dc GROUP BY ALL"""


def sensor_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.changes(spark, data_dir)
    messages = raw.groupBy("sensor").agg(F.count(F.lit(1)).alias("messages"))
    c = ch.distinct_changes(raw)
    op = F.col("op_norm")
    valid = op.isin(*VALID_OPS)
    missing = (
        ((op == "node_upsert") & F.col("node").isNull())
        | (op.isin(*NODE_OPS) & F.col("node_id").isNull())
        | (op.isin(*EDGE_OPS) & (F.col("from_id").isNull() | F.col("to_id").isNull()))
    )
    per = c.groupBy("sensor").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(op.isNull() | ~valid).cast("bigint").alias("invalid_op"),
        F.count_if(valid & ~F.col("op").isin(*VALID_OPS)).cast("bigint").alias("dirty_op"),
        F.count_if(F.coalesce(missing, F.lit(False))).cast("bigint").alias("missing_payload"),
        F.count_if(F.unix_micros("received_ts") - F.unix_micros("event_ts") > F.lit(3600 * 1_000_000)).cast("bigint").alias("late"),
    )
    out = messages.join(per, "sensor")
    return out.select("sensor", "messages", "changes", (F.col("messages") - F.col("changes")).alias("redelivered"),
                      "invalid_op", "dirty_op", "missing_payload", "late")


SENSOR_QUALITY_REPORT_SQL = f"""WITH {_CHANGES_CTE},
m AS (SELECT sensor, count(*) AS messages FROM topology_changes GROUP BY 1),
p AS (SELECT sensor, count(*) AS changes,
             count(*) FILTER (WHERE op_norm IS NULL OR op_norm NOT IN ('node_upsert', 'node_delete', 'edge_add', 'edge_remove')) AS invalid_op,
             count(*) FILTER (WHERE op_norm IN ('node_upsert', 'node_delete', 'edge_add', 'edge_remove')
                              AND op NOT IN ('node_upsert', 'node_delete', 'edge_add', 'edge_remove')) AS dirty_op,
             count(*) FILTER (WHERE (op_norm = 'node_upsert' AND node IS NULL)
                              OR (op_norm IN ('node_upsert', 'node_delete') AND node_id IS NULL)
                              OR (op_norm IN ('edge_add', 'edge_remove') AND (from_id IS NULL OR to_id IS NULL))) AS missing_payload,
             count(*) FILTER (WHERE epoch_us(received_ts) - epoch_us(event_ts) > 3600000000) AS late
      FROM dc GROUP BY 1)
SELECT m.sensor, messages, changes, messages - changes AS redelivered, invalid_op, dirty_op, missing_payload, late
FROM m JOIN p ON m.sensor = p.sensor"""


def edge_churn_by_node_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _dc(spark, data_dir)
    c = c.where(F.col("op_norm").isin(*EDGE_OPS) & F.col("from_id").isNotNull() & F.col("to_id").isNotNull())
    sides = c.select(
        F.explode(F.array(
            F.struct(F.col("from_id").alias("node_id"), F.lit("out").alias("side"), "op_norm"),
            F.struct(F.col("to_id").alias("node_id"), F.lit("in").alias("side"), "op_norm"),
        )).alias("s")
    ).select("s.*")
    return sides.groupBy("node_id").agg(
        *[F.count_if((F.col("side") == side) & (F.col("op_norm") == op)).cast("bigint").alias(name)
          for name, side, op in [("added_out", "out", "edge_add"), ("removed_out", "out", "edge_remove"),
                                 ("added_in", "in", "edge_add"), ("removed_in", "in", "edge_remove")]]
    )


EDGE_CHURN_BY_NODE_SQL = f"""WITH {_CHANGES_CTE},
e AS (SELECT * FROM dc WHERE op_norm IN ('edge_add', 'edge_remove') AND from_id IS NOT NULL AND to_id IS NOT NULL),
s AS (SELECT from_id AS node_id, 'out' AS side, op_norm FROM e UNION ALL SELECT to_id, 'in', op_norm FROM e)
SELECT node_id, count(*) FILTER (WHERE side = 'out' AND op_norm = 'edge_add') AS added_out,
       count(*) FILTER (WHERE side = 'out' AND op_norm = 'edge_remove') AS removed_out,
       count(*) FILTER (WHERE side = 'in' AND op_norm = 'edge_add') AS added_in,
       count(*) FILTER (WHERE side = 'in' AND op_norm = 'edge_remove') AS removed_in
FROM s GROUP BY 1"""


def sensor_sessions_job(spark: SparkSession, data_dir: str, gap_seconds: int = 600) -> DataFrame:
    c = _dc(spark, data_dir).select("sensor", "event_ts", "change_id")
    s = session_starts(c, "sensor", "event_ts", gap_seconds)
    return s.groupBy("sensor", "session_start").agg(
        F.max("event_ts").alias("session_end"), F.count(F.lit(1)).alias("changes")
    ).select("sensor", "session_start", "session_end", "changes")


SENSOR_SESSIONS_SQL = f"""WITH {_CHANGES_CTE},
l AS (SELECT sensor, event_ts, lag(event_ts) OVER (PARTITION BY sensor ORDER BY event_ts) AS prev FROM dc),
f AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us(event_ts) - epoch_us(prev) > 600000000 THEN 1 ELSE 0 END AS st FROM l),
g AS (SELECT *, sum(st) OVER (PARTITION BY sensor ORDER BY event_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT sensor, min(event_ts) AT TIME ZONE 'UTC' AS session_start, max(event_ts) AT TIME ZONE 'UTC' AS session_end,
       count(*) AS changes FROM g GROUP BY sensor, sid"""


def node_change_bursts_job(spark: SparkSession, data_dir: str, min_changes: int = 5) -> DataFrame:
    c = _dc(spark, data_dir).where(F.col("op_norm").isin(*NODE_OPS) & F.col("node_id").isNotNull())
    g = c.groupBy("node_id", F.window("event_ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("changes"), F.count_if(F.col("op_norm") == "node_delete").cast("bigint").alias("deletes")
    )
    return g.where(F.col("changes") >= min_changes).select(
        "node_id", F.col("w.start").alias("window_start"), "changes", "deletes"
    )


NODE_CHANGE_BURSTS_SQL = f"""WITH {_CHANGES_CTE}
SELECT node_id, time_bucket(INTERVAL 1 HOUR, event_ts) AT TIME ZONE 'UTC' AS window_start, count(*) AS changes,
       count(*) FILTER (WHERE op_norm = 'node_delete') AS deletes
FROM dc WHERE op_norm IN ('node_upsert', 'node_delete') AND node_id IS NOT NULL
GROUP BY ALL HAVING count(*) >= 5"""


def _op_or_invalid():
    return F.when(F.col("op_norm").isin(*VALID_OPS), F.col("op_norm")).otherwise(F.lit("invalid"))


def change_lag_quantiles_job(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    c = _dc(spark, data_dir).withColumn(
        "delay", (F.unix_micros("received_ts") - F.unix_micros("event_ts")) / F.lit(1e6)
    )
    q = c.groupBy(_op_or_invalid().alias("op")).agg(
        F.percentile_approx("delay", F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)), accuracy).alias("p")
    )
    return q.select("op", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"), F.col("p")[2].alias("p99"))


def approx_distinct_changed_nodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _dc(spark, data_dir)
    node = c.where(F.col("op_norm").isin(*NODE_OPS) & F.col("node_id").isNotNull()).select("event_ts", F.col("node_id").alias("n"))
    edge = c.where(F.col("op_norm").isin(*EDGE_OPS))
    ends = edge.select("event_ts", F.explode(F.array("from_id", "to_id")).alias("n")).where(F.col("n").isNotNull())
    touched = node.unionByName(ends)
    return touched.groupBy(utc_day("event_ts").alias("day")).agg(
        F.approx_count_distinct("n", rsd=0.005).alias("nodes")
    )


def approx_heavy_changed_nodes_job(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Nodes receiving more than ``share`` of all node changes, with their change counts.

    Counting is a map-side combined aggregate, so a busy node costs no more
    than any other; only nodes above the share, at most ``1 / share`` of them,
    are returned.
    """
    c = _dc(spark, data_dir).where(F.col("op_norm").isin(*NODE_OPS) & F.col("node_id").isNotNull())
    counts = c.groupBy("node_id").agg(F.count(F.lit(1)).alias("changes"))
    total = c.agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    j = counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    return j.where(F.col("changes") > F.col("_n") * F.lit(share)).select("node_id", "changes")


APPROX_HEAVY_CHANGED_NODES_SQL = f"""WITH {_CHANGES_CTE},
n AS (SELECT node_id, count(*) AS changes FROM dc WHERE op_norm IN ('node_upsert', 'node_delete') AND node_id IS NOT NULL GROUP BY 1)
SELECT node_id, changes FROM n WHERE changes > (SELECT sum(changes) FROM n) * 0.01"""
