"""Streaming jobs over the change feed.

The feed is read with ``readStream`` from a folder of Parquet files (new
files are new messages) with the fixed change schema.  Every job keeps a
checkpoint, and every sink is idempotent per micro-batch: a batch writes its
own folder ``batch=<id>`` and rewrites it when the batch is replayed after a
restart, and a batch skips what earlier batches already wrote.  A restart
therefore neither loses nor reapplies a message.

The merge rules are those of :mod:`snaplink.operators.changes`: a message is
applied once per ``change_id``, per node the change with the largest
``(event_ts, change_id)`` wins whatever the arrival order, and edge copies are
counted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplink.functions.changes import EDGE_OPS, VALID_OPS, normalized_op
from snaplink.operators import changes as ch
from snaplink.operators.linkage import similarity_join
from snaplink.schema import CHANGE_SCHEMA
from snaplink.sources import sinks


def read_change_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The change feed under folder ``path`` as a stream; ``files_per_batch`` bounds each
    micro-batch.  ``path`` may also name one file, which is then the only file streamed."""
    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def _committed(spark: SparkSession, out_dir: str) -> dict[int, str]:
    """Per micro-batch id, one committed attempt folder ``out_dir/batch=<id>/<attempt>``."""
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    found: dict[int, str] = {}
    if not fs.exists(root):
        return found
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if not name.startswith("batch="):
            continue
        b = int(name.split("=", 1)[1])
        for att in sorted(a.getPath().getName() for a in fs.listStatus(st.getPath())):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), f"{att}/_SUCCESS")):
                found[b] = f"{out_dir}/{name}/{att}"
                break
    return found


def _batches(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame | None:
    """Rows written by earlier batches (``batch < before``), or None if there are none."""
    done = _committed(spark, out_dir)
    paths = [p for b, p in sorted(done.items()) if before is None or b < before]
    if not paths:
        return None
    return spark.read.parquet(*paths)


def _write_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write a micro-batch's rows once.  A replayed batch whose earlier attempt committed is
    skipped (its rows are the same); otherwise the rows go to a fresh attempt folder."""
    spark = df.sparkSession
    if batch_id in _committed(spark, out_dir):
        return
    df.write.mode("errorifexists").parquet(f"{out_dir}/batch={batch_id}/{uuid.uuid4().hex[:12]}")


def _run(stream: DataFrame, fn, checkpoint: str, once: bool = True):
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    q = writer.start()
    if once:
        q.awaitTermination()
    return q


# ---------------------------------------------------------------- clean changes with quarantine


def dedup_change_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Write each usable change once to ``out_dir/clean`` and unusable ones, with a reason,
    to ``out_dir/quarantine``; return the clean changes written so far."""
    clean_dir, quarantine_dir = f"{out_dir}/clean", f"{out_dir}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        b = batch.dropDuplicates(["change_id"]).withColumn("op_norm", normalized_op(F.col("op")))
        b = b.withColumn("reason", ch.unusable_reason())
        seen = [d for d in (_batches(spark, clean_dir, batch_id), _batches(spark, quarantine_dir, batch_id)) if d is not None]
        for d in seen:
            b = b.join(d.select("change_id"), "change_id", "left_anti")
        b = b.persist()
        good = b.where(F.col("reason").isNull()).select(
            "change_id", F.col("op_norm").alias("op"), "node_id", "from_id", "to_id", "event_ts", "received_ts"
        )
        _write_batch(good, clean_dir, batch_id)
        _write_batch(b.where(F.col("reason").isNotNull()).drop("op_norm"), quarantine_dir, batch_id)
        b.unpersist()

    _run(read_change_stream(spark, source, files_per_batch), handle, checkpoint)
    out = _batches(spark, clean_dir)
    if out is None:
        return spark.createDataFrame([], "change_id bigint, op string, node_id bigint, from_id bigint, to_id bigint, "
                                         "event_ts timestamp, received_ts timestamp")
    return out


# ---------------------------------------------------------------- hourly counts, late messages included


def change_counts_by_hour(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                          files_per_batch: int | None = None, lateness: str = "49 hours") -> DataFrame:
    """Distinct changes per ``(window_start, op)`` hour of event time, kept in a table keyed by
    window and op.  The watermark keeps state bounded while messages up to ``lateness`` late count."""
    stream = read_change_stream(spark, source, files_per_batch)
    op = F.when(normalized_op(F.col("op")).isin(*VALID_OPS), normalized_op(F.col("op"))).otherwise(F.lit("invalid"))
    counts = (
        stream.withWatermark("event_ts", lateness)
        .dropDuplicates(["change_id", "event_ts"])
        .groupBy(F.window("event_ts", "1 hour").alias("w"), op.alias("op"))
        .agg(F.count(F.lit(1)).alias("changes"))
        .select(F.col("w.start").alias("window_start"), "op", "changes")
    )
    table = f"{out_dir}/counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        updates = batch.withColumn("key", F.concat_ws("|", F.col("window_start").cast("string"), F.col("op")))
        sinks.upsert_by_key(spark, updates, table, "key")

    q = counts.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    q.trigger(availableNow=True).start().awaitTermination()
    if not sinks.has_version(spark, table):  # an empty feed has no batch
        return spark.createDataFrame([], counts.schema)
    return sinks.read_versioned(spark, table).drop("key")


# ---------------------------------------------------------------- node state


def stream_topology_changes(spark: SparkSession, vertices: DataFrame, source: str, out_dir: str, checkpoint: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Keep the merged node state of ``vertices`` current from the feed.

    Each batch folds its winning node changes into a table of winners keyed
    by node (largest ``(event_ts, change_id)`` kept), which makes a replayed
    message harmless; the node table is the snapshot with the winners applied.
    """
    winners_table = f"{out_dir}/winners"

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = ch.winning_node_changes(ch.node_changes(batch))
        if sinks.has_version(spark, winners_table):
            old = sinks.read_versioned(spark, winners_table)
            both = old.join(new.select("node_id"), "node_id", "left_semi").unionByName(new)
            new = ch.winning_node_changes(both)
        sinks.upsert_by_key(spark, new, winners_table, "node_id")

    _run(read_change_stream(spark, source, files_per_batch), handle, checkpoint)
    if sinks.has_version(spark, winners_table):
        merged = ch.apply_node_winners(vertices, sinks.read_versioned(spark, winners_table))
    else:
        merged = vertices.withColumn("changed", F.lit(False))
    return sinks.replace_table(spark, merged, f"{out_dir}/nodes").select("id", "stored_value", "valuable_data")


# ---------------------------------------------------------------- edge multiset


def stream_edge_changes(spark: SparkSession, edges: DataFrame, source: str, out_dir: str, checkpoint: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Keep the edge multiset of ``edges`` current from the feed: each batch writes the edge
    changes it applies (change ids not applied by earlier batches), and the table is the
    snapshot counts plus all applied changes."""
    applied = f"{out_dir}/applied"

    def handle(batch: DataFrame, batch_id: int) -> None:
        b = batch.dropDuplicates(["change_id"]).withColumn("op_norm", normalized_op(F.col("op")))
        b = b.where(F.col("op_norm").isin(*EDGE_OPS) & F.col("from_id").isNotNull() & F.col("to_id").isNotNull())
        earlier = _batches(spark, applied, batch_id)
        if earlier is not None:
            b = b.join(earlier.select("change_id"), "change_id", "left_anti")
        _write_batch(b.select("change_id", "op", "from_id", "to_id"), applied, batch_id)

    _run(read_change_stream(spark, source, files_per_batch), handle, checkpoint)
    done = _batches(spark, applied)
    counts = ch.edge_change_counts(done) if done is not None else None
    if counts is None:
        table = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies"))
    else:
        table = ch.apply_edge_counts(edges, counts)
    return sinks.replace_table(spark, table, f"{out_dir}/edges")


# ---------------------------------------------------------------- look-alike alerts


def stream_lookalike_alerts(spark: SparkSession, baseline_vertices: DataFrame, source: str, out_dir: str,
                            checkpoint: str, threshold: float = 0.999, files_per_batch: int | None = None) -> DataFrame:
    """Alert once per upsert that creates a new flagged node whose value matches a flagged
    baseline host: ``(change_id, node_id, event_ts, n_flagged_matches)``."""
    alerts_dir = f"{out_dir}/alerts"
    flagged = baseline_vertices.where(F.col("valuable_data")).select("id", "stored_value")
    known = baseline_vertices.select(F.col("id").alias("node_id"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        b = batch.dropDuplicates(["change_id"]).withColumn("op_norm", normalized_op(F.col("op")))
        b = b.where((F.col("op_norm") == "node_upsert") & F.col("node").isNotNull() & F.col("node_id").isNotNull()
                    & F.coalesce(F.col("node.valuable_data"), F.lit(False)))
        b = b.join(known, "node_id", "left_anti")
        earlier = _batches(spark, alerts_dir, batch_id)
        if earlier is not None:
            b = b.join(earlier.select("change_id"), "change_id", "left_anti")
        probe = b.select(F.col("change_id").alias("id"), F.col("node.stored_value").alias("stored_value"))
        pairs = similarity_join(probe, flagged, threshold)
        n = pairs.groupBy(F.col("id").alias("change_id")).agg(F.count(F.lit(1)).alias("n_flagged_matches"))
        _write_batch(b.join(n, "change_id").select("change_id", "node_id", "event_ts", "n_flagged_matches"), alerts_dir,
                     batch_id)

    _run(read_change_stream(spark, source, files_per_batch), handle, checkpoint)
    out = _batches(spark, alerts_dir)
    if out is None:
        return spark.createDataFrame([], "change_id bigint, node_id bigint, event_ts timestamp, n_flagged_matches bigint")
    return out


# ---------------------------------------------------------------- jobs over a data folder


def _feed(data_dir: str) -> str:
    from snaplink.plans.tables import table_path

    return table_path(data_dir, "topology_changes")


def _dirs(spark: SparkSession, name: str):
    from snaplink.session import work_dir

    base = work_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def dedup_change_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "dedup-stream")
    return dedup_change_stream(spark, _feed(data_dir), out, ckpt)


def change_counts_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "hourly-counts")
    return change_counts_by_hour(spark, _feed(data_dir), out, ckpt)


def stream_topology_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from snaplink.operators.snapshot import vertices
    from snaplink.plans import tables

    out, ckpt = _dirs(spark, "node-stream")
    return stream_topology_changes(spark, vertices(tables.current(spark, data_dir)), _feed(data_dir), out, ckpt)


def stream_edge_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from snaplink.operators.snapshot import edges
    from snaplink.plans import tables

    out, ckpt = _dirs(spark, "edge-stream")
    return stream_edge_changes(spark, edges(tables.current(spark, data_dir)), _feed(data_dir), out, ckpt)


def stream_lookalike_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from snaplink.operators.snapshot import vertices
    from snaplink.plans import tables

    out, ckpt = _dirs(spark, "alert-stream")
    return stream_lookalike_alerts(spark, vertices(tables.baseline(spark, data_dir)), _feed(data_dir), out, ckpt)


# ---------------------------------------------------------------- DuckDB checks of the final results

_DC = "dc AS (SELECT DISTINCT ON (change_id) *, lower(trim(op)) AS op_norm FROM topology_changes)"

DEDUP_CHANGE_STREAM_SQL = f"""WITH {_DC}
SELECT change_id, op_norm AS op, node_id, from_id, to_id, event_ts AT TIME ZONE 'UTC' AS event_ts,
       received_ts AT TIME ZONE 'UTC' AS received_ts FROM dc
WHERE op_norm IN ('node_upsert', 'node_delete', 'edge_add', 'edge_remove')
  AND NOT (op_norm IN ('node_upsert', 'node_delete') AND node_id IS NULL)
  AND NOT (op_norm = 'node_upsert' AND node IS NULL)
  AND NOT (op_norm IN ('edge_add', 'edge_remove') AND (from_id IS NULL OR to_id IS NULL))"""

CHANGE_COUNTS_BY_HOUR_SQL = f"""WITH {_DC}
SELECT time_bucket(INTERVAL 1 HOUR, event_ts) AT TIME ZONE 'UTC' AS window_start,
       CASE WHEN op_norm IN ('node_upsert', 'node_delete', 'edge_add', 'edge_remove') THEN op_norm ELSE 'invalid' END AS op,
       count(*) AS changes
FROM dc GROUP BY ALL"""

STREAM_LOOKALIKE_ALERTS_SQL = f"""WITH {_DC},
b AS (SELECT id, stored_value, coalesce(valuable_data, false) AS valuable_data FROM (
        SELECT id, stored_value, valuable_data, row_number() OVER (PARTITION BY id ORDER BY stored_value ASC NULLS LAST,
               valuable_data ASC NULLS LAST) AS rn FROM baseline_snapshot WHERE kind = 'node' AND id IS NOT NULL) WHERE rn = 1),
u AS (SELECT * FROM dc WHERE op_norm = 'node_upsert' AND node IS NOT NULL AND node_id IS NOT NULL
        AND coalesce(node.valuable_data, false) AND node_id NOT IN (SELECT id FROM b))
SELECT u.change_id, u.node_id, u.event_ts AT TIME ZONE 'UTC' AS event_ts, count(*) AS n_flagged_matches
FROM u JOIN b ON b.valuable_data AND NOT isnan(b.stored_value) AND NOT isinf(b.stored_value)
  AND NOT isnan(u.node.stored_value) AND NOT isinf(u.node.stored_value)
  AND 1e0 - abs(b.stored_value - u.node.stored_value) > 999e-3
GROUP BY ALL"""

# The streamed node state and edge multiset end equal to the batch merges.
STREAM_TOPOLOGY_CHANGES_SQL = """WITH
v AS (SELECT id, stored_value, coalesce(valuable_data, false) AS valuable_data FROM (
        SELECT id, stored_value, valuable_data, row_number() OVER (PARTITION BY id ORDER BY stored_value ASC NULLS LAST,
               valuable_data ASC NULLS LAST) AS rn FROM current_snapshot WHERE kind = 'node' AND id IS NOT NULL) WHERE rn = 1),
dc AS (SELECT DISTINCT ON (change_id) *, lower(trim(op)) AS op_norm FROM topology_changes),
nc AS (SELECT node_id, event_ts, change_id, op_norm, node.stored_value AS sv, coalesce(node.valuable_data, false) AS vd
       FROM dc WHERE op_norm IN ('node_upsert', 'node_delete') AND node_id IS NOT NULL
         AND (op_norm <> 'node_upsert' OR node IS NOT NULL)),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY event_ts DESC, change_id DESC) AS rn
                     FROM nc) WHERE rn = 1)
SELECT coalesce(v.id, w.node_id) AS id,
       CASE WHEN w.node_id IS NOT NULL THEN w.sv ELSE v.stored_value END AS stored_value,
       CASE WHEN w.node_id IS NOT NULL THEN w.vd ELSE v.valuable_data END AS valuable_data
FROM v FULL JOIN w ON v.id = w.node_id
WHERE w.op_norm IS NULL OR w.op_norm = 'node_upsert'"""

STREAM_EDGE_CHANGES_SQL = """WITH
e AS (SELECT from_id AS src, to_id AS dst FROM current_snapshot
      WHERE kind = 'edge' AND from_id IS NOT NULL AND to_id IS NOT NULL),
dc AS (SELECT DISTINCT ON (change_id) *, lower(trim(op)) AS op_norm FROM topology_changes),
b AS (SELECT src, dst, count(*) AS n FROM e GROUP BY ALL),
c AS (SELECT from_id AS src, to_id AS dst, count(*) FILTER (WHERE op_norm = 'edge_add') AS a,
             count(*) FILTER (WHERE op_norm = 'edge_remove') AS r
      FROM dc WHERE op_norm IN ('edge_add', 'edge_remove') AND from_id IS NOT NULL AND to_id IS NOT NULL GROUP BY ALL),
j AS (SELECT coalesce(b.src, c.src) AS src, coalesce(b.dst, c.dst) AS dst,
             greatest(coalesce(b.n, 0) + coalesce(c.a, 0) - coalesce(c.r, 0), 0) AS copies
      FROM b FULL JOIN c ON b.src = c.src AND b.dst = c.dst)
SELECT src, dst, copies FROM j WHERE copies > 0"""
