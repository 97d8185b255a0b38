"""The topology change feed: cleaning, and merging it into a snapshot.

Messages can be redelivered (copies share a ``change_id`` and are identical),
arrive late and out of event order, carry padded or upper-case operations,
or lack their payload.  Merging is order-free: per node the change with the
largest ``(event_ts, change_id)`` wins, and edge copies are counted, so the
same result comes from any arrival order and from replaying a message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplink.functions.changes import EDGE_OPS, NODE_OPS, VALID_OPS, normalized_op


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id`` with ``op_norm``, the trimmed lower-case operation."""
    return changes.dropDuplicates(["change_id"]).withColumn("op_norm", normalized_op(F.col("op")))


def unusable_reason(op_norm="op_norm"):
    """Why a change cannot be applied, or NULL when it can."""
    op = F.col(op_norm)
    return (
        F.when(op.isNull() | ~op.isin(*VALID_OPS), "invalid_op")
        .when(op.isin(*NODE_OPS) & F.col("node_id").isNull(), "missing_node_id")
        .when((op == "node_upsert") & F.col("node").isNull(), "missing_node")
        .when(op.isin(*EDGE_OPS) & (F.col("from_id").isNull() | F.col("to_id").isNull()), "missing_endpoint")
    )


def node_changes(changes: DataFrame, as_of=None) -> DataFrame:
    """Applicable node changes ``(node_id, event_ts, change_id, op_norm, stored_value, valuable_data)``."""
    c = distinct_changes(changes)
    c = c.where(c.op_norm.isin(*NODE_OPS) & F.col("node_id").isNotNull())
    c = c.where((c.op_norm != "node_upsert") | F.col("node").isNotNull())
    if as_of is not None:
        c = c.where(F.col("event_ts") <= F.lit(as_of).cast("timestamp"))
    return c.select(
        "node_id", "event_ts", "change_id", "op_norm",
        F.col("node.stored_value").alias("stored_value"),
        F.coalesce(F.col("node.valuable_data"), F.lit(False)).alias("valuable_data"),
    )


def winning_node_changes(node_change_df: DataFrame) -> DataFrame:
    """Per node the change with the largest ``(event_ts, change_id)``.

    A maximum over a struct, so it is combined map-side and a busy node's
    changes never gather in one task.
    """
    w = node_change_df.groupBy("node_id").agg(
        F.max(F.struct("event_ts", "change_id", "op_norm", "stored_value", "valuable_data")).alias("w")
    )
    return w.select(
        "node_id", F.col("w.event_ts").alias("event_ts"), F.col("w.change_id").alias("change_id"),
        F.col("w.op_norm").alias("op_norm"), F.col("w.stored_value").alias("stored_value"),
        F.col("w.valuable_data").alias("valuable_data"),
    )


def apply_node_winners(vertex_df: DataFrame, winners: DataFrame) -> DataFrame:
    """Merged vertices ``(id, stored_value, valuable_data, changed)``: upserts replace or add,
    deletes remove, other nodes keep their values."""
    v = vertex_df.select("id", F.col("stored_value").alias("_sv"), F.col("valuable_data").alias("_vd"))
    w = winners.select(F.col("node_id").alias("id"), "op_norm", "stored_value", "valuable_data")
    j = v.join(w, "id", "full")
    j = j.where(F.col("op_norm").isNull() | (F.col("op_norm") == "node_upsert"))
    changed = F.col("op_norm").isNotNull()
    return j.select(
        "id",
        F.when(changed, F.col("stored_value")).otherwise(F.col("_sv")).alias("stored_value"),
        F.when(changed, F.col("valuable_data")).otherwise(F.col("_vd")).alias("valuable_data"),
        changed.alias("changed"),
    )


def apply_topology_changes(vertex_df: DataFrame, changes: DataFrame, as_of=None) -> DataFrame:
    """Vertices after the feed (optionally only changes with ``event_ts <= as_of``)."""
    return apply_node_winners(vertex_df, winning_node_changes(node_changes(changes, as_of)))


def edge_changes(changes: DataFrame) -> DataFrame:
    """Applicable edge changes, each once."""
    c = distinct_changes(changes)
    return c.where(c.op_norm.isin(*EDGE_OPS) & F.col("from_id").isNotNull() & F.col("to_id").isNotNull())


def edge_change_counts(changes: DataFrame) -> DataFrame:
    """``(src, dst, adds, removes)`` of applicable edge changes, each change counted once."""
    c = edge_changes(changes)
    return c.groupBy(F.col("from_id").alias("src"), F.col("to_id").alias("dst")).agg(
        F.count_if(F.col("op_norm") == "edge_add").alias("adds"),
        F.count_if(F.col("op_norm") == "edge_remove").alias("removes"),
    )


def apply_edge_counts(edge_df: DataFrame, counts: DataFrame) -> DataFrame:
    """``(src, dst, copies)`` with copies = max(snapshot copies + adds - removes, 0) > 0."""
    base = edge_df.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_n"))
    j = base.join(counts, ["src", "dst"], "full").fillna(0, ["_n", "adds", "removes"])
    copies = F.greatest(F.col("_n") + F.col("adds") - F.col("removes"), F.lit(0)).cast("bigint")
    return j.select("src", "dst", copies.alias("copies")).where(F.col("copies") > 0)


def apply_edge_changes(edge_df: DataFrame, changes: DataFrame) -> DataFrame:
    return apply_edge_counts(edge_df, edge_change_counts(changes))


def expand_copies(edge_counts: DataFrame) -> DataFrame:
    """One ``(src, dst)`` row per copy."""
    return edge_counts.select("src", "dst", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies"))).alias("_k")).drop("_k")
