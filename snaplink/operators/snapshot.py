"""Cleaning a snapshot into a graph.

A snapshot mixes node and edge rows and is dirty: repeated rows, ids declared
twice with different payloads, NULL ids and endpoints, non-finite values and
edges into hosts no node row declares.  These operators give the single
definition of a snapshot's vertices and edges that all jobs share:

* vertices: one per non-NULL node id.  Of several rows for one id the row with
  the smallest ``(stored_value, valuable_data)`` is kept, NaN after all numbers,
  NULL last, false before true; a NULL flag then counts as false.
* edges: one ``(src, dst)`` row per edge row with both endpoints, so parallel
  edges and self-loops count.
* graph vertex set: the vertices plus every undeclared edge endpoint, with
  NULL value and flag and ``declared = false``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplink.schema import NODE_COLUMNS

PAYLOAD_COLUMNS = [c for c in NODE_COLUMNS if c not in ("id", "stored_value", "valuable_data")]


def split_components(components: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Node rows and edge rows of a snapshot; ``kind`` is compared exactly."""
    return components.where(F.col("kind") == "node"), components.where(F.col("kind") == "edge")


def project_vertices(components: DataFrame) -> DataFrame:
    """``(id, stored_value, valuable_data)`` per node row with an id, repeats kept; NULL flag is false."""
    nodes, _ = split_components(components)
    return nodes.where(F.col("id").isNotNull()).select(
        F.col("id").cast("bigint").alias("id"),
        F.col("stored_value"),
        F.coalesce(F.col("valuable_data"), F.lit(False)).alias("valuable_data"),
    )


def project_edges(components: DataFrame) -> DataFrame:
    """``(src, dst)`` per edge row with both endpoints; parallel edges and self-loops kept."""
    _, links = split_components(components)
    return links.where(F.col("from_id").isNotNull() & F.col("to_id").isNotNull()).select(
        F.col("from_id").cast("bigint").alias("src"), F.col("to_id").cast("bigint").alias("dst")
    )


def vertex_order_key(value: str = "stored_value", flag: str = "valuable_data", extra: list[str] | None = None):
    """Struct whose minimum is the kept record: value ascending with NaN after numbers and
    NULL last, then flag false first with NULL last."""
    parts = [
        F.col(value).isNull().alias("_value_null"),
        F.col(value).alias(value),
        F.col(flag).isNull().alias("_flag_null"),
        F.col(flag).alias(flag),
    ]
    parts += [F.col(c).alias(c) for c in (extra or [])]
    return F.struct(*parts)


def vertices(components: DataFrame, payload: bool = False) -> DataFrame:
    """One record per non-NULL node id: ``(id, stored_value, valuable_data[, payload...])``."""
    nodes, _ = split_components(components)
    extra = PAYLOAD_COLUMNS if payload else []
    kept = (
        nodes.where(F.col("id").isNotNull())
        .groupBy(F.col("id").cast("bigint").alias("id"))
        .agg(F.min(vertex_order_key(extra=extra)).alias("_kept"))
    )
    cols = [
        F.col("id"),
        F.col("_kept.stored_value").alias("stored_value"),
        F.coalesce(F.col("_kept.valuable_data"), F.lit(False)).alias("valuable_data"),
    ]
    cols += [F.col(f"_kept.{c}").alias(c) for c in extra]
    return kept.select(*cols)


def edges(components: DataFrame) -> DataFrame:
    """``(src, dst)`` per edge row with both endpoints."""
    return project_edges(components)


def undeclared_endpoints(vertex_df: DataFrame, edge_df: DataFrame) -> DataFrame:
    """Distinct edge endpoints that are no vertex, as ``(id)``."""
    ends = edge_df.select(F.col("src").alias("id")).union(edge_df.select(F.col("dst").alias("id"))).distinct()
    return ends.join(vertex_df.select("id"), "id", "left_anti")


def build_graph(vertex_df: DataFrame, edge_df: DataFrame) -> DataFrame:
    """The graph vertex set: ``(id, stored_value, valuable_data, declared)``, undeclared endpoints added."""
    declared = vertex_df.select("id", "stored_value", "valuable_data", F.lit(True).alias("declared"))
    added = undeclared_endpoints(vertex_df, edge_df).select(
        "id",
        F.lit(None).cast("double").alias("stored_value"),
        F.lit(None).cast("boolean").alias("valuable_data"),
        F.lit(False).alias("declared"),
    )
    return declared.unionByName(added)


def degrees(graph_vertices: DataFrame, edge_df: DataFrame) -> DataFrame:
    """Graph vertices with ``out_degree`` and ``in_degree`` (edge rows, repeats counted, 0 if none)."""
    out_deg = edge_df.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = edge_df.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    return (
        graph_vertices.join(out_deg, "id", "left")
        .join(in_deg, "id", "left")
        .withColumn("out_degree", F.coalesce("out_degree", F.lit(0)).cast("bigint"))
        .withColumn("in_degree", F.coalesce("in_degree", F.lit(0)).cast("bigint"))
    )


def flagged_vertices(vertex_df: DataFrame) -> DataFrame:
    """The flagged vertices, ``(id, stored_value)``."""
    return vertex_df.where(F.col("valuable_data")).select("id", "stored_value")


def validate_snapshot(components: DataFrame, name: str) -> DataFrame:
    """``(snapshot, n_nodes, n_edges, is_valid)``: valid means at least one node row."""
    return components.agg(
        F.count_if(F.col("kind") == "node").cast("bigint").alias("n_nodes"),
        F.count_if(F.col("kind") == "edge").cast("bigint").alias("n_edges"),
    ).select(F.lit(name).alias("snapshot"), "n_nodes", "n_edges", (F.col("n_nodes") >= 1).alias("is_valid"))


class InvalidSnapshot(ValueError):
    """A snapshot that cannot be audited, such as one without node rows."""


def require_valid(components: DataFrame, name: str) -> None:
    """Raise :class:`InvalidSnapshot` when the snapshot has no node rows.

    Only the existence of one node row is checked, so the scan can stop early.
    """
    if components.where(F.col("kind") == "node").limit(1).count() == 0:
        raise InvalidSnapshot(f"snapshot {name!r} has no node rows")
