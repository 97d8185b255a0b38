"""Repair of host records from the copies that edges carry of their endpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplink.operators.snapshot import split_components
from snaplink.schema import NODE_COLUMNS

FIELDS = [c for c in NODE_COLUMNS if c != "id"]


def endpoint_copies(links: DataFrame) -> DataFrame:
    """``id`` and the other node fields of every endpoint record in edge rows that is there and names its endpoint, or none."""
    def side(end: str) -> DataFrame:
        node, key = F.col(f"{end}_node"), F.col(f"{end}_id")
        rows = links.where(key.isNotNull() & node.isNotNull() & F.coalesce(node["id"] == key, F.lit(True)))
        return rows.select(key.cast("bigint").alias("id"), *[node[c].alias(c) for c in FIELDS])

    return side("from").unionByName(side("to"))


def repaired_records(components: DataFrame) -> DataFrame:
    """One record per host: all ten node fields, ``copies`` and ``restored``.

    Exact repeats of a component row count once.  A host with node rows keeps the one that most endpoint copies
    equal.  One that has copies only is restored with the record that most of them hold.  Of equally
    frequent records that with the smallest value wins (NaN after numbers, NULL last), then the one that isn't
    flagged.  ``copies`` counts the copies that equal the record.
    """
    nodes, links = split_components(components.distinct())
    declared = nodes.where("id IS NOT NULL").select(F.col("id").cast("bigint").alias("id"), *FIELDS, F.lit(1).alias("node"))
    records = declared.unionByName(endpoint_copies(links).withColumn("node", F.lit(0))).groupBy("id", *FIELDS).agg(
        F.max("node").alias("node"), F.count_if(F.col("node") == 0).alias("copies"))
    rank = F.struct(
        (-F.col("node")).alias("a"), (-F.col("copies")).alias("b"), F.col("stored_value").isNull().alias("c"), F.col("stored_value").alias("d"),
        F.coalesce("valuable_data", F.lit(False)).alias("e"), F.struct("copies", "node", *FIELDS).alias("record"))
    return records.groupBy("id").agg(F.min(rank)["record"].alias("best")).select(
        "id", *[F.col(f"best.{c}").alias(c) for c in FIELDS], "best.copies", (F.col("best.node") == 0).alias("restored"))
