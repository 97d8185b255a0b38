"""Connected groups of a link table, for links that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplink.session import work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back, which cuts its lineage."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_groups(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it is connected to.

    Returns ``(node, group)``.  Each round takes the least label among a node's
    neighbours and then that label's own label, so labels travel twice as far in each
    round; it ends when nothing changes.  Links may repeat and point either way.
    """
    ends = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).where("a IS NOT NULL AND b IS NOT NULL")
    ends = written(ends.distinct(), "links")
    labels = written(ends.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("group")), "labels")
    while True:
        near = (
            ends.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("group").alias("near"))
            .select(F.col("a").alias("node"), "near")
        )
        jump = labels.select(F.col("node").alias("near"), F.col("group").alias("far"))
        step = written(
            labels.join(near, "node").join(jump, "near")
            .select("node", F.least("group", "near", "far").alias("group"), F.col("group").alias("old")),
            "labels",
        )
        if step.where(F.col("group") != F.col("old")).isEmpty():
            return step.select("node", "group")
        labels = step.select("node", "group")
