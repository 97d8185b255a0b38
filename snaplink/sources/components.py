"""Reading and writing snapshots in component form.

A snapshot may be split over many files under one path; all of them form the
snapshot.  The fixed component schema is always applied, never inferred, so
a reader sees the same columns whatever the files hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplink.schema import CHANGE_SCHEMA, COMPONENT_COLUMNS, COMPONENT_SCHEMA, SETTINGS_SCHEMA


def read_components(
    spark: SparkSession, path: str, format: str = "parquet", skip_corrupt: bool = False
) -> DataFrame:
    """Scan every file under ``path`` as component rows with the fixed schema.

    With ``skip_corrupt`` an unreadable file contributes no rows instead of
    failing the read.  Repeated rows are kept and values pass unchanged.
    """
    reader = spark.read.schema(COMPONENT_SCHEMA).option("ignoreCorruptFiles", str(bool(skip_corrupt)).lower())
    if format == "json":
        reader = reader.option("allowNonNumericNumbers", "true").option("mode", "FAILFAST")
        return reader.json(path).select(*COMPONENT_COLUMNS)
    return reader.format(format).load(path).select(*COMPONENT_COLUMNS)


def read_components_json(spark: SparkSession, path: str, skip_corrupt: bool = False) -> DataFrame:
    """Scan a snapshot exported as JSON Lines (one object per row) with the fixed schema.

    Non-finite doubles written as the JSON strings ``"NaN"``, ``"Infinity"``
    and ``"-Infinity"`` come back as those doubles.  A broken line raises an error.
    """
    reader = (
        spark.read.schema(COMPONENT_SCHEMA)
        .option("allowNonNumericNumbers", "true")
        .option("mode", "FAILFAST")
        .option("ignoreCorruptFiles", str(bool(skip_corrupt)).lower())
    )
    raw = reader.json(path)
    return raw.select(*COMPONENT_COLUMNS)


def write_components_json(components: DataFrame, path: str, files: int | None = None) -> None:
    """Write component rows as JSON Lines; non-finite doubles become JSON strings."""
    df = components.select(*COMPONENT_COLUMNS)
    if files:
        df = df.repartition(files)
    df.write.mode("errorifexists").json(path)


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """Scan a topology change feed with its fixed schema."""
    return spark.read.schema(CHANGE_SCHEMA).parquet(path)


def read_settings(spark: SparkSession, path: str) -> DataFrame:
    """Scan an audit settings table with its fixed schema."""
    return spark.read.schema(SETTINGS_SCHEMA).parquet(path)


def short_components(components: DataFrame) -> DataFrame:
    """The six columns reports show of component rows."""
    return components.select("kind", "id", "stored_value", "valuable_data", "from_id", "to_id")


def to_component_rows(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Turn vertex rows ``(id, stored_value, valuable_data)`` and edge rows ``(src, dst)``
    into component rows with the fixed schema, NULL where a column does not apply."""
    null = {f.name: F.lit(None).cast(f.dataType) for f in COMPONENT_SCHEMA.fields}
    node_cols = dict(null)
    node_cols.update(kind=F.lit("node"), id=F.col("id"), stored_value=F.col("stored_value"),
                     valuable_data=F.col("valuable_data"))
    edge_cols = dict(null)
    edge_cols.update(kind=F.lit("edge"), from_id=F.col("src"), to_id=F.col("dst"))
    nodes = vertices.select(*[node_cols[c].alias(c) for c in COMPONENT_COLUMNS])
    links = edges.select(*[edge_cols[c].alias(c) for c in COMPONENT_COLUMNS])
    return nodes.unionByName(links)
