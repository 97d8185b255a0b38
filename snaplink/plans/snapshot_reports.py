"""Reports on the two snapshots: validation, cleaning, profiles and differences.

Each ``*_job(spark, data_dir)`` reads the named tables of a data folder and
returns the report as a DataFrame; the functions they call take DataFrames
and can be used on any snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplink.functions.similarity import is_finite, value_similarity
from snaplink.operators import anonymize
from snaplink.operators import snapshot as snap
from snaplink.operators.repair import FIELDS, repaired_records
from snaplink.plans import tables
from snaplink.plans.oracle import BOTH_EDGES, BOTH_VERTICES, edges_cte, graph_cte, vertices_cte
from snaplink.session import work_dir
from snaplink.sources.components import read_components, read_components_json, write_components_json


def _both(spark: SparkSession, data_dir: str):
    return [("baseline", tables.baseline(spark, data_dir)), ("current", tables.current(spark, data_dir))]


def one_row_join(parts: list[DataFrame]) -> DataFrame:
    """Put single-row aggregates side by side (joined on a constant key)."""
    out = parts[0].withColumn("_one", F.lit(1))
    for p in parts[1:]:
        out = out.join(F.broadcast(p.withColumn("_one", F.lit(1))), "_one")
    return out.drop("_one")


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row (broadcast, one row)."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(scalars.withColumn("_one", F.lit(1))), "_one", "left").drop("_one")


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- scans and validation


def read_components_job(spark: SparkSession, data_dir: str, skip_corrupt: bool = False) -> DataFrame:
    """The current snapshot's raw rows through the fixed-schema reader; unreadable files fail unless skipped."""
    return read_components(spark, tables.table_path(data_dir, "current_snapshot"), skip_corrupt=skip_corrupt).select(
        "kind", "id", "stored_value", "valuable_data", "from_id", "to_id"
    )


def read_components_json_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the current snapshot as JSON Lines, a file for each input partition, then read it back."""
    out_dir = out_dir or work_dir(spark, "components-json")
    write_components_json(tables.current(spark, data_dir), out_dir)
    return read_components_json(spark, out_dir).select("kind", "id", "stored_value", "valuable_data", "from_id", "to_id")


def validate_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stack([snap.validate_snapshot(c, name) for name, c in _both(spark, data_dir)])


VALIDATE_SNAPSHOT_SQL = """
SELECT 'baseline' AS snapshot, count(*) FILTER (WHERE kind = 'node') AS n_nodes,
       count(*) FILTER (WHERE kind = 'edge') AS n_edges, count(*) FILTER (WHERE kind = 'node') >= 1 AS is_valid
FROM baseline_snapshot
UNION ALL
SELECT 'current', count(*) FILTER (WHERE kind = 'node'), count(*) FILTER (WHERE kind = 'edge'),
       count(*) FILTER (WHERE kind = 'node') >= 1
FROM current_snapshot
"""


def split_summary(components: DataFrame, name: str) -> DataFrame:
    """``(snapshot, part, rows, null_ids)`` for the node and edge parts."""
    nodes, links = snap.split_components(components)
    node_part = nodes.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("id").isNull()).alias("null_ids"))
    edge_part = links.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("from_id").isNull() | F.col("to_id").isNull()).alias("null_ids")
    )
    return node_part.select(F.lit(name).alias("snapshot"), F.lit("node").alias("part"), "rows", "null_ids").unionByName(
        edge_part.select(F.lit(name).alias("snapshot"), F.lit("edge").alias("part"), "rows", "null_ids")
    )


def split_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _stack([split_summary(c, name) for name, c in _both(spark, data_dir)])
    return out.select("snapshot", "part", F.col("rows").cast("bigint"), F.col("null_ids").cast("bigint"))


SPLIT_COMPONENTS_SQL = """
SELECT s AS snapshot, part, count(*) AS rows,
       count(*) FILTER (WHERE (part = 'node' AND id IS NULL) OR (part = 'edge' AND (from_id IS NULL OR to_id IS NULL))) AS null_ids
FROM (SELECT 'baseline' AS s, kind AS part, * FROM baseline_snapshot UNION ALL
      SELECT 'current', kind, * FROM current_snapshot) t
WHERE part IN ('node', 'edge')
GROUP BY s, part
"""


def project_vertices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap.project_vertices(tables.current(spark, data_dir))


PROJECT_VERTICES_SQL = """
SELECT id, stored_value, coalesce(valuable_data, false) AS valuable_data
FROM current_snapshot WHERE kind = 'node' AND id IS NOT NULL
"""


def project_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap.project_edges(tables.current(spark, data_dir))


PROJECT_EDGES_SQL = """
SELECT from_id AS src, to_id AS dst FROM current_snapshot
WHERE kind = 'edge' AND from_id IS NOT NULL AND to_id IS NOT NULL
"""


def flagged_vertices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap.flagged_vertices(snap.vertices(tables.baseline(spark, data_dir)))


FLAGGED_VERTICES_SQL = f"""
WITH {vertices_cte('baseline_snapshot', 'v')}
SELECT id, stored_value FROM v WHERE valuable_data
"""


def build_graph_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = tables.current(spark, data_dir)
    return snap.build_graph(snap.vertices(c), snap.edges(c))


BUILD_GRAPH_SQL = f"""
WITH {vertices_cte('current_snapshot', 'v')}, {edges_cte('current_snapshot', 'e')}, {graph_cte('v', 'e', 'g')}
SELECT * FROM g
"""


def out_neighbors(graph_vertices: DataFrame, edge_df: DataFrame) -> DataFrame:
    """``(id, neighbors, degree)``: out-neighbours in ascending order with multiplicity."""
    lists = edge_df.groupBy(F.col("src").alias("id")).agg(F.sort_array(F.collect_list("dst")).alias("neighbors"))
    out = graph_vertices.select("id").join(lists, "id", "left")
    out = out.withColumn("neighbors", F.coalesce("neighbors", F.array().cast("array<bigint>")))
    return out.withColumn("degree", F.size("neighbors").cast("bigint"))


def out_neighbors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = tables.current(spark, data_dir)
    v, e = snap.vertices(c), snap.edges(c)
    return out_neighbors(snap.build_graph(v, e), e)


OUT_NEIGHBORS_SQL = f"""
WITH {vertices_cte('current_snapshot', 'v')}, {edges_cte('current_snapshot', 'e')}, {graph_cte('v', 'e', 'g')},
n AS (SELECT src AS id, list(dst ORDER BY dst) AS neighbors FROM e GROUP BY src)
SELECT g.id, coalesce(n.neighbors, []::BIGINT[]) AS neighbors, CAST(coalesce(len(n.neighbors), 0) AS BIGINT) AS degree
FROM g LEFT JOIN n ON g.id = n.id
"""


def step_budget(current_vertices: DataFrame, settings: DataFrame) -> DataFrame:
    """``(setting_id, n_vertices, budget, max_steps)`` per audit setting."""
    n = current_vertices.agg(F.count(F.lit(1)).alias("n_vertices"))
    out = attach_scalars(settings, n)
    out = out.withColumn("budget", F.col("n_vertices") * F.col("visit_multiple"))
    return out.select(
        "setting_id",
        F.col("n_vertices").cast("bigint"),
        F.col("budget").cast("bigint"),
        F.coalesce(F.col("max_steps").cast("bigint"), F.col("budget").cast("bigint")).alias("max_steps"),
    )


def step_budget_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return step_budget(snap.vertices(tables.current(spark, data_dir)), tables.settings(spark, data_dir))


STEP_BUDGET_SQL = """
WITH n AS (SELECT count(DISTINCT id) AS n_vertices FROM current_snapshot WHERE kind = 'node' AND id IS NOT NULL)
SELECT setting_id, n_vertices, n_vertices * visit_multiple AS budget,
       coalesce(CAST(max_steps AS BIGINT), n_vertices * visit_multiple) AS max_steps
FROM audit_settings, n
"""


def settings_validation(current_vertices: DataFrame, settings: DataFrame) -> DataFrame:
    """``(setting_id, max_steps_used, problem)``; problem is walkers, steps or threshold, else NULL."""
    b = step_budget(current_vertices, settings).select("setting_id", F.col("max_steps").alias("max_steps_used"))
    s = settings.join(b, "setting_id")
    problem = (
        F.when(F.col("walkers") < 1, "walkers")
        .when(F.col("max_steps_used") < 0, "steps")
        .when(F.isnan("threshold"), "threshold")
    )
    return s.select("setting_id", "max_steps_used", problem.alias("problem"))


def settings_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return settings_validation(snap.vertices(tables.current(spark, data_dir)), tables.settings(spark, data_dir))


SETTINGS_VALIDATION_SQL = """
WITH n AS (SELECT count(DISTINCT id) AS n FROM current_snapshot WHERE kind = 'node' AND id IS NOT NULL),
s AS (SELECT *, coalesce(CAST(max_steps AS BIGINT), n * visit_multiple) AS max_steps_used FROM audit_settings, n)
SELECT setting_id, max_steps_used,
       CASE WHEN walkers < 1 THEN 'walkers' WHEN max_steps_used < 0 THEN 'steps'
            WHEN isnan(threshold) THEN 'threshold' END AS problem
FROM s
"""


def value_similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    b = snap.vertices(tables.baseline(spark, data_dir)).select("id", F.col("stored_value").alias("baseline_value"))
    c = snap.vertices(tables.current(spark, data_dir)).select("id", F.col("stored_value").alias("current_value"))
    both = b.join(c, "id").where(F.col("baseline_value").isNotNull() & F.col("current_value").isNotNull())
    return both.withColumn("similarity", value_similarity(F.col("baseline_value"), F.col("current_value")))


VALUE_SIMILARITY_SQL = f"""
WITH {BOTH_VERTICES}
SELECT b.id, b.stored_value AS baseline_value, c.stored_value AS current_value,
       1e0 - abs(c.stored_value - b.stored_value) AS similarity
FROM base_v b JOIN cur_v c ON b.id = c.id
WHERE b.stored_value IS NOT NULL AND c.stored_value IS NOT NULL
"""


def lookup_vertices(edge_df: DataFrame, vertex_df: DataFrame) -> DataFrame:
    """Every edge with its destination's ``declared``, ``stored_value`` and ``valuable_data``."""
    attrs = vertex_df.select(
        F.col("id").alias("dst"), "stored_value", "valuable_data", F.lit(True).alias("declared")
    )
    out = edge_df.join(attrs, "dst", "left").withColumn("declared", F.coalesce("declared", F.lit(False)))
    return out.select("src", "dst", "declared", "stored_value", "valuable_data")


def lookup_vertices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = tables.current(spark, data_dir)
    return lookup_vertices(snap.edges(c), snap.vertices(c))


LOOKUP_VERTICES_SQL = f"""
WITH {vertices_cte('current_snapshot', 'v')}, {edges_cte('current_snapshot', 'e')}
SELECT e.src, e.dst, v.id IS NOT NULL AS declared, v.stored_value, v.valuable_data
FROM e LEFT JOIN v ON e.dst = v.id
"""

# ---------------------------------------------------------------- differences


def _same_value(a, b):
    return (a.isNull() & b.isNull()) | (F.isnan(a) & F.isnan(b)) | (a == b)


def snapshot_diff(base_v: DataFrame, cur_v: DataFrame) -> DataFrame:
    """``(id, change, baseline_value, current_value, baseline_flag, current_flag)`` per host."""
    b = base_v.select("id", F.col("stored_value").alias("baseline_value"), F.col("valuable_data").alias("baseline_flag"),
                      F.lit(True).alias("_b"))
    c = cur_v.select("id", F.col("stored_value").alias("current_value"), F.col("valuable_data").alias("current_flag"),
                     F.lit(True).alias("_c"))
    j = b.join(c, "id", "full")
    value_same = F.coalesce(_same_value(F.col("baseline_value"), F.col("current_value")), F.lit(False))
    flag_same = F.col("baseline_flag") == F.col("current_flag")
    change = (
        F.when(F.col("_b").isNull(), "added")
        .when(F.col("_c").isNull(), "removed")
        .when(~value_same & ~flag_same, "value_and_flag")
        .when(~value_same, "value")
        .when(~flag_same, "flag")
        .otherwise("unchanged")
    )
    return j.select("id", change.alias("change"), "baseline_value", "current_value", "baseline_flag", "current_flag")


def snapshot_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_diff(snap.vertices(tables.baseline(spark, data_dir)), snap.vertices(tables.current(spark, data_dir)))


SNAPSHOT_DIFF_SQL = f"""
WITH {BOTH_VERTICES},
j AS (SELECT coalesce(b.id, c.id) AS id, b.id IS NOT NULL AS hb, c.id IS NOT NULL AS hc,
             b.stored_value AS bv, c.stored_value AS cv, b.valuable_data AS bf, c.valuable_data AS cf,
             coalesce((b.stored_value IS NULL AND c.stored_value IS NULL)
                      OR (isnan(b.stored_value) AND isnan(c.stored_value)) OR b.stored_value = c.stored_value, false) AS vs
      FROM base_v b FULL JOIN cur_v c ON b.id = c.id)
SELECT id, CASE WHEN NOT hb THEN 'added' WHEN NOT hc THEN 'removed'
                WHEN NOT vs AND bf <> cf THEN 'value_and_flag' WHEN NOT vs THEN 'value'
                WHEN bf <> cf THEN 'flag' ELSE 'unchanged' END AS change,
       bv AS baseline_value, cv AS current_value, bf AS baseline_flag, cf AS current_flag
FROM j
"""


def edge_diff(base_e: DataFrame, cur_e: DataFrame) -> DataFrame:
    """``(src, dst, baseline_copies, current_copies)`` for links whose copy counts differ."""
    b = base_e.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("baseline_copies"))
    c = cur_e.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("current_copies"))
    j = b.join(c, ["src", "dst"], "full").fillna(0, ["baseline_copies", "current_copies"])
    return j.where(F.col("baseline_copies") != F.col("current_copies"))


def edge_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_diff(snap.edges(tables.baseline(spark, data_dir)), snap.edges(tables.current(spark, data_dir)))


EDGE_DIFF_SQL = f"""
WITH {BOTH_EDGES},
b AS (SELECT src, dst, count(*) AS n FROM base_e GROUP BY ALL),
c AS (SELECT src, dst, count(*) AS n FROM cur_e GROUP BY ALL)
SELECT coalesce(b.src, c.src) AS src, coalesce(b.dst, c.dst) AS dst,
       coalesce(b.n, 0) AS baseline_copies, coalesce(c.n, 0) AS current_copies
FROM b FULL JOIN c ON b.src = c.src AND b.dst = c.dst
WHERE coalesce(b.n, 0) <> coalesce(c.n, 0)
"""


def value_drift_summary(base_v: DataFrame, cur_v: DataFrame) -> DataFrame:
    """Hosts by how far their value moved: ``(bucket, hosts, flagged_before, flagged_after)``."""
    b = base_v.select("id", F.col("stored_value").alias("bv"), F.col("valuable_data").alias("bf"))
    c = cur_v.select("id", F.col("stored_value").alias("cv"), F.col("valuable_data").alias("cf"))
    j = b.join(c, "id").where(is_finite(F.col("bv")) & is_finite(F.col("cv")))
    delta = F.abs(F.col("cv") - F.col("bv"))
    bucket = (
        F.when(delta == 0, "zero").when(delta <= 0.001, "tiny").when(delta <= 1, "small").when(delta <= 10, "medium")
        .otherwise("large")
    )
    return j.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("hosts"),
        F.count_if(F.col("bf")).cast("bigint").alias("flagged_before"),
        F.count_if(F.col("cf")).cast("bigint").alias("flagged_after"),
    )


def value_drift_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_drift_summary(
        snap.vertices(tables.baseline(spark, data_dir)), snap.vertices(tables.current(spark, data_dir))
    )


VALUE_DRIFT_SUMMARY_SQL = f"""
WITH {BOTH_VERTICES},
j AS (SELECT abs(c.stored_value - b.stored_value) AS d, b.valuable_data AS bf, c.valuable_data AS cf
      FROM base_v b JOIN cur_v c ON b.id = c.id
      WHERE NOT isnan(b.stored_value) AND NOT isinf(b.stored_value) AND NOT isnan(c.stored_value) AND NOT isinf(c.stored_value))
SELECT CASE WHEN d = 0 THEN 'zero' WHEN d <= 1e-3 THEN 'tiny' WHEN d <= 1 THEN 'small' WHEN d <= 10 THEN 'medium'
            ELSE 'large' END AS bucket,
       count(*) AS hosts, count(*) FILTER (WHERE bf) AS flagged_before, count(*) FILTER (WHERE cf) AS flagged_after
FROM j GROUP BY 1
"""


def degree_distribution(graph_with_degrees: DataFrame, name: str) -> DataFrame:
    out_d = graph_with_degrees.groupBy(F.col("out_degree").alias("degree")).agg(F.count(F.lit(1)).alias("vertices"))
    in_d = graph_with_degrees.groupBy(F.col("in_degree").alias("degree")).agg(F.count(F.lit(1)).alias("vertices"))
    return out_d.select(F.lit(name).alias("snapshot"), F.lit("out").alias("direction"), "degree", "vertices").unionByName(
        in_d.select(F.lit(name).alias("snapshot"), F.lit("in").alias("direction"), "degree", "vertices")
    )


def degree_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for name, c in _both(spark, data_dir):
        v, e = snap.vertices(c), snap.edges(c)
        parts.append(degree_distribution(snap.degrees(snap.build_graph(v, e), e), name))
    return _stack(parts)


DEGREE_DISTRIBUTION_SQL = f"""
WITH {BOTH_VERTICES}, {BOTH_EDGES}, {graph_cte('base_v', 'base_e', 'base_g')}, {graph_cte('cur_v', 'cur_e', 'cur_g')},
d AS (
  SELECT 'baseline' AS snapshot, g.id,
         (SELECT count(*) FROM base_e e WHERE e.src = g.id) AS od, (SELECT count(*) FROM base_e e WHERE e.dst = g.id) AS idg
  FROM base_g g
  UNION ALL
  SELECT 'current', g.id,
         (SELECT count(*) FROM cur_e e WHERE e.src = g.id), (SELECT count(*) FROM cur_e e WHERE e.dst = g.id)
  FROM cur_g g)
SELECT snapshot, 'out' AS direction, od AS degree, count(*) AS vertices FROM d GROUP BY ALL
UNION ALL
SELECT snapshot, 'in', idg, count(*) FROM d GROUP BY ALL
"""


def dangling_edges(vertex_df: DataFrame, edge_df: DataFrame, name: str) -> DataFrame:
    """Edges with an endpoint that is no vertex: ``(snapshot, src, dst, missing, copies)``."""
    ids = vertex_df.select("id")
    e = edge_df.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies"))
    e = e.join(ids.select(F.col("id").alias("src"), F.lit(True).alias("_s")), "src", "left")
    e = e.join(ids.select(F.col("id").alias("dst"), F.lit(True).alias("_d")), "dst", "left")
    missing = (
        F.when(F.col("_s").isNull() & F.col("_d").isNull(), "both").when(F.col("_s").isNull(), "src")
        .when(F.col("_d").isNull(), "dst")
    )
    e = e.withColumn("missing", missing).where(F.col("missing").isNotNull())
    return e.select(F.lit(name).alias("snapshot"), "src", "dst", "missing", "copies")


def dangling_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stack([dangling_edges(snap.vertices(c), snap.edges(c), name) for name, c in _both(spark, data_dir)])


DANGLING_EDGES_SQL = f"""
WITH {BOTH_VERTICES}, {BOTH_EDGES},
e AS (SELECT 'baseline' AS snapshot, src, dst, src IN (SELECT id FROM base_v) AS hs, dst IN (SELECT id FROM base_v) AS hd FROM base_e
      UNION ALL
      SELECT 'current', src, dst, src IN (SELECT id FROM cur_v), dst IN (SELECT id FROM cur_v) FROM cur_e)
SELECT snapshot, src, dst,
       CASE WHEN NOT hs AND NOT hd THEN 'both' WHEN NOT hs THEN 'src' ELSE 'dst' END AS missing, count(*) AS copies
FROM e WHERE NOT hs OR NOT hd GROUP BY ALL
"""


def duplicate_node_conflicts(components: DataFrame, name: str) -> DataFrame:
    """Ids with several different node rows: ``(snapshot, id, records, values, flags_disagree)``."""
    nodes, _ = snap.split_components(components)
    distinct_rows = nodes.where(F.col("id").isNotNull()).select(*snap.NODE_COLUMNS).distinct()
    value_key = F.when(F.col("stored_value").isNull(), F.lit("null")).when(
        F.isnan("stored_value"), F.lit("nan")
    ).otherwise(F.col("stored_value").cast("string"))
    flag = F.coalesce(F.col("valuable_data"), F.lit(False))
    g = distinct_rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(value_key).alias("values"),
        (F.min(flag) != F.max(flag)).alias("flags_disagree"),
    )
    return g.where(F.col("records") >= 2).select(F.lit(name).alias("snapshot"), "id", "records", "values", "flags_disagree")


def duplicate_node_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stack([duplicate_node_conflicts(c, name) for name, c in _both(spark, data_dir)])


DUPLICATE_NODE_CONFLICTS_SQL = """
WITH r AS (
  SELECT DISTINCT 'baseline' AS snapshot, id, children, props, current_depth, prop_value_range, max_depth,
         max_branching_factor, max_properties, stored_value, valuable_data
  FROM baseline_snapshot WHERE kind = 'node' AND id IS NOT NULL
  UNION
  SELECT DISTINCT 'current', id, children, props, current_depth, prop_value_range, max_depth,
         max_branching_factor, max_properties, stored_value, valuable_data
  FROM current_snapshot WHERE kind = 'node' AND id IS NOT NULL)
SELECT snapshot, id, count(*) AS records,
       count(DISTINCT CASE WHEN stored_value IS NULL THEN 'null' WHEN isnan(stored_value) THEN 'nan'
                           ELSE CAST(stored_value AS VARCHAR) END) AS "values",
       min(coalesce(valuable_data, false)) <> max(coalesce(valuable_data, false)) AS flags_disagree
FROM r GROUP BY ALL HAVING count(*) >= 2
"""


def _node_struct_equal(a: str, b: str):
    """Field-by-field equality of two node records, NULL equal to NULL and NaN to NaN."""
    conds = []
    for c in snap.NODE_COLUMNS:
        x, y = F.col(f"{a}.{c}"), F.col(f"{b}.{c}")
        if c == "stored_value":
            conds.append(x.eqNullSafe(y) | (F.isnan(x) & F.isnan(y)))
        else:
            conds.append(x.eqNullSafe(y))
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def endpoint_copy_check(components: DataFrame, name: str) -> DataFrame:
    """Status of each edge side's copied endpoint record, counted: ``(snapshot, side, status, rows)``."""
    nodes, links = snap.split_components(components)
    node_rows = nodes.where(F.col("id").isNotNull()).select(F.struct(*snap.NODE_COLUMNS).alias("rec")).distinct()
    node_rows = node_rows.select(F.col("rec.id").alias("nid"), "rec")
    declared = node_rows.select("nid").distinct().withColumn("_declared", F.lit(True))
    links = links.withColumn("_row", F.monotonically_increasing_id())
    parts = []
    for side, id_col, copy_col in [("from", "from_id", "from_node"), ("to", "to_id", "to_node")]:
        e = links.where(F.col(id_col).isNotNull()).select("_row", F.col(id_col).alias("eid"), F.col(copy_col).alias("copy"))
        # equal copies: a copy that is identical to some node row with that id
        same = (
            e.where(F.col("copy").isNotNull() & (F.col("copy.id") == F.col("eid")))
            .join(node_rows, F.col("eid") == F.col("nid"))
            .where(_node_struct_equal("copy", "rec"))
            .select("_row")
            .distinct()
            .withColumn("_same", F.lit(True))
        )
        e = e.join(declared, F.col("eid") == F.col("nid"), "left").join(same, "_row", "left")
        status = (
            F.when(F.col("_declared").isNull(), "undeclared")
            .when(F.col("copy").isNull(), "null_copy")
            .when(~F.col("copy.id").eqNullSafe(F.col("eid")), "id_mismatch")
            .when(F.col("_same"), "same")
            .otherwise("stale")
        )
        parts.append(
            e.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("snapshot"), F.lit(side).alias("side"), "status", "rows"
            )
        )
    return parts[0].unionByName(parts[1])


def endpoint_copy_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stack([endpoint_copy_check(c, name) for name, c in _both(spark, data_dir)])


def _copy_check_sql(table: str, name: str) -> str:
    fields = ["id", "children", "props", "current_depth", "prop_value_range", "max_depth", "max_branching_factor",
              "max_properties", "stored_value", "valuable_data"]

    def same(copy: str) -> str:
        conds = []
        for f in fields:
            if f == "stored_value":
                conds.append(f"({copy}.{f} IS NOT DISTINCT FROM n.{f} OR (isnan({copy}.{f}) AND isnan(n.{f})))")
            else:
                conds.append(f"{copy}.{f} IS NOT DISTINCT FROM n.{f}")
        return " AND ".join(conds)

    parts = []
    for side, id_col, copy in [("from", "e.from_id", "e.from_node"), ("to", "e.to_id", "e.to_node")]:
        parts.append(f"""SELECT '{name}' AS snapshot, '{side}' AS side,
       CASE WHEN {id_col} NOT IN (SELECT id FROM nodes_{name}) THEN 'undeclared'
            WHEN {copy} IS NULL THEN 'null_copy'
            WHEN {copy}.id IS DISTINCT FROM {id_col} THEN 'id_mismatch'
            WHEN EXISTS (SELECT 1 FROM nodes_{name} n WHERE n.id = {id_col} AND {same(copy)}) THEN 'same'
            ELSE 'stale' END AS status
FROM {table} e WHERE e.kind = 'edge' AND {id_col} IS NOT NULL""")
    return "\nUNION ALL\n".join(parts)


ENDPOINT_COPY_CHECK_SQL = (
    "WITH nodes_baseline AS (SELECT * FROM baseline_snapshot WHERE kind = 'node' AND id IS NOT NULL), "
    "nodes_current AS (SELECT * FROM current_snapshot WHERE kind = 'node' AND id IS NOT NULL), "
    "s AS (" + _copy_check_sql("baseline_snapshot", "baseline") + "\nUNION ALL\n"
    + _copy_check_sql("current_snapshot", "current") + ") "
    "SELECT snapshot, side, status, count(*) AS rows FROM s GROUP BY ALL"
)


def snapshot_profile(components: DataFrame, name: str) -> DataFrame:
    """One profile row of a snapshot (see the module docs of the report for the columns)."""
    raw = components.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("kind") == "node").cast("bigint").alias("node_rows"),
        F.count_if(F.col("kind") == "edge").cast("bigint").alias("edge_rows"),
    )
    v = snap.vertices(components)
    e = snap.edges(components)
    vs = v.agg(
        F.count(F.lit(1)).alias("vertices"),
        F.count_if(F.col("valuable_data")).cast("bigint").alias("flagged"),
        F.count_if(~is_finite(F.col("stored_value"))).cast("bigint").alias("unusable_values"),
    )
    pairs = e.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    es = pairs.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("edges"),
        F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("n"))), F.lit(0)).cast("bigint").alias("self_loops"),
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("parallel_extra"),
    )
    srcs = e.select(F.col("src").alias("id")).distinct()
    dead = v.join(srcs, "id", "left_anti").agg(F.count(F.lit(1)).alias("dead_ends"))
    und = snap.undeclared_endpoints(v, e).agg(F.count(F.lit(1)).alias("undeclared"))
    out = one_row_join([raw, vs, es, dead, und])
    return out.select(F.lit(name).alias("snapshot"), "*")


def snapshot_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stack([snapshot_profile(c, name) for name, c in _both(spark, data_dir)])


def _profile_sql(table: str, name: str) -> str:
    return f"""
SELECT '{name}' AS snapshot,
  (SELECT count(*) FROM {table}) AS raw_rows,
  (SELECT count(*) FROM {table} WHERE kind = 'node') AS node_rows,
  (SELECT count(*) FROM {table} WHERE kind = 'edge') AS edge_rows,
  (SELECT count(*) FROM v) AS vertices,
  (SELECT count(*) FROM v WHERE valuable_data) AS flagged,
  (SELECT count(*) FROM v WHERE stored_value IS NULL OR isnan(stored_value) OR isinf(stored_value)) AS unusable_values,
  (SELECT count(*) FROM e) AS edges,
  (SELECT count(*) FROM e WHERE src = dst) AS self_loops,
  (SELECT count(*) FROM e) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e)) AS parallel_extra,
  (SELECT count(*) FROM v WHERE id NOT IN (SELECT src FROM e)) AS dead_ends,
  (SELECT count(*) FROM (SELECT src AS id FROM e UNION SELECT dst FROM e) WHERE id NOT IN (SELECT id FROM v)) AS undeclared"""


SNAPSHOT_PROFILE_SQL = (
    f"WITH {vertices_cte('baseline_snapshot', 'v')}, {edges_cte('baseline_snapshot', 'e')} "
    + _profile_sql("baseline_snapshot", "baseline")
    + f"\nUNION ALL\n(WITH {vertices_cte('current_snapshot', 'v')}, {edges_cte('current_snapshot', 'e')} "
    + _profile_sql("current_snapshot", "current")
    + ")"
)

# ---------------------------------------------------------------- quarantine and clean load


def quarantine_reason(components: DataFrame) -> DataFrame:
    """Add ``reason``: the first problem that makes a raw row unusable, or ``ok``."""
    kind = F.col("kind")
    reason = (
        F.when(~kind.isin("node", "edge") | kind.isNull(), "bad_kind")
        .when((kind == "node") & F.col("id").isNull(), "node_without_id")
        .when((kind == "edge") & (F.col("from_id").isNull() | F.col("to_id").isNull()), "edge_without_endpoint")
        .when((kind == "node") & ~is_finite(F.col("stored_value")), "non_finite_value")
        .otherwise("ok")
    )
    return components.withColumn("reason", reason)


def quarantine_components(spark: SparkSession, snapshots: list[tuple[str, DataFrame]], out_dir: str) -> DataFrame:
    """Write unusable rows with their reason to ``out_dir/quarantine`` and good rows unchanged to
    ``out_dir/good``, partitioned by snapshot; return row counts per ``(snapshot, reason)``."""
    labelled = _stack([quarantine_reason(c).withColumn("snapshot", F.lit(name)) for name, c in snapshots])
    labelled.where(F.col("reason") != "ok").write.mode("errorifexists").partitionBy("snapshot").parquet(f"{out_dir}/quarantine")
    labelled.where(F.col("reason") == "ok").drop("reason").write.mode("errorifexists").partitionBy("snapshot").parquet(
        f"{out_dir}/good"
    )
    schema = labelled.schema  # a folder without rows has no files to take it from
    q = spark.read.schema(schema).parquet(f"{out_dir}/quarantine").groupBy("snapshot", "reason").agg(F.count(F.lit(1)).alias("rows"))
    g = spark.read.schema(schema).parquet(f"{out_dir}/good").groupBy("snapshot").agg(F.count(F.lit(1)).alias("rows"))
    return q.unionByName(g.select("snapshot", F.lit("ok").alias("reason"), "rows"))


def quarantine_components_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return quarantine_components(spark, _both(spark, data_dir), out_dir or work_dir(spark, "quarantine"))


QUARANTINE_COMPONENTS_SQL = """
SELECT snapshot, CASE WHEN kind IS NULL OR kind NOT IN ('node', 'edge') THEN 'bad_kind'
                      WHEN kind = 'node' AND id IS NULL THEN 'node_without_id'
                      WHEN kind = 'edge' AND (from_id IS NULL OR to_id IS NULL) THEN 'edge_without_endpoint'
                      WHEN kind = 'node' AND (stored_value IS NULL OR isnan(stored_value) OR isinf(stored_value))
                        THEN 'non_finite_value'
                      ELSE 'ok' END AS reason, count(*) AS rows
FROM (SELECT 'baseline' AS snapshot, * FROM baseline_snapshot UNION ALL SELECT 'current', * FROM current_snapshot)
GROUP BY ALL
"""


def load_snapshot(spark: SparkSession, snapshots: list[tuple[str, DataFrame]], out_dir: str) -> DataFrame:
    """Validate each snapshot, then write clean vertex and edge tables under ``out_dir``.

    ``out_dir/vertices`` holds ``(snapshot, id, stored_value, valuable_data,
    declared, out_degree, in_degree)`` and ``out_dir/edges`` holds
    ``(snapshot, src, dst)`` with repeats; both are partitioned by snapshot.
    A snapshot without node rows raises before anything is written.
    """
    for name, c in snapshots:
        snap.require_valid(c, name)
    vparts, eparts = [], []
    for name, c in snapshots:
        v, e = snap.vertices(c), snap.edges(c)
        g = snap.degrees(snap.build_graph(v, e), e)
        vparts.append(g.select(F.lit(name).alias("snapshot"), "*"))
        eparts.append(e.select(F.lit(name).alias("snapshot"), "src", "dst"))
    _stack(eparts).write.mode("errorifexists").partitionBy("snapshot").parquet(f"{out_dir}/edges")
    _stack(vparts).write.mode("errorifexists").partitionBy("snapshot").parquet(f"{out_dir}/vertices")
    out = spark.read.parquet(f"{out_dir}/vertices")
    return out.select("snapshot", "id", "stored_value", "valuable_data", "declared", "out_degree", "in_degree")


def load_snapshot_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return load_snapshot(spark, _both(spark, data_dir), out_dir or work_dir(spark, "load-snapshot"))


def _load_sql(table: str, name: str) -> str:
    return f"""(WITH {vertices_cte(table, 'v')}, {edges_cte(table, 'e')}, {graph_cte('v', 'e', 'g')},
od AS (SELECT src AS id, count(*) AS n FROM e GROUP BY 1), idg AS (SELECT dst AS id, count(*) AS n FROM e GROUP BY 1)
SELECT '{name}' AS snapshot, g.id, g.stored_value, g.valuable_data, g.declared,
       coalesce(od.n, 0) AS out_degree, coalesce(idg.n, 0) AS in_degree
FROM g LEFT JOIN od ON g.id = od.id LEFT JOIN idg ON g.id = idg.id)"""


LOAD_SNAPSHOT_SQL = _load_sql("baseline_snapshot", "baseline") + "\nUNION ALL\n" + _load_sql("current_snapshot", "current")


def repair_snapshot_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write both snapshots' repaired host records with all node fields, and return what most reports need of them."""
    out_dir = out_dir or work_dir(spark, "repaired-hosts")
    repaired = _stack([repaired_records(c).select(F.lit(name).alias("snapshot"), "*") for name, c in _both(spark, data_dir)])
    repaired.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir).select(
        "snapshot", "id", "stored_value", F.coalesce("valuable_data", F.lit(False)).alias("valuable_data"), "copies", "restored")


def _repair_sql(table: str, name: str) -> str:
    fields = ", ".join(FIELDS)

    def side(end: str) -> str:
        parts = ", ".join(f"{end}_node.{c}" for c in FIELDS)
        return f"""SELECT {end}_id, {parts}, false FROM d
      WHERE kind = 'edge' AND {end}_id IS NOT NULL AND {end}_node IS NOT NULL AND coalesce({end}_node.id = {end}_id, true)"""

    return f"""(WITH d AS (SELECT DISTINCT * FROM {table}),
r AS (SELECT id, {fields}, true AS node FROM d WHERE kind = 'node' AND id IS NOT NULL
      UNION ALL {side("from")}
      UNION ALL {side("to")}),
n AS (SELECT id, {fields}, bool_or(node) AS node, count(*) FILTER (WHERE NOT node) AS copies FROM r GROUP BY id, {fields})
SELECT '{name}' AS snapshot, id, stored_value, coalesce(valuable_data, false) AS valuable_data, copies, NOT node AS restored FROM n
QUALIFY row_number() OVER (PARTITION BY id ORDER BY node DESC, copies DESC, stored_value NULLS LAST, coalesce(valuable_data, false)) = 1)"""


REPAIR_SNAPSHOT_SQL = _repair_sql("baseline_snapshot", "baseline") + "\nUNION ALL\n" + _repair_sql("current_snapshot", "current")


# ---------------------------------------------------------------- publishing


def release_anonymous_snapshot_job(spark: SparkSession, data_dir: str, release_dir: str | None = None,
                                   identities_dir: str | None = None) -> DataFrame:
    """Publish the current graph under new ids and with values that at least 5 hosts share.

    ``release_dir`` gets nodes (new id, coarse value) and edges (new ids, repeats kept), sorted so that the order of
    rows tells nothing either.  ``identities_dir`` gets the table of ids and new ids, which must not be published.
    Returns every vertex's id, new id and released value, read from both.
    """
    c = tables.current(spark, data_dir)
    v, e = snap.vertices(c), snap.edges(c)
    graph = snap.build_graph(v, e)
    release_dir, identities_dir = release_dir or work_dir(spark, "release"), identities_dir or work_dir(spark, "identities")
    anonymize.new_ids(graph).write.mode("errorifexists").parquet(identities_dir)
    ids = spark.read.parquet(identities_dir)
    nodes = ids.join(anonymize.coarse_values(graph), "id", "left").select("released_id", "released_value")
    nodes.orderBy("released_id").write.mode("errorifexists").parquet(f"{release_dir}/nodes")
    links = e.select("src", "dst")
    for end in ("src", "dst"):
        links = links.join(ids.select(F.col("id").alias(end), F.col("released_id").alias(f"released_{end}")), end)
    links = links.select("released_src", "released_dst").orderBy("released_src", "released_dst")
    links.write.mode("errorifexists").parquet(f"{release_dir}/edges")
    return ids.join(spark.read.parquet(f"{release_dir}/nodes"), "released_id").select("id", "released_id", "released_value")
