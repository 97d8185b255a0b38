"""Shared pieces of the DuckDB check queries kept beside each job.

Each job that can be stated in SQL keeps a check query as a module constant
named for what it computes.  They are written for DuckDB over the tables
registered as views under their own names, and tests compare them with the
Spark job.  These helpers give the common definitions as SQL text.
"""


def vertices_cte(table: str, name: str) -> str:
    """CTE ``name(id, stored_value, valuable_data)``: one kept record per non-NULL node id."""
    return f"""{name} AS (
  SELECT id, stored_value, coalesce(valuable_data, false) AS valuable_data FROM (
    SELECT id, stored_value, valuable_data,
           row_number() OVER (PARTITION BY id ORDER BY stored_value ASC NULLS LAST,
                                                   valuable_data ASC NULLS LAST) AS rn
    FROM {table} WHERE kind = 'node' AND id IS NOT NULL) WHERE rn = 1)"""


def edges_cte(table: str, name: str) -> str:
    """CTE ``name(src, dst)``: one row per edge row with both endpoints."""
    return f"""{name} AS (
  SELECT from_id AS src, to_id AS dst FROM {table}
  WHERE kind = 'edge' AND from_id IS NOT NULL AND to_id IS NOT NULL)"""


def graph_cte(vertices: str, edges: str, name: str) -> str:
    """CTE ``name(id, stored_value, valuable_data, declared)`` with undeclared endpoints added."""
    return f"""{name} AS (
  SELECT id, stored_value, valuable_data, true AS declared FROM {vertices}
  UNION ALL
  SELECT e.id, CAST(NULL AS DOUBLE), CAST(NULL AS BOOLEAN), false FROM (
    SELECT src AS id FROM {edges} UNION SELECT dst FROM {edges}) e
  WHERE e.id NOT IN (SELECT id FROM {vertices}))"""


def finite(col: str) -> str:
    return f"({col} IS NOT NULL AND NOT isnan({col}) AND NOT isinf({col}))"


def similar(a: str, b: str, threshold: str) -> str:
    """The match predicate in DuckDB, with the score kept literal in doubles."""
    return f"({finite(a)} AND {finite(b)} AND 1e0 - abs({b} - {a}) > {threshold})"


def draw(seed: str, tag: str, a: str, b: str) -> str:
    """The keyed draw in DuckDB."""
    return f"('0x' || substr(md5(concat_ws(':', {seed}, '{tag}', {a}, {b})), 1, 15))::BIGINT"


BOTH_VERTICES = ",\n".join(
    [vertices_cte("baseline_snapshot", "base_v"), vertices_cte("current_snapshot", "cur_v")]
)
BOTH_EDGES = ",\n".join([edges_cte("baseline_snapshot", "base_e"), edges_cte("current_snapshot", "cur_e")])
