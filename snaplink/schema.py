"""The fixed component schema of an exported snapshot.

A snapshot is one table of components: node rows and edge rows mixed, told
apart by ``kind``.  Node columns are NULL on edge rows and edge columns are
NULL on node rows.  The schema is fixed so that reads never infer it.
"""

from pyspark.sql import types as T

NODE_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("children", T.IntegerType()),
    T.StructField("props", T.IntegerType()),
    T.StructField("current_depth", T.IntegerType()),
    T.StructField("prop_value_range", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("max_branching_factor", T.IntegerType()),
    T.StructField("max_properties", T.IntegerType()),
    T.StructField("stored_value", T.DoubleType()),
    T.StructField("valuable_data", T.BooleanType()),
]
NODE_TYPE = T.StructType(NODE_FIELDS)
NODE_COLUMNS = [f.name for f in NODE_FIELDS]

COMPONENT_SCHEMA = T.StructType(
    [T.StructField("kind", T.StringType())]
    + NODE_FIELDS
    + [
        T.StructField("action_type", T.IntegerType()),
        T.StructField("from_node", NODE_TYPE),
        T.StructField("to_node", NODE_TYPE),
        T.StructField("from_id", T.LongType()),
        T.StructField("to_id", T.LongType()),
        T.StructField("resulting_value", T.IntegerType()),
        T.StructField("cost", T.DoubleType()),
    ]
)
COMPONENT_COLUMNS = [f.name for f in COMPONENT_SCHEMA.fields]

# The columns most reports show of a component row.
SHORT_COMPONENT_COLUMNS = ["kind", "id", "stored_value", "valuable_data", "from_id", "to_id"]

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("node_id", T.LongType()),
        T.StructField("node", NODE_TYPE),
        T.StructField("from_id", T.LongType()),
        T.StructField("to_id", T.LongType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("received_ts", T.TimestampType()),
        T.StructField("sensor", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

SETTINGS_SCHEMA = T.StructType(
    [
        T.StructField("setting_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("walkers", T.IntegerType()),
        T.StructField("visit_multiple", T.IntegerType()),
        T.StructField("max_steps", T.IntegerType()),
        T.StructField("seed", T.LongType()),
    ]
)
