"""Normalisation of change-feed operations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VALID_OPS = ["node_upsert", "node_delete", "edge_add", "edge_remove"]
NODE_OPS = ["node_upsert", "node_delete"]
EDGE_OPS = ["edge_add", "edge_remove"]


def normalized_op(op: Column) -> Column:
    """The operation trimmed and lower-cased; NULL stays NULL."""
    return F.lower(F.trim(op))


def valid_op(op: Column) -> Column:
    """The normalised operation when it is one of the four known ones, else NULL."""
    n = normalized_op(op)
    return F.when(n.isin(*VALID_OPS), n)
