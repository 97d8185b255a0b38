"""Keyed random draws.

A draw is a pseudo-random non-negative integer fixed by its key: the first 15
hex digits of ``md5("{seed}:{tag}:{a}:{b}")`` read as a 60-bit integer.  It
does not depend on partitioning, retries or execution order, so every sample
the library takes is reproducible and can be checked against any engine with
an md5 function.  ``pick(list) = list[draw mod len(list)]``, from position 0.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tags of the four kinds of choice a walk audit makes.
ORIGIN = "origin"  # a walker's origin among all vertices, keyed by (walker, 0)
START = "start"  # its start among the origin's out-edges, keyed by (walker, 0)
HOP = "hop"  # the next out-edge from a vertex, keyed by (vertex, step)
MATCH = "match"  # one similar baseline vertex for a visit, keyed by (vertex, step)


def _as_col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def draw(seed, tag: str, a, b) -> Column:
    """The keyed draw for ``(seed, tag, a, b)`` as a BIGINT column."""
    key = F.concat_ws(
        ":",
        _as_col(seed).cast("string"),
        F.lit(tag),
        _as_col(a).cast("string"),
        _as_col(b).cast("string"),
    )
    return F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("bigint")


def draw_value(seed: int, tag: str, a: int, b: int) -> int:
    """The same draw computed in plain Python, for checks."""
    digest = hashlib.md5(f"{seed}:{tag}:{a}:{b}".encode()).hexdigest()
    return int(digest[:15], 16)
