"""Value similarity between hosts.

Two stored values ``a`` and ``b`` score ``1 - |b - a|``: symmetric, at most 1,
without a lower bound.  A pair matches when the score is strictly above the
threshold, computed exactly in doubles.  Only finite values can match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def value_similarity(a: Column, b: Column) -> Column:
    """``1 - |b - a|`` in doubles."""
    return F.lit(1.0) - F.abs(b - a)


def is_finite(c: Column) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def similar(a: Column, b: Column, threshold) -> Column:
    """The match predicate: both finite and the score strictly above ``threshold``."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return is_finite(a) & is_finite(b) & (value_similarity(a, b) > t)
