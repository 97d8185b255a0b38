"""Dense positions within ordered groups, safe under skew.

Sampling picks "element k of a group's list in a given order": the k-th
out-edge of a vertex by destination, the k-th vertex by id.  A plain
``row_number`` over ``partitionBy(group)`` sends a whole group to one task,
which fails when one group (a gateway host) holds a large share of all rows.
Here rows are range-partitioned by ``(group, order)`` so a hot group spans
many partitions; each partition numbers its own slice, and per-group offsets
come from the small table of slice sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Groups up to this many rows are numbered by a plain window, one group per task.
PLAIN_WINDOW_ROWS = 1_000_000


def dense_index(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    idx_col: str = "idx",
    size_col: str | None = None,
    partitions: int | None = None,
    largest: int | None = None,
) -> DataFrame:
    """Add ``idx_col``, the 0-based position of each row in its group ordered by ``order_cols``.

    Rows tied on the order columns get distinct consecutive positions in an
    unspecified order.  With ``size_col`` the group's row count is added too.
    When the largest group is checked (or, via ``largest``, known from the
    caller) to hold at most ``PLAIN_WINDOW_ROWS`` rows a plain window numbers
    each group in one task; otherwise groups are
    sliced, and the slice assignment is checkpointed so that positions stay
    consistent if a task is retried.
    """
    spark = df.sparkSession
    if largest is None:
        largest = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0]
    if largest is None or largest <= PLAIN_WINDOW_ROWS:
        w = Window.partitionBy(*group_cols).orderBy(*order_cols)
        out = df.withColumn(idx_col, (F.row_number().over(w) - 1).cast("bigint"))
        if size_col:
            out = out.withColumn(size_col, F.count(F.lit(1)).over(Window.partitionBy(*group_cols)))
        return out
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    sliced = (
        df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in keys])
        .withColumn("_slice", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = sliced.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_slice", *group_cols).orderBy(*order_cols)) - 1
    )
    sizes = sliced.groupBy(*group_cols, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if size_col:
        offsets = offsets.withColumn(size_col, F.sum("_n").over(Window.partitionBy(*group_cols)))
    same = F.col("l._slice") == F.col("o._slice")
    for c in group_cols:  # a NULL key is a group like any other
        same &= F.col(f"l.{c}").eqNullSafe(F.col(f"o.{c}"))
    extra = ["_offset", *([size_col] if size_col else [])]
    joined = local.alias("l").join(offsets.alias("o"), same).select("l.*", *[f"o.{c}" for c in extra])
    out = joined.withColumn(idx_col, (F.col("_local") + F.col("_offset")).cast("bigint"))
    return out.drop("_slice", "_local", "_offset")
