"""Ordered scans within keys that stay safe when one key holds a large share of rows.

A ``lag`` or running maximum over ``partitionBy(key).orderBy(ts)`` puts a
whole key into one task.  Here rows are range-partitioned by ``(key, ts)`` so
a hot key spans many slices; each slice scans its own rows, and what a slice
needs from earlier slices of the same key (the last timestamp, the latest
session start) comes from the small per-slice summary table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _sliced(df: DataFrame, key: str, ts: str, partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, key, ts).withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)


def session_starts(df: DataFrame, key: str, ts: str, gap_seconds: int, partitions: int | None = None) -> DataFrame:
    """Add ``session_start``: rows of a key ordered by ``ts`` form sessions that break where
    the gap to the previous row exceeds ``gap_seconds``.  Rows with equal ``ts`` share a session."""
    s = _sliced(df, key, ts, partitions)
    local = Window.partitionBy("_slice", key).orderBy(ts)
    s = s.withColumn("_prev", F.lag(ts).over(local))
    # the last timestamp of the previous slice holding the same key
    summary = s.groupBy("_slice", key).agg(F.max(ts).alias("_last"))
    summary = summary.withColumn("_carry_prev", F.lag("_last").over(Window.partitionBy(key).orderBy("_slice")))
    s = s.join(summary.select("_slice", key, "_carry_prev"), ["_slice", key])
    prev = F.coalesce(F.col("_prev"), F.col("_carry_prev"))
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(prev)
    s = s.withColumn("_starts", prev.isNull() | (gap > F.lit(int(gap_seconds) * 1_000_000)))
    s = s.withColumn("_start_ts", F.when(F.col("_starts"), F.col(ts)))
    running = Window.partitionBy("_slice", key).orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    s = s.withColumn("_local_start", F.max("_start_ts").over(running))
    starts = s.groupBy("_slice", key).agg(F.max("_start_ts").alias("_slice_start"))
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_carry_start", F.max("_slice_start").over(earlier))
    s = s.join(starts.select("_slice", key, "_carry_start"), ["_slice", key])
    s = s.withColumn("session_start", F.coalesce(F.col("_local_start"), F.col("_carry_start")))
    return s.drop("_slice", "_prev", "_carry_prev", "_starts", "_start_ts", "_local_start", "_carry_start")


def running_totals(df: DataFrame, key: str, at: str, amount: str, partitions: int | None = None) -> DataFrame:
    """``(key, at, total)``: what a key's ``amount`` adds up to by each of its moments, rows at that moment included."""
    s = _sliced(df.groupBy(key, at).agg(F.sum(amount).alias("_sum")), key, at, partitions)
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = s.groupBy("_slice", key).agg(F.sum("_sum").alias("_part"))
    before = before.select("_slice", key, F.coalesce(F.sum("_part").over(earlier), F.lit(0)).alias("_before"))
    so_far = F.sum("_sum").over(Window.partitionBy("_slice", key).orderBy(at))
    return s.join(before, ["_slice", key]).select(key, at, (F.col("_before") + so_far).alias("total"))


def validity_periods(df: DataFrame, key: str, at: str, state: str, partitions: int | None = None) -> DataFrame:
    """``(key, version, from, to, state)``: the longest periods in which a key's state stays the same.

    ``df`` has one row per key and moment ``at`` (a number) with the ``state`` from then on; NULL means that the
    key doesn't exist, and no row is returned for such a period.  ``to`` is the moment of the next change,
    NULL for the last period.  Versions count from 1 for each key.
    """
    s = _sliced(df.select(key, at, state), key, at, partitions)
    local, slices = Window.partitionBy("_slice", key).orderBy(at), Window.partitionBy(key).orderBy("_slice")

    def carried(rows: DataFrame, summary: DataFrame) -> DataFrame:
        return rows.join(summary, ["_slice", key])

    ends = s.groupBy("_slice", key).agg(F.max(F.struct(at, state)).alias("_end"))
    ends = ends.select("_slice", key, F.lag(f"_end.{state}").over(slices).alias("_carried"))
    first = F.row_number().over(local) == 1
    s = carried(s, ends).withColumn("_previous", F.when(first, F.col("_carried")).otherwise(F.lag(state).over(local)))
    s = s.where(~F.col(state).eqNullSafe(F.col("_previous"))).drop("_previous", "_carried")

    starts = s.groupBy("_slice", key).agg(F.min(at).alias("_start"), F.count(state).alias("_n"))
    earlier = slices.rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select("_slice", key, F.lead("_start").over(slices).alias("_next"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    s = carried(s, starts).select(
        key, (F.col("_before") + F.count(state).over(local.rowsBetween(Window.unboundedPreceding, 0))).alias("version"),
        F.col(at).alias("from"), F.coalesce(F.lead(at).over(local), F.col("_next")).alias("to"), state)
    return s.where(F.col(state).isNotNull())
