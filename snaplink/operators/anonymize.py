"""Coarser values and new ids for a table that is published without telling who is who."""

from __future__ import annotations

import math
import secrets

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplink.operators.indexing import dense_index

SLICE_ROWS = 200_000


def new_ids(vertex_df: DataFrame) -> DataFrame:
    """``(id, released_id)``: the ids numbered from 1 in the order of a hash with a secret that is kept nowhere."""
    secret = F.lit(secrets.token_hex(32))
    hashed = vertex_df.select("id", F.sha2(F.concat(secret, F.col("id").cast("string")), 256).alias("_hash"), F.lit(0).alias("_all"))
    return dense_index(hashed, ["_all"], ["_hash"]).select("id", (F.col("idx") + 1).alias("released_id"))


def _spreads(values: np.ndarray, least: int) -> np.ndarray:
    """Row i, column j: squared deviations from their mean of the ``least + i`` values that end before value j."""
    out = np.full((least, len(values) + 1), np.inf)
    for i in range(least):
        size = least + i
        if size <= len(values):
            runs = np.lib.stride_tricks.sliding_window_view(values, size)
            out[i, size:] = ((runs - runs.mean(axis=1, keepdims=True)) ** 2).sum(axis=1)
    return out


def _cut_costs(values: np.ndarray, entries: np.ndarray, least: int) -> np.ndarray:
    """Row j, column i: least total spread of groups from a cut before value ``entries[i]`` up to one before value j."""
    spreads, width = _spreads(values, least), 2 * least - 1
    costs = np.full((len(values) + 1 + width, len(entries)), np.inf)  # shifted by ``width``, so that no index is below 0
    for j in range(len(values) + 1):
        # sizes from ``2 * least - 1`` down to ``least``, as earlier cuts come first
        costs[j + width] = (costs[j: j + least] + spreads[::-1, j, None]).min(axis=0)
        costs[j + width, entries == j] = 0.0
    return costs[width:]


def group_means(values: np.ndarray, least: int) -> np.ndarray:
    """The mean of each sorted value's group, for the groups of at least ``least`` values with the least total spread."""
    spreads, costs = _spreads(values, least), _cut_costs(values, np.array([0]), least)[:, 0]
    means, end = np.empty(len(values)), len(values)
    while end:
        sizes = np.arange(least, min(2 * least - 1, end) + 1)
        size = sizes[np.argmin(costs[end - sizes] + spreads[sizes - least, end])]
        means[end - size: end] = values[end - size: end].mean()
        end -= size
    return means


def coarse_values(df: DataFrame, least: int = 5, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """``(id, released_value)`` for the finite ``stored_value`` of unique ids: the mean of a group of at least ``least``.

    The groups have the least total squared distance to their means that such groups allow.  They are runs of
    fewer than ``2 * least`` sorted values, as a longer run is never better than its halves.  The sorted values are
    cut into slices.  For each slice a task works out the cost between every place where its first group can
    begin and every place where the next slice's can.  From these few numbers a slice the driver finds the cheapest
    chain of places, and then each slice forms its groups.  With fewer than ``least`` values there are no rows.
    """
    if slice_rows < 2 * least:
        raise ValueError("a slice must hold two groups")
    finite = df.select("id", F.col("stored_value").cast("double").alias("value")).where("abs(value) < double('inf')")
    placed = dense_index(finite.withColumn("_all", F.lit(0)), ["_all"], ["value", "id"], idx_col="at").drop("_all").checkpoint(eager=True)
    n, scale = placed.agg(F.count("*"), F.max(F.abs("value"))).first()
    if n < least:
        return placed.where("false").select("id", F.col("value").alias("released_value"))
    scale, edge, last = 2.0 ** (math.frexp(scale)[1] - 1), 2 * least - 1, max(n // slice_rows, 1) - 1
    own = F.least(F.floor(F.col("at") / slice_rows), F.lit(last))
    # The first values of a slice may belong to the last group of the slice before.
    shared = (own > 0) & (F.col("at") - own * slice_rows < edge - 1)
    sliced = placed.withColumn("slice", F.explode(F.when(shared, F.array(own - 1, own)).otherwise(F.array(own))))

    def ordered(rows: pd.DataFrame) -> tuple[pd.DataFrame, int]:
        rows = rows.sort_values("at")
        return rows, int(rows["slice"].iloc[0])

    def exits(rows: int, number: int) -> np.ndarray:
        return np.array([rows]) if number == last else slice_rows + np.arange(edge)

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows, number = ordered(rows)
        entries = np.arange(edge if number else 1)
        costs = _cut_costs(rows["value"].to_numpy() / scale, entries, least)
        return pd.DataFrame({"slice": [number], "costs": [costs[exits(len(rows), number)].ravel()]})

    tables = {r["slice"]: np.array(r["costs"]) for r in sliced.groupBy("slice").applyInPandas(links, "slice bigint, costs array<double>").collect()}
    total, choices = np.zeros(1), []
    for number in range(last + 1):
        table = tables[number].reshape(-1, len(total)) + total
        choices.append(table.argmin(axis=1))
        total = table.min(axis=1)
    begins, place = [0] * (last + 2), 0
    for number in range(last, -1, -1):
        place = begins[number] = int(choices[number][place])
    bounds = df.sparkSession.createDataFrame([(i, begins[i], begins[i + 1]) for i in range(last + 1)], "slice bigint, begin int, next int")

    def groups(rows: pd.DataFrame) -> pd.DataFrame:
        rows, number = ordered(rows)
        end = len(rows) if number == last else slice_rows + int(rows["next"].iloc[0])
        rows = rows.iloc[int(rows["begin"].iloc[0]): end]
        return pd.DataFrame({"id": rows["id"], "released_value": group_means(rows["value"].to_numpy() / scale, least) * scale})

    return sliced.join(F.broadcast(bounds), "slice").groupBy("slice").applyInPandas(groups, "id bigint, released_value double")
