"""Loading the named tables of a data folder with their fixed schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from snaplink.sources.components import read_changes, read_components, read_settings


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_components(spark, table_path(data_dir, "baseline_snapshot"))


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_components(spark, table_path(data_dir, "current_snapshot"))


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_changes(spark, table_path(data_dir, "topology_changes"))


def settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_settings(spark, table_path(data_dir, "audit_settings"))
