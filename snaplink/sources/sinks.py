"""Small outputs: the two-line audit summary, versioned result tables and atomic snapshot swaps.

These write through the Hadoop file system of the session, so the same code
works on a local folder, HDFS or an object store.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS_LABEL = "Successful attacks"
FAILURE_LABEL = "Unsuccessful attacks"


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def write_text_file(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Write ``text`` as one file at ``path``; any failure to write, or an existing file, raises."""
    fs, p = _fs(spark, path)
    out = fs.create(p, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    jvm = spark._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        reader.close()


def summary_lines(confirmed: int, unconfirmed: int, success_label: str = SUCCESS_LABEL,
                  failure_label: str = FAILURE_LABEL) -> list[str]:
    return [f"{success_label}: {int(confirmed)}", f"{failure_label}: {int(unconfirmed)}"]


def write_summary(
    spark: SparkSession,
    counts: DataFrame,
    path: str,
    success_label: str = SUCCESS_LABEL,
    failure_label: str = FAILURE_LABEL,
) -> DataFrame:
    """Write the audit's two counts (a one-row ``(confirmed, unconfirmed)`` frame) as a
    two-line text file at ``path`` and return its lines as ``(line_no, line)``.

    Only the two counts reach the driver.  A path that cannot be written raises.
    """
    row = counts.select("confirmed", "unconfirmed").first()
    lines = summary_lines(row["confirmed"] or 0, row["unconfirmed"] or 0, success_label, failure_label)
    write_text_file(spark, path, "\n".join(lines) + "\n", overwrite=False)
    back = read_text_file(spark, path).split("\n")
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(back) if line], "line_no int, line string")


def _versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Committed version folders of a table, oldest first."""
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    names = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v-") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            names.append(name)
    return sorted(names)


def _new_version() -> str:
    return f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def has_version(spark: SparkSession, table_dir: str) -> bool:
    """Whether a versioned table has a committed version."""
    return bool(_versions(spark, table_dir))


def current_version(spark: SparkSession, table_dir: str) -> str:
    """The folder of the newest committed version."""
    versions = _versions(spark, table_dir)
    if not versions:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return f"{table_dir}/{versions[-1]}"


def read_versioned(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest committed version of a table written by :func:`upsert_by_key` or :func:`replace_table`."""
    return spark.read.parquet(current_version(spark, table_dir))


def upsert_by_key(spark: SparkSession, updates: DataFrame, table_dir: str, key: str) -> DataFrame:
    """Upsert ``updates`` into a versioned Parquet table keyed by ``key``.

    Each write adds a new version folder holding the old rows whose key is
    not updated plus the updates.  A version becomes visible only when its
    write has committed, and readers take the newest committed one, so they
    see the old or the new table; a rerun with the same updates leaves the
    same rows.  Old versions are kept.
    """
    old = read_versioned(spark, table_dir) if has_version(spark, table_dir) else None
    merged = updates if old is None else old.join(updates.select(key), key, "left_anti").unionByName(updates)
    path = f"{table_dir}/{_new_version()}"
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def replace_table(spark: SparkSession, df: DataFrame, table_dir: str) -> DataFrame:
    """Write ``df`` as a new version of ``table_dir``; readers switch to it once it has committed."""
    path = f"{table_dir}/{_new_version()}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
