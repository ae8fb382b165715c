"""Stored tables with safe replacement.

Plain Parquet has no atomic overwrite, so a table is a folder of immutable versions plus an
append-only commit log::

    <table>/version=<id>/...        one complete copy of the table, possibly partitioned inside
    <table>/_commits/part-*.json     one line per committed version (never rewritten)

A writer fills a fresh version folder and only then appends its commit line, so readers see
either the old version or the new one, never a half-written table. A failed write leaves an
uncommitted folder that no reader looks at. Nothing is deleted: old versions stay until the
operator removes them.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("committed_ms", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("note", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Commit:
    version: str
    path: str
    rows: int | None
    note: str | None


def table_dir(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def _commits_dir(table: str) -> str:
    return f"{table}/_commits"


def read_commits(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.schema(_COMMIT).json(_commits_dir(table))
    except AnalysisException:
        return None


def current_commit(spark: SparkSession, table: str) -> Commit | None:
    """The latest committed version of ``table``, or ``None`` when nothing was committed."""
    commits = read_commits(spark, table)
    if commits is None:
        return None
    latest = commits.orderBy(F.desc("committed_ms"), F.desc("version")).limit(1).collect()
    if not latest:
        return None
    row = latest[0]
    return Commit(row["version"], f"{table}/version={row['version']}", row["rows"], row["note"])


def new_version_id() -> str:
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, table: str, version: str, rows: int | None, note: str | None = None) -> None:
    """Appends one commit line; the version becomes current for every later reader."""
    line = spark.createDataFrame([(version, int(time.time() * 1000), rows, note)], _COMMIT)
    line.coalesce(1).write.mode("append").json(_commits_dir(table))


def write_version(df: DataFrame, table: str, partition_by: list[str] | None = None,
                  sort_within: list[str] | None = None) -> tuple[str, int]:
    """Writes ``df`` as a new, uncommitted version; returns its id and the rows written.

    The row count comes from an ``Observation`` on the same write, not a second pass.
    """
    version = new_version_id()
    observation = Observation(f"rows_{version.replace('-', '_')}")
    observed = _laid_out(df.observe(observation, F.count(F.lit(1)).alias("rows")), partition_by, sort_within)
    writer = observed.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table}/version={version}")
    return version, int(observation.get["rows"])


def cluster_rows(df: DataFrame, partition_by: list[str], sort_within: list[str] | None = None) -> DataFrame:
    """Groups rows by the partition columns and sorts them inside each task, ready for a write.

    ``rebalance`` hash-partitions by the partition columns and lets adaptive execution split an
    oversized partition (a very busy day) across tasks and merge small ones, without the extra
    sampling pass a range partitioning would cost. Sorting inside each file makes the Parquet
    min/max statistics of the sort columns selective.
    """
    return df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by, *(sort_within or []))


def _laid_out(df: DataFrame, partition_by: list[str] | None, sort_within: list[str] | None) -> DataFrame:
    """Partitioned tables get ``cluster_rows``; others a plain ``rebalance`` so that adaptive
    execution sizes the output files instead of writing one small file per shuffle partition."""
    return cluster_rows(df, partition_by, sort_within) if partition_by else df.hint("rebalance")


def replace_table(df: DataFrame, table: str, partition_by: list[str] | None = None,
                  sort_within: list[str] | None = None, note: str | None = None) -> int:
    """Writes ``df`` as the new current version of ``table`` and returns the rows written."""
    version, rows = write_version(df, table, partition_by, sort_within)
    commit(df.sparkSession, table, version, rows, note)
    return rows


def load_table(spark: SparkSession, table: str, schema: T.StructType | None = None) -> DataFrame:
    """Scans the current version of ``table``; a missing table reads as empty (typed by ``schema``)."""
    current = current_commit(spark, table)
    if current is None:
        if schema is None:
            raise FileNotFoundError(f"no committed version of {table}")
        return spark.createDataFrame([], schema)
    return read_version(spark, current.path, schema)


def read_version(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scans one committed version folder; a version with no rows reads as empty (typed by ``schema``)."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        if schema is None or current_rows(spark, path) != 0:
            raise
        return spark.createDataFrame([], schema)


def current_rows(spark: SparkSession, version_path: str) -> int | None:
    """Rows recorded for the version at ``version_path`` in its table's commit log."""
    table, _, name = version_path.rstrip("/").rpartition("/version=")
    commits = read_commits(spark, table)
    if commits is None:
        return None
    row = commits.where(F.col("version") == name).select("rows").first()
    return None if row is None else row["rows"]


def append_aligned(df: DataFrame, spark_table: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Appends ``df`` to the stored table at ``path`` under that table's schema.

    Columns are matched by name: columns the table has and ``df`` lacks become typed nulls,
    columns only ``df`` has are dropped, and the table's column order is kept. Returns the rows
    appended (counted on the same write).
    """
    target = spark_table.schema
    have = set(df.columns)
    aligned = df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in target.fields
        ]
    )
    observation = Observation(f"appended_{uuid.uuid4().hex[:8]}")
    observed = _laid_out(aligned.observe(observation, F.count(F.lit(1)).alias("rows")), partition_by, None)
    writer = observed.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(observation.get["rows"])
