"""Loading the input tables of a data folder.

Analytical jobs read the event table the way a dashboard does: from storage, after one load.
The first job that needs a folder's events normalises its log batches into a stored event table
(partitioned by ``event_date``) in the session's scratch warehouse; later jobs in the same
session read that table, so each message is decoded once per session rather than once per
query, and every query gets column pruning and partition pruning on the stored Parquet.
Jobs whose work is the decoding itself use ``raw_events`` instead.
"""

from __future__ import annotations

import os
import threading

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenscope.operators.normalize import normalize_events
from tokenscope.schemas import EMPLOYEE, LIVE_RECORD, PREDICT_REQUEST
from tokenscope.session import scratch_dir
from tokenscope.sources.log_batches import read_log_batches
from tokenscope.sources.warehouse import current_commit, table_dir

_loaded: dict[tuple, str] = {}
_lock = threading.Lock()


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def log_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log_batches(spark, table_path(data_dir, "log_batches"))


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table derived lazily from the folder's log batches (every delivered copy kept)."""
    return normalize_events(log_batches(spark, data_dir))


def delivered(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """Number of a table's files, and a sum over their names, sizes and times; reads no content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(data_dir, name))
    state = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count(F.lit(1)), F.sum(state)).first())


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's event table, loaded into storage once per delivery and read from there.

    A new, changed or removed file among the log batches means a new load.

    The committed version folder is immutable, so later calls read it directly.
    """
    from tokenscope.plans.ingest import EVENTS, read_event_version, write_events

    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir), *delivered(spark, data_dir, "log_batches"))
    with _lock:
        version_path = _loaded.get(key)
        if version_path is not None:
            try:
                return read_event_version(spark, version_path)
            except AnalysisException:
                version_path = None
        warehouse = scratch_dir(spark, "warehouse")
        write_events(raw_events(spark, data_dir), warehouse)
        version_path = current_commit(spark, table_dir(warehouse, EVENTS)).path
        _loaded[key] = version_path
    return read_event_version(spark, version_path)


def employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(EMPLOYEE).parquet(table_path(data_dir, "employees"))


def live_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LIVE_RECORD).parquet(table_path(data_dir, "live_records"))


def predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PREDICT_REQUEST).parquet(table_path(data_dir, "predict_requests"))


def model_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "model_codes")).selectExpr(
        "CAST(model AS STRING) AS model", "CAST(model_code AS INT) AS model_code"
    )
