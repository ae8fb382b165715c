"""Raw deliveries of the log-shipping service.

Each delivery is one batch: metadata plus an array of events whose ``message`` is JSON text. They
arrive as JSON lines or, once landed, as Parquet; both are read with the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tokenscope.schemas import LOG_BATCH

CORRUPT_COLUMN = "_corrupt_record"


def read_log_batches(spark: SparkSession, path: str, fmt: str = "parquet", strict: bool = True) -> DataFrame:
    """Scans log batches at ``path`` with the declared schema.

    ``fmt`` is ``"parquet"`` or ``"json"`` (one batch per line). For JSON, a malformed line fails
    the scan when ``strict``; otherwise it is kept with its text in ``_corrupt_record`` and no
    events. Blank lines are skipped.
    """
    if fmt == "parquet":
        return spark.read.schema(LOG_BATCH).parquet(path)
    if fmt != "json":
        raise ValueError(f"unknown log batch format {fmt!r}")
    reader = spark.read.option("allowSingleQuotes", "false")
    if strict:
        return reader.schema(LOG_BATCH).option("mode", "FAILFAST").json(path)
    schema = T.StructType([*LOG_BATCH.fields, T.StructField(CORRUPT_COLUMN, T.StringType())])
    return (
        reader.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .json(path)
    )


def write_log_batches(batches: DataFrame, path: str) -> None:
    """Writes batches as gzipped UTF-8 JSON lines that ``read_log_batches(fmt="json")`` reads back.

    Null fields are written as JSON null rather than left out, so every line has the full layout.
    """
    cols = [c for c in (f.name for f in LOG_BATCH.fields) if c in batches.columns]
    (
        batches.select(*cols)
        .write.mode("errorifexists")
        .option("ignoreNullFields", "false")
        .option("encoding", "UTF-8")
        .option("compression", "gzip")
        .json(path)
    )
