"""Reading the input tables and keeping intermediate results where every executor finds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tokenscope.session import scratch_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet input table of ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps read the files instead of repeating the work, also after an executor is lost.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
