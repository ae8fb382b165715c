"""Comparing a fixed serving code map with the fitted model vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenscope.ml.features import vocabulary_table


def serving_code_mismatch(model_codes: DataFrame, labels: list[str]) -> DataFrame:
    """One row per model text in either map: serving code, fitted code and whether they agree."""
    fitted = vocabulary_table(model_codes.sparkSession, labels).withColumnRenamed("model_code", "fitted_code")
    serving = model_codes.where(F.col("model").isNotNull()).select(
        "model", F.col("model_code").cast("int").alias("serving_code")
    )
    joined = serving.join(F.broadcast(fitted), "model", "full_outer")
    agrees = F.coalesce(F.col("serving_code") == F.col("fitted_code"), F.lit(False))
    return joined.select("model", "serving_code", "fitted_code", agrees.alias("agrees")).orderBy("model")


# Reference SQL (DuckDB dialect) over the model_codes and live_records tables.
SERVING_CODE_MISMATCH_SQL = """
WITH fitted AS (
    SELECT model, CAST(row_number() OVER (ORDER BY model) - 1 AS INTEGER) AS fitted_code
    FROM (SELECT DISTINCT model FROM live_records WHERE model IS NOT NULL)
), serving AS (
    SELECT model, CAST(model_code AS INTEGER) AS serving_code FROM model_codes WHERE model IS NOT NULL
)
SELECT coalesce(s.model, f.model) AS model, s.serving_code, f.fitted_code,
       coalesce(s.serving_code = f.fitted_code, false) AS agrees
FROM serving s FULL OUTER JOIN fitted f ON s.model = f.model
"""
