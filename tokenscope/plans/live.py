"""Queries over the flat live feed of prompt records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenscope.functions.coerce import bounded_sum
from tokenscope.functions.text import normalized_model


def live_token_rate_by_model(live: DataFrame) -> DataFrame:
    """Records and tokens per prompt character for each normalised model.

    Rows need a prompt length and a model; the rate is null when the lengths sum to 0.
    """
    rows = live.select(normalized_model(F.col("model")).alias("model"), "prompt_length", "total_tokens").where(
        F.col("prompt_length").isNotNull() & F.col("model").isNotNull()
    )
    sums = rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("records"),
        bounded_sum("total_tokens").alias("_tokens"),
        bounded_sum("prompt_length").alias("_chars"),
    )
    rate = F.when(F.col("_chars") != 0, F.col("_tokens") / F.col("_chars"))
    return sums.select("model", "records", rate.cast("double").alias("tokens_per_char")).orderBy("model")


LIVE_TOKEN_RATE_BY_MODEL_SQL = """
SELECT model, count(*) AS records,
       CASE WHEN sum(prompt_length) <> 0 THEN CAST(sum(total_tokens) AS DOUBLE) / sum(prompt_length) END AS tokens_per_char
FROM (SELECT CASE WHEN lower(trim(model, ' ')) <> '' THEN lower(trim(model, ' ')) END AS model, prompt_length, total_tokens
      FROM live_records)
WHERE prompt_length IS NOT NULL AND model IS NOT NULL GROUP BY 1 ORDER BY 1
"""

LIVE_MODEL_USAGE_SQL = """
SELECT model, count(*) AS records, CAST(sum(total_tokens) AS BIGINT) AS total_tokens
FROM (SELECT CASE WHEN lower(trim(model, ' ')) <> '' THEN lower(trim(model, ' ')) END AS model, total_tokens
      FROM live_records)
WHERE model IS NOT NULL GROUP BY 1
"""

LIVE_TOKENS_PER_MINUTE_SQL = """
SELECT user_id, make_timestamp((ts // 60000) * 60000 * 1000) AS minute_start, count(*) AS records,
       CAST(sum(total_tokens) AS BIGINT) AS total_tokens
FROM live_records GROUP BY 1, 2
"""
