"""Features of the token model: prompt length and an ordinal model code.

The model code is the 0-based position of the record's exact model text among the distinct
non-null model texts of the training data, sorted by code point (case and spaces counting); a
null model is -1. The vocabulary is fitted once, saved with the model, and reused for scoring,
so training and serving always agree.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def training_set(events: DataFrame, limit: int | None = None) -> DataFrame:
    """The event table projected on ``prompt_length, model, total_tokens``; all rows by default.

    ``limit`` keeps the first rows by ``id`` (a reproducible sample size for quick experiments).
    Empty input is an error.
    """
    rows = events
    if limit is not None:
        rows = rows.orderBy("id").limit(limit)
    rows = rows.select("prompt_length", "model", "total_tokens")
    if rows.isEmpty():
        raise ValueError("no events to train on")
    return rows


def fit_model_vocabulary(df: DataFrame, column: str = "model") -> list[str]:
    """Distinct non-null values of ``column`` sorted by code point (one row per name is collected)."""
    rows = df.where(F.col(column).isNotNull()).select(column).distinct().collect()
    return sorted(r[0] for r in rows)


def model_indexer(labels: list[str], input_col: str = "model", output_col: str = "_model_index") -> StringIndexerModel:
    """A fitted indexer for ``labels``; nulls and unseen names get index ``len(labels)``."""
    return StringIndexerModel.from_labels(labels, inputCol=input_col, outputCol=output_col, handleInvalid="keep")


def vocabulary_table(spark, labels: list[str]) -> DataFrame:
    """(model, model_code) rows for a vocabulary; its size is known, so it may be broadcast."""
    return spark.createDataFrame([(m, i) for i, m in enumerate(labels)], "model string, model_code int")


def encode_model(df: DataFrame, labels: list[str], column: str = "model") -> Column:
    """The model code column for ``df`` given a vocabulary (-1 for null, null for unseen)."""
    indexed = F.when(F.col(column).isNull(), F.lit(-1))
    lookup = F.create_map(*[x for i, m in enumerate(labels) for x in (F.lit(m), F.lit(i))]) if labels else None
    if lookup is None:
        return indexed.otherwise(F.lit(None).cast("int")).cast("int")
    return indexed.otherwise(F.try_element_at(lookup, F.col(column))).cast("int")


def prompt_length_feature(df: DataFrame) -> Column:
    """The prompt-length feature: the ``prompt_length`` column (or, when the table has none, the
    character count of ``prompt``), read as a number, truncated to an integer, null as 0."""
    source = F.col("prompt_length") if "prompt_length" in df.columns else F.length("prompt")
    number = source.cast("string").try_cast("double")
    # Casting a double to bigint truncates toward zero; the guard keeps ANSI casts from failing.
    in_range = F.when(~F.isnan(number) & (F.abs(number) < 9.2e18), number)
    return F.coalesce(in_range.cast("bigint"), F.lit(0))


def featurize(live: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Live records -> ``user_id, ts, prompt_length`` (null as 0), ``model_code``, ``total_tokens``."""
    labels = fit_model_vocabulary(live) if labels is None else labels
    return live.select(
        "user_id",
        "ts",
        prompt_length_feature(live).alias("prompt_length"),
        encode_model(live, labels).alias("model_code"),
        "total_tokens",
    )


#: Copies of one record that a task writes in one go.
PORTION = 4096


def split_train_test(df: DataFrame, test_fraction: float = 0.2, seed: int = 42, column: str = "is_test") -> DataFrame:
    """Adds ``is_test``: of each group of identical rows, about the fraction goes to the test side.

    A seeded hash of the row's values decides the rounding, and so the side of a row without
    copies. Unlike ``randomSplit``, the result does not depend on partitioning or row order, so a
    rerun or a retried task gives the same split. Columns must be groupable (no maps).
    """
    if not 0.0 <= test_fraction <= 1.0:
        raise ValueError("test_fraction must be in [0, 1]")
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    unit = h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    tested = F.ceil(F.col("_copies") * test_fraction - unit)
    sides = F.array(F.struct(F.lit(True).alias("side"), tested.alias("n")),
                    F.struct(F.lit(False).alias("side"), (F.col("_copies") - tested).alias("n")))
    # A record repeated very often is handed out in portions, so that many tasks write its copies.
    counted = copies.select(*df.columns, F.explode(sides).alias("_s")).where("_s.n > 0")
    starts = F.sequence(F.lit(0).cast("long"), F.col("_s.n") - 1, F.lit(PORTION).cast("long"))
    portions = counted.select("*", F.explode(starts).alias("_start")).hint("rebalance")
    again = F.array_repeat(F.col("_s.side"), F.least(F.col("_s.n") - F.col("_start"), F.lit(PORTION)).cast("int"))
    return portions.select(*df.columns, F.explode(again).alias(column))


# Reference SQL (DuckDB dialect) over the live_records and events tables.
MODEL_VOCABULARY_SQL = """
SELECT model, CAST(row_number() OVER (ORDER BY model) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT model FROM live_records WHERE model IS NOT NULL)
"""

FEATURE_ROWS_SQL = f"""
WITH vocabulary AS ({MODEL_VOCABULARY_SQL})
SELECT l.user_id, l.ts, coalesce(l.prompt_length, 0) AS prompt_length,
       CASE WHEN l.model IS NULL THEN -1 ELSE v.code END AS model_code, l.total_tokens
FROM live_records l LEFT JOIN vocabulary v ON l.model = v.model
"""

TRAINING_SET_SQL = "SELECT prompt_length, model, total_tokens FROM events"
