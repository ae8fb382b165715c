"""Training, saving, loading and scoring the token-usage regression.

The saved artefact is a ``PipelineModel``: the fitted model vocabulary (a ``StringIndexerModel``
with labels in code-point order), a ``SQLTransformer`` deriving the numeric features, a
``VectorAssembler`` and the regressor. Fitting is distributed (tree statistics and normal
equations are aggregated across tasks); only the model and the vocabulary reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenscope.ml.features import fit_model_vocabulary, model_indexer, split_train_test, vocabulary_table

FEATURES = ["prompt_length_f", "model_code_f"]

_FEATURE_SQL = (
    "SELECT *, CAST(coalesce(prompt_length, 0) AS DOUBLE) AS prompt_length_f, "
    "CAST(CASE WHEN model IS NULL THEN -1 ELSE _model_index END AS DOUBLE) AS model_code_f, "
    "CAST(total_tokens AS DOUBLE) AS label FROM __THIS__"
)


def _feature_stages(labels: list[str]) -> list:
    return [
        model_indexer(labels),
        SQLTransformer(statement=_FEATURE_SQL),
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
    ]


def _least_squares(intercept: bool = True, prediction: str = "prediction") -> LinearRegression:
    return LinearRegression(
        featuresCol="features", labelCol="label", predictionCol=prediction, solver="normal", regParam=0.0,
        fitIntercept=intercept, standardization=False,
    )


def forest(num_trees: int = 50, seed: int = 42, max_depth: int = 10, max_bins: int = 4096) -> RandomForestRegressor:
    """Random forest over both features at every split (few features, so no subsampling).

    Many bins give fine split thresholds on prompt length: with coarse bins the last bin lumps
    the longest ordinary prompts together with rare prompts hundreds of times longer, and their
    predictions go far off. Split candidates come from a bounded sample, so the bin count does
    not grow the work with the data.
    """
    return RandomForestRegressor(
        featuresCol="features",
        labelCol="rest",
        predictionCol="correction",
        numTrees=num_trees,
        seed=seed,
        maxDepth=max_depth,
        maxBins=max_bins,
        minInstancesPerNode=1,
        featureSubsetStrategy="all",
        subsamplingRate=1.0,
    )


def fit_token_model(live: DataFrame, kind: str = "forest", labels: list[str] | None = None, **params) -> PipelineModel:
    """Fits the token model on ``live`` (columns ``prompt_length``, ``model``, ``total_tokens``).

    ``kind`` is ``forest`` or ``linear`` (ordinary least squares with an intercept). Empty input
    is an error.
    """
    if live.isEmpty():
        raise ValueError("cannot train the token model on empty input")
    labels = fit_model_vocabulary(live) if labels is None else labels
    if kind == "forest":
        # Tokens grow with the prompt, and trees cannot go beyond the lengths they saw: they learn what
        # a straight line leaves.
        estimators = [
            _least_squares(prediction="trend"),
            SQLTransformer(statement="SELECT *, label - trend AS rest FROM __THIS__"),
            forest(**params),
            SQLTransformer(statement="SELECT *, trend + correction AS prediction FROM __THIS__"),
        ]
    elif kind == "linear":
        estimators = [_least_squares(params.get("intercept", True))]
    else:
        raise ValueError(f"unknown model kind {kind!r}")
    return Pipeline(stages=[*_feature_stages(labels), *estimators]).fit(live)


def model_labels(model: PipelineModel) -> list[str]:
    """The model vocabulary saved with a token model."""
    indexer = next(s for s in model.stages if isinstance(s, StringIndexerModel))
    return list(indexer.labels)


def save_model(model: PipelineModel, path: str) -> None:
    model.write().save(path)


def load_model(path: str) -> PipelineModel:
    """Loads a saved token model; a missing model is an error."""
    return PipelineModel.load(path)


def predict(model: PipelineModel, live: DataFrame) -> DataFrame:
    """``live`` with a ``prediction`` column (the model's own encoding of ``model``)."""
    scored = model.transform(live)
    return scored.select(*live.columns, "prediction")


def score_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Scores requests (``request_id, prompt_length, model, model_code``).

    The code is the request's ``model_code`` when given, else the saved code of its exact model
    name (null when unknown), else 0 when no model is named. Rows without a length or a code
    are not scored (``scored`` false, null prediction). The vocabulary is a small table of known
    size, joined by broadcast.
    """
    spark = requests.sparkSession
    vocabulary = F.broadcast(vocabulary_table(spark, model_labels(model)).withColumnRenamed("model_code", "_code"))
    joined = requests.join(vocabulary, "model", "left")
    code = (
        F.when(F.col("model_code").isNotNull(), F.col("model_code"))
        .when(F.col("model").isNotNull(), F.col("_code"))
        .otherwise(F.lit(0))
        .cast("int")
    )
    staged = joined.select("request_id", "prompt_length", code.alias("model_code"))
    scored_flag = F.col("prompt_length").isNotNull() & F.col("model_code").isNotNull()
    features = staged.withColumn("scored", scored_flag).select(
        "*",
        F.col("prompt_length").cast("double").alias("prompt_length_f"),
        F.col("model_code").cast("double").alias("model_code_f"),
        F.lit(None).cast("double").alias("label"),
    )
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    predicted = assembler.transform(features)
    for stage in model.stages[len(_feature_stages([])):]:
        predicted = stage.transform(predicted)
    return predicted.select(
        "request_id",
        "model_code",
        "scored",
        F.when(F.col("scored"), F.col("prediction")).alias("prediction"),
    )


def r2_score(scored: DataFrame, label: str = "total_tokens", prediction: str = "prediction") -> DataFrame:
    """One row: ``r2`` = 1 - SSres / SStot (null when SStot is 0) and ``rows``.

    One aggregation: SStot is the population variance times the row count.
    """
    y = F.col(label).cast("double")
    stats = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((y - F.col(prediction)) ** 2).alias("_ss_res"),
        F.var_pop(y).alias("_var"),
    )
    ss_tot = F.col("_var") * F.col("rows")
    return stats.select(F.when(ss_tot > 0, 1 - F.col("_ss_res") / ss_tot).alias("r2"), "rows")


def linear_coefficients(model: PipelineModel, rows: int) -> tuple[float, float, float, int]:
    lr = model.stages[-1]
    coef = lr.coefficients.toArray()
    return float(lr.intercept), float(coef[0]), float(coef[1]), rows


def forest_on_split(live: DataFrame, test_fraction: float = 0.2, seed: int = 42, **params) -> DataFrame:
    """Fits the forest on the training side and predicts the held-out side."""
    labels = fit_model_vocabulary(live)
    split = split_train_test(live, test_fraction, seed)
    train = split.where(~F.col("is_test")).drop("is_test")
    test = split.where(F.col("is_test")).drop("is_test")
    model = fit_token_model(train, "forest", labels=labels, **params)
    return predict(model, test)


# Reference SQL (DuckDB dialect) for the least-squares fit: the closed form over population
# variances and covariances of the two features (prompt length with null as 0, model code).
_LINEAR_FIT_CTES = """
vocabulary AS (
    SELECT model, row_number() OVER (ORDER BY model) - 1 AS code
    FROM (SELECT DISTINCT model FROM live_records WHERE model IS NOT NULL)
), rows AS (
    SELECT CAST(coalesce(l.prompt_length, 0) AS DOUBLE) AS x1,
           CAST(CASE WHEN l.model IS NULL THEN -1 ELSE v.code END AS DOUBLE) AS x2,
           CAST(l.total_tokens AS DOUBLE) AS y, l.total_tokens
    FROM live_records l LEFT JOIN vocabulary v ON l.model = v.model
), moments AS (
    SELECT count(*) AS n, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my,
           var_pop(x1) AS v11, var_pop(x2) AS v22, covar_pop(x1, x2) AS c12,
           covar_pop(x1, y) AS c1y, covar_pop(x2, y) AS c2y, var_pop(y) AS vy
    FROM rows
), coefficients AS (
    SELECT *,
           CASE WHEN v11 = 0 THEN 0 WHEN v22 = 0 THEN c1y / v11
                ELSE (c1y * v22 - c2y * c12) / (v11 * v22 - c12 * c12) END AS b1,
           CASE WHEN v22 = 0 THEN 0 WHEN v11 = 0 THEN c2y / v22
                ELSE (c2y * v11 - c1y * c12) / (v11 * v22 - c12 * c12) END AS b2
    FROM moments
), fitted AS (
    SELECT *, my - b1 * m1 - b2 * m2 AS b0 FROM coefficients
), predictions AS (
    SELECT r.total_tokens, r.y, f.b0 + f.b1 * r.x1 + f.b2 * r.x2 AS prediction FROM rows r, fitted f
)
"""

LINEAR_FIT_SQL = f"""
WITH {_LINEAR_FIT_CTES}
SELECT b0 AS intercept, b1 AS coef_prompt_length, b2 AS coef_model_code, CAST(n AS BIGINT) AS rows FROM fitted
"""

LINEAR_R2_SQL = f"""
WITH {_LINEAR_FIT_CTES}
SELECT CASE WHEN vy * n > 0 THEN 1 - (SELECT sum((y - prediction) ^ 2) FROM predictions) / (vy * n) END AS r2,
       CAST(n AS BIGINT) AS rows
FROM fitted
"""

PREDICTED_VS_ACTUAL_SQL = f"""
WITH {_LINEAR_FIT_CTES}
SELECT total_tokens AS actual, prediction AS predicted,
       (SELECT max(greatest(y, prediction)) FROM predictions) AS axis_max
FROM predictions
"""
