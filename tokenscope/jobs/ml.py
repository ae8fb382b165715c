"""Model jobs over a data folder: the token model learns ``total_tokens`` from live records."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenscope.jobs import inputs
from tokenscope.ml import features, token_model
from tokenscope.ml.encoding_check import serving_code_mismatch as mismatch
from tokenscope.session import scratch_dir


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table projected on the training columns; empty input is an error."""
    return features.training_set(inputs.events(spark, data_dir))


def featurize_token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.featurize(inputs.live_records(spark, data_dir))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.split_train_test(inputs.live_records(spark, data_dir))


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    predicted = token_model.forest_on_split(inputs.live_records(spark, data_dir))
    return predicted.select("user_id", "ts", "total_tokens", "prediction")


def _linear(spark: SparkSession, data_dir: str):
    live = inputs.live_records(spark, data_dir)
    return live, token_model.fit_token_model(live, "linear")


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and coefficients of the least-squares token model, and the rows fitted."""
    _, model = _linear(spark, data_dir)
    lr = model.stages[-1]
    row = token_model.linear_coefficients(model, int(lr.summary.numInstances))
    return spark.createDataFrame([row], "intercept double, coef_prompt_length double, coef_model_code double, rows bigint")


def r2_score(spark: SparkSession, data_dir: str) -> DataFrame:
    live, model = _linear(spark, data_dir)
    return token_model.r2_score(token_model.predict(model, live))


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted tokens per record with the largest of either as a shared axis limit."""
    live, model = _linear(spark, data_dir)
    pairs = token_model.predict(model, live).select(
        F.col("total_tokens").alias("actual"), F.col("prediction").alias("predicted")
    )
    limit = pairs.agg(F.max(F.greatest(F.col("actual").cast("double"), F.col("predicted"))).alias("axis_max"))
    return pairs.crossJoin(F.broadcast(limit))


_saved_models: dict[tuple, str] = {}


def _trained_model_path(spark: SparkSession, data_dir: str) -> str:
    """Path of the forest saved for the folder's live records as they are now.

    It is trained when this session has saved none for them. A saved model that is gone is an error for
    whoever loads it, and is not trained again.
    """
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir), *inputs.delivered(spark, data_dir, "live_records"))
    if key not in _saved_models:
        path = scratch_dir(spark, "token-model")
        token_model.save_model(token_model.fit_token_model(inputs.live_records(spark, data_dir), "forest"), path)
        _saved_models[key] = path
    return _saved_models[key]


def train_token_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains and saves the forest, reloads it, and scores every live record with the reloaded model."""
    model = token_model.load_model(_trained_model_path(spark, data_dir))
    live = inputs.live_records(spark, data_dir)
    return token_model.predict(model, live).select(
        "user_id", "ts", "prompt_length", "model", "total_tokens", "prediction"
    )


def score_prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the prediction requests with the saved token model."""
    model = token_model.load_model(_trained_model_path(spark, data_dir))
    return token_model.score_requests(model, inputs.predict_requests(spark, data_dir))


def serving_code_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = features.fit_model_vocabulary(inputs.live_records(spark, data_dir))
    return mismatch(inputs.model_codes(spark, data_dir), labels)
