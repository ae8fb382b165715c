"""Token model: encoding, split, least squares against a closed form, forest quality, scoring."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tokenscope.jobs import inputs
from tokenscope.ml import features, token_model
from tokenscope.ml.encoding_check import serving_code_mismatch


@pytest.fixture(scope="module")
def live(spark, sf001):
    return inputs.live_records(spark, sf001)


def test_model_codes_follow_code_point_order(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("B",), (" a",)], "model string")
    labels = features.fit_model_vocabulary(df)
    assert labels == [" a", "B", "a", "b"]
    codes = df.select(features.encode_model(df, labels).alias("c")).collect()
    assert [r["c"] for r in codes] == [3, 2, -1, 1, 0]


def test_split_is_seeded_partition_independent_and_near_one_fifth(live):
    one = features.split_train_test(live.repartition(1))
    many = features.split_train_test(live.repartition(7))
    key = ["user_id", "ts", "prompt", "total_tokens"]
    a = sorted(tuple(r) for r in one.select(*key, "is_test").collect())
    b = sorted(tuple(r) for r in many.select(*key, "is_test").collect())
    assert a == b
    share = one.agg(F.avg(F.col("is_test").cast("double"))).first()[0]
    assert 0.1 < share < 0.3
    assert one.count() == live.count()


def test_split_divides_the_copies_of_a_repeated_record(spark):
    rows = spark.range(2000).select(F.when(F.col("id") < 1000, F.col("id")).otherwise(-1).alias("k"), F.lit(None).alias("x"))
    split = features.split_train_test(rows)
    assert split.groupBy("k", "x").count().exceptAll(rows.groupBy("k", "x").count()).count() == 0
    assert split.count() == 2000
    assert split.where("k = -1 and is_test").count() in (200, 199)
    assert 0.17 < split.where("is_test").count() / 2000 < 0.23


def test_least_squares_matches_closed_form(live):
    model = token_model.fit_token_model(live, "linear")
    pdf = features.featurize(live).toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf["prompt_length"].astype(float), pdf["model_code"].astype(float)])
    beta, *_ = np.linalg.lstsq(x, pdf["total_tokens"].astype(float).to_numpy(), rcond=None)
    lr = model.stages[-1]
    assert lr.intercept == pytest.approx(beta[0], rel=1e-6, abs=1e-6)
    assert list(lr.coefficients) == pytest.approx(list(beta[1:]), rel=1e-6, abs=1e-9)
    r2 = token_model.r2_score(token_model.predict(model, live)).first()
    pred = x @ beta
    y = pdf["total_tokens"].astype(float).to_numpy()
    assert r2["r2"] == pytest.approx(1 - ((y - pred) ** 2).sum() / ((y - y.mean()) ** 2).sum(), rel=1e-6)
    assert r2["rows"] == len(pdf)


def test_constant_feature_gets_zero_coefficient(spark):
    df = spark.createDataFrame([(i, "m", 3 * i + 1) for i in range(1, 30)], "prompt_length long, model string, total_tokens long")
    lr = token_model.fit_token_model(df, "linear").stages[-1]
    assert lr.coefficients[1] == 0
    assert lr.coefficients[0] == pytest.approx(3.0)


def test_forest_beats_the_mean_on_held_out_rows(live):
    found = []
    for seed in (42, 1, 7, 99):
        scored = token_model.forest_on_split(live, seed=seed)
        assert scored.where(F.isnan("prediction") | F.col("prediction").isNull()).count() == 0
        found.append(token_model.r2_score(scored).first()["r2"])
    assert found[0] >= 0.8 and sum(found) / len(found) >= 0.8


def test_saved_and_reloaded_model_agree_and_score_requests(spark, sf001, live, scratch):
    model = token_model.fit_token_model(live, "forest")
    token_model.save_model(model, f"{scratch}/model")
    again = token_model.load_model(f"{scratch}/model")
    a = token_model.predict(model, live).select("prediction").collect()
    b = token_model.predict(again, live).select("prediction").collect()
    assert a == b
    assert token_model.model_labels(again) == features.fit_model_vocabulary(live)
    labels = token_model.model_labels(again)
    requests = spark.createDataFrame(
        [(1, 10, labels[0], 2), (2, 10, labels[1], None), (3, 10, None, None), (4, 10, "nope", None), (5, None, None, 1)],
        "request_id long, prompt_length long, model string, model_code int",
    )
    got = {r["request_id"]: r for r in token_model.score_requests(again, requests).collect()}
    assert got[1]["model_code"] == 2 and got[1]["scored"]
    assert got[2]["model_code"] == 1 and got[2]["scored"]
    assert got[3]["model_code"] == 0 and got[3]["scored"]
    assert got[4]["model_code"] is None and not got[4]["scored"] and got[4]["prediction"] is None
    assert not got[5]["scored"] and got[5]["prediction"] is None


def test_missing_model_is_an_error(scratch):
    with pytest.raises(Exception):
        token_model.load_model(f"{scratch}/none")


def test_empty_training_input_is_an_error(spark):
    empty = spark.createDataFrame([], "prompt_length long, model string, total_tokens long")
    with pytest.raises(ValueError):
        token_model.fit_token_model(empty)


def test_serving_code_mismatch(spark):
    codes = spark.createDataFrame([("a", 1), ("b", 0), ("z", 2)], "model string, model_code int")
    got = {r["model"]: tuple(r)[1:] for r in serving_code_mismatch(codes, ["a", "b", "c"]).collect()}
    assert got == {"a": (1, 0, False), "b": (0, 1, False), "c": (None, 2, False), "z": (2, None, False)}
    same = {r["model"]: r["agrees"] for r in serving_code_mismatch(codes, ["b", "a"]).collect()}
    assert same["a"] and same["b"]


def test_prompt_length_feature(spark):
    df = spark.createDataFrame([("1.5",), ("-2.7",), (None,), ("abc",), ("7",)], "prompt_length string")
    got = [r[0] for r in df.select(features.prompt_length_feature(df)).collect()]
    assert got == [1, -2, 0, 0, 7]
    # Prompts made up for the test; without a length column the prompt's characters are counted.
    prompts = spark.createDataFrame([("héllo",), (None,)], "prompt string")
    assert [r[0] for r in prompts.select(features.prompt_length_feature(prompts)).collect()] == [5, 0]


def test_a_lost_model_is_an_error(spark, sf0001, monkeypatch, scratch):
    from tokenscope.jobs import inputs, ml

    key = (spark.sparkContext.applicationId, sf0001, *inputs.delivered(spark, sf0001, "live_records"))
    monkeypatch.setitem(ml._saved_models, key, f"{scratch}/gone")
    with pytest.raises(Exception, match="gone"):
        ml.score_prediction_requests(spark, sf0001)
