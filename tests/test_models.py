"""Classifier checks against closed forms and persistence round trips."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from clickwise.operators import classifiers as K


def test_weighted_logistic_matches_group_log_odds(spark):
    # One binary feature: each group's fitted log-odds is ln(positive weight / negative weight).
    rows = ([(1, 1.0, 1.0)] * 30 + [(0, 1.0, 1.0)] * 70 + [(1, 0.0, 1.0)] * 10 + [(0, 0.0, 1.0)] * 90)
    df = spark.createDataFrame([(y, Vectors.dense([x]), w) for y, x, w in rows],
                               ["label", "features", "classWeightCol"])
    model = K.fit_logistic(df)
    assert model.intercept == pytest.approx(math.log(10 / 90), abs=1e-3)
    assert model.intercept + model.coefficients[0] == pytest.approx(math.log(30 / 70), abs=1e-3)


def _separable(spark):
    rows = [(i % 2, Vectors.dense([float(i % 2), float((i * 7) % 5)])) for i in range(200)]
    return spark.createDataFrame(rows, ["label", "features"])


@pytest.mark.parametrize("family", ["forest", "perceptron", "bayes"])
def test_families_learn_a_label_equal_to_a_feature(spark, family):
    df = _separable(spark)
    model = K.fit_forest(df, max_bins=32) if family == "forest" else (
        K.fit_perceptron(df) if family == "perceptron" else K.fit_bayes(df, thresholds=(1.0, 1.0)))
    scored = K.scores(model, df)
    assert scored.where(F.col("prediction") != F.col("label")).count() == 0


@pytest.mark.parametrize("family", ["logistic", "forest", "bayes", "perceptron"])
def test_reloaded_models_score_identically(spark, family, out_dir):
    df = _separable(spark).withColumn("classWeightCol", F.lit(1.0))
    model = {"logistic": lambda: K.fit_logistic(df),
             "forest": lambda: K.fit_forest(df, max_bins=32, num_trees=5),
             "bayes": lambda: K.fit_bayes(df),
             "perceptron": lambda: K.fit_perceptron(df, max_iter=20)}[family]()
    K.save_model(model, out_dir + "/m")
    again = K.load_model(family, out_dir + "/m")
    a = [(r["prediction"], r["probability"]) for r in K.scores(model, df).collect()]
    b = [(r["prediction"], r["probability"]) for r in K.scores(again, df).collect()]
    assert a == b
