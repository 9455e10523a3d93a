"""Reading landed lines strictly, writing CSV unchanged, and saving models whole or not at all."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from clickwise.functions.taxonomy import interest_slots
from clickwise.operators import classifiers as K
from clickwise.operators.cleaning import clean_impressions
from clickwise.operators.features import FeatureEncoder
from clickwise.plans.features import prepare_features
from clickwise.schema import IMPRESSION_SCHEMA

GOOD = ['{"impid":"a"}', '{"type":1,"bidfloor":2,"id":4} ', '{"impid":" A ","size":[1,null]}']
# Deliberately broken lines, made up for this test.
BAD = ['{"impid":"a"} junk', '{"impid":"a"} {"impid":"b"}', '{"impid":"a"}}', "{'impid':'a'}", '{"impid":"a"}]',
       '{"impid":"a","bidfloor":NaN}', '{"impid":"a","bidfloor":"NaN"}', '{"impid":"a","bidfloor":1e999}', "  ", "3",
       "null", '[{"impid":"a"}]', '{"impid":"a"} ,"x":1', '{"impid":"a"},{"impid":"b"}', '{"a":', '{"x":1},"y":{"r":2}']


def _impressions(spark, rows):
    base = {f.name: None for f in IMPRESSION_SCHEMA.fields} | {"timestamp": 1}
    return spark.createDataFrame([tuple((base | r).values()) for r in rows], IMPRESSION_SCHEMA)


def test_encoder_with_an_all_null_category_reloads(spark, out_dir):
    clean = clean_impressions(_impressions(spark, [{"impid": "a", "label": True, "os": "ios"}, {"impid": "b", "label": False}]))
    encoder = FeatureEncoder.fit(clean)
    encoder.save(out_dir + "/encoder")
    again = FeatureEncoder.load(spark, out_dir + "/encoder")
    rows = lambda e: {tuple(r) for r in e.dictionaries.entries().collect()}
    assert rows(again) == rows(encoder) and ("city", None, 0.0) in rows(again)
    assert again.transform(clean).count() == 2


def test_feature_vector_slots_by_value(spark):
    rows = [{"impid": "a", "interests": "IAB17-12", "label": True, "appOrSite": "app", "os": "ios", "bidfloor": 1.5,
             "size": [320, 50], "type": "CLICK"},
            {"impid": "b", "interests": "IAB2-8,IAB9", "label": False, "appOrSite": "site", "size": [1024, 768], "type": "0"}]
    got = {r["impid"]: r["features"].toArray() for r in prepare_features(_impressions(spark, rows)).table.collect()}
    assert {len(v) for v in got.values()} == {402}
    # Slots 391-400: appOrSite, exchange, publisher, network, city, media, os, size0, size1, type; 401: bid floor.
    assert {i: v for i, v in enumerate(got["a"]) if v} == {
        **dict.fromkeys((0, 241, 242, 253), 1.0), 398: 1.0, 400: 1.0, 401: 1.5}
    assert {i: v for i, v in enumerate(got["b"]) if v} == {
        **dict.fromkeys((8, 16, 53, 83, 148), 1.0), 391: 1.0, 397: 1.0, 399: 1.0}


def test_interest_text_with_a_very_long_run(spark):
    text = "IAB17-12" + "1" * 100_000
    assert spark.range(1).select(interest_slots(F.lit(text))).first()[0] == [0, 241, 242, 253]


def test_forest_trains_on_two_classes_and_bounded_rows(spark):
    table = spark.createDataFrame([(i % 2, Vectors.dense([float(i % 2), float(i % 5)])) for i in range(400)], ["label", "features"])
    model = K.fit_forest(table, max_bins=32, num_trees=5, max_rows=100, index_features=True)
    forest = next(s for s in model.stages if hasattr(s, "getNumTrees"))
    assert forest.numClasses == 2
    assert K.scores(model, table).where("prediction <> label").count() == 0


def test_click_probability_is_the_sigmoid_of_the_coefficients(spark):
    rows = [(y, Vectors.dense([x]), w) for y, x, w in [(1, 1.0, 3.0), (0, 1.0, 7.0), (1, 0.0, 1.0), (0, 0.0, 9.0)]]
    table = spark.createDataFrame(rows, ["label", "features", "classWeightCol"])
    model = K.fit_logistic(table)
    for r in K.scores(model, table).collect():
        margin = model.intercept + model.coefficients.dot(r["features"])
        assert r["probability"] == pytest.approx(1 / (1 + math.exp(-margin)))
