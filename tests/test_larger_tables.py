"""Work that must not grow faster than the tables. All rows here are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from clickwise.functions import taxonomy
from clickwise.operators import classifiers as K
from clickwise.operators.click_rates import out_of_fold_click_rates
from clickwise.operators.features import interest_flags, interest_vector
from clickwise.schema import CATEGORY_COLUMNS


def test_logistic_fit_takes_few_passes_where_a_slot_separates_the_classes(spark):
    # Slot 1 is only set on clicks, slot 2 repeats slot 0, and slot 3 never changes.
    rows = [(int(i % 3 == 0 or i % 20 == 1), 1.0 + i % 2, Vectors.dense([i % 7, i % 20 == 1, i % 7, 5.0])) for i in range(600)]
    df = spark.createDataFrame(rows, ["label", "classWeightCol", "features"])
    model, losses = K.fit_logistic_history(df)
    least = K.logistic_regression().fit(df).summary.objectiveHistory[-1]
    assert losses[-1] == pytest.approx(least, rel=1e-6)
    assert len(losses) < 40 and losses == sorted(losses, reverse=True)
    assert model.coefficients[3] == 0.0


def test_interest_slots_need_no_search_through_the_vocabulary(spark):
    texts = ["IAB17-12", "IAB1-05 IAB24", "xIAB2-8,IAB9", "IAB123-4IAB", "IAB26-4-1", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for name in ("legacy", "complete"):
        codes = taxonomy.vocabulary(name)
        slots = taxonomy.interest_slots(F.col("t"), name)
        found = df.select("t", slots.alias("slots"), taxonomy.slots_to_flags(slots, len(codes)).alias("flags"))
        for r in found.collect():
            assert r.slots == [i for i, code in enumerate(codes) if code in (r.t or "")]
            assert r.flags == [float(code in (r.t or "")) for code in codes]
    plan = df.select(taxonomy.interest_slots(F.col("t")))._jdf.queryExecution().optimizedPlan().toString()
    assert "map_contains_key" not in plan


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_interests_are_searched_once_for_all_codes(spark):
    texts = ["IAB17-12,IAB17-12,IAB17-1", "IAB27-3 IAB20-0", "IABIAB9IAB2-80", "IAB10-", "iab3", "", None, None]
    df = spark.createDataFrame([(t,) for t in texts], "interests string")
    found = interest_vector(df)
    assert _plan(found).count("regexp_extract_all") == 1
    codes = taxonomy.legacy_vocabulary()
    for r in found.collect():
        assert r["_interest_vector"].toArray().tolist() == [float(code in (r.interests or "")) for code in codes]


def test_flags_are_laid_out_from_slots_found_once(spark):
    texts = ["IAB1,IAB26-4", "IAB1", "IAB26-4", "IAB9,IAB9", "none", "", None, None]
    df = spark.createDataFrame([(t,) for t in texts], "interests string")
    found = interest_flags(df)
    assert found.columns == ["interests", "flags"]
    # The slots are a column of their own, below the flags.
    assert _plan(found).count("regexp_extract_all") == 1 and _plan(found).count("Project [") == 2
    codes = taxonomy.legacy_vocabulary()
    assert [r.flags for r in found.collect()] == [[float(code in (t or "")) for code in codes] for t in texts]


def test_negative_slots_are_found_without_laying_out_the_vector(spark):
    nan = float("nan")
    kept = [Vectors.dense([0.0, nan]), Vectors.dense([nan, nan]), Vectors.sparse(3, {}), Vectors.sparse(3, {1: 2.0}),
            Vectors.sparse(3, {1: 2.0})]
    dropped = [Vectors.dense([nan, -1.0]), Vectors.sparse(3, {0: 5.0, 2: -0.5}), Vectors.dense([]), Vectors.sparse(0, {})]
    df = spark.createDataFrame([(True, v) for v in kept] + [(False, v) for v in dropped], ["kept", "features"])
    rows = df.where(K.non_negative())
    assert "UDF(" not in _plan(rows)
    assert [r.kept for r in rows.collect()] == [True] * len(kept)


def test_perceptron_rows_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(K, "TASK_BYTES", 160)
    seen = []
    fit = K.MultilayerPerceptronClassifier.fit
    monkeypatch.setattr(K.MultilayerPerceptronClassifier, "fit", lambda self, df: seen.append(df.rdd.getNumPartitions()) or fit(self, df))
    df = spark.createDataFrame([(i % 2, Vectors.dense([i % 2, 1.0])) for i in range(100)], ["label", "features"]).coalesce(1)
    K.fit_perceptron(df, max_iter=2)
    assert seen == [10]


def test_click_rates_do_not_shuffle_rows_by_category(spark):
    rows = [(f"i{i}", i % 2, *["same"] * len(CATEGORY_COLUMNS)) for i in range(200)]
    clean = spark.createDataFrame(rows, ["impid", "label", *CATEGORY_COLUMNS])
    rates = out_of_fold_click_rates(clean)
    assert "SortMergeJoin" not in rates._jdf.queryExecution().executedPlan().toString()
    assert rates.count() == 200
