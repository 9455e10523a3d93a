"""Choosing, back-testing and calibrating click models, and drift of their input."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from clickwise import jobs, tables
from clickwise.operators import classifiers as K
from clickwise.operators.cleaning import clean_impressions
from clickwise.operators.evaluation import calibrate_probabilities, ranking_quality
from clickwise.operators.profiling import category_drift
from clickwise.plans.holdout import evaluate_saved_forest, split_sides
from clickwise.schema import CATEGORY_COLUMNS


def test_regularized_fit_is_flat_at_its_coefficients(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 3)) * [1.0, 5.0, 0.2]
    y = (x[:, 0] + rng.normal(size=300) > 0.8).astype(int)
    w = np.where(y == 1, 0.7, 0.3)
    df = spark.createDataFrame([(int(a), Vectors.dense(b), float(c)) for a, b, c in zip(y, x, w)],
                               ["label", "features", "classWeightCol"])
    model = K.fit_logistic(df, strength=0.1)
    beta = model.coefficients.toArray()
    residual = w * (1 / (1 + np.exp(-(x @ beta + model.intercept))) - y) / w.sum()
    mean = w @ x / w.sum()
    variance = w @ (x - mean) ** 2 / (w.sum() - (w ** 2).sum() / w.sum())
    assert residual.sum() == pytest.approx(0, abs=1e-5)
    assert residual @ x + 0.1 * beta * variance == pytest.approx(np.zeros(3), abs=1e-4)


def test_ranking_quality_counts_pairs(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 1), rng.randint(0, 9) / 10) for _ in range(200)]
    pairs = [(p > q) + (p == q) / 2 for a, p in rows if a for b, q in rows if not b]
    df = spark.createDataFrame(rows, "label int, probability double")
    assert ranking_quality(df) == pytest.approx(sum(pairs) / len(pairs))
    assert ranking_quality(df.where("label = 1")) is None
    assert ranking_quality(df.where("label > 1")) is None


def least_squares_steps(points):
    """Non-decreasing fit of (rows, clicks) in order: neighbours that fall are pooled."""
    blocks = []
    for rows, clicks in points:
        blocks.append([rows, clicks, 1])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return [clicks / rows for rows, clicks, n in blocks for _ in range(n)]


def check_calibration(scores, result):
    counts = Counter()
    for model, label, probability in scores:
        if label is not None and probability is not None:
            counts[model, probability, label == 1.0] += 1
    got = {(r.model, r.probability): (r.rows, r.clicks, r.calibrated) for r in result.collect()}
    assert set(got) == {key[:2] for key in counts}
    for model in {key[0] for key in counts}:
        places = sorted({key[1] for key in counts if key[0] == model})
        points = [(counts[model, p, True] + counts[model, p, False], counts[model, p, True]) for p in places]
        for p, point, rate in zip(places, points, least_squares_steps(points)):
            assert got[model, p] == (*point, pytest.approx(rate, abs=1e-12))


def test_calibration_of_stored_scores(spark, small_dir):
    scores = tables.holdout_scores(spark, small_dir).select("model", "label", "probability").collect()
    check_calibration(scores, jobs.calibrate_click_probabilities(spark, small_dir))


def test_calibration_of_odd_scores(spark):
    rng = random.Random(8)
    rows = [(rng.choice(["a", "A", " a", None]), rng.choice([0.0, 1.0, 1.0, None]),
             rng.choice([None, 0.0, 1.0, 0.5, 0.1 + 0.2, 0.3, 1e-300])) for _ in range(400)]
    rows += [("one", 1.0, 0.4)] * 3
    schema = "model string, label double, probability double"
    check_calibration(rows, calibrate_probabilities(spark.createDataFrame(rows, schema)))
    assert calibrate_probabilities(spark.createDataFrame([], schema)).count() == 0


def test_drift_between_categories(spark, small_dir):
    trained = jobs.clean_impressions(spark, small_dir).collect()
    read = jobs.read_impressions(spark, small_dir).where("_corrupt_record IS NULL")
    landed = clean_impressions(read).collect()
    got = {r.column: r for r in jobs.scoring_input_drift(spark, small_dir).collect()}
    assert set(got) == set(CATEGORY_COLUMNS)
    for c in CATEGORY_COLUMNS:
        a, b = Counter(r[c] for r in trained), Counter(r[c] for r in landed)
        unseen = [v for v in b if v is not None and v not in a]
        shift = sum(abs(a[v] / len(trained) - b[v] / len(landed)) for v in a | b) / 2
        assert tuple(got[c])[1:] == (len(landed), b[None], sum(b[v] for v in unseen), len(unseen),
                                     pytest.approx(shift))


def test_drift_without_landed_rows(spark, small_dir):
    clean = clean_impressions(tables.impressions(spark, small_dir))
    rows = category_drift(clean, clean.where("false")).collect()
    assert len(rows) == 10 and all(tuple(r)[1:] == (0, 0, 0, 0, None) for r in rows)


def test_backtest_goes_by_monday_weeks(spark, small_dir):
    weeks, clicks = Counter(), Counter()
    for r in tables.impressions(spark, small_dir).select("timestamp", "label").collect():
        day = datetime.fromtimestamp(r.timestamp, timezone.utc).date()
        weeks[day - timedelta(day.weekday())] += 1
        clicks[day - timedelta(day.weekday())] += bool(r.label)
    got = jobs.backtest_click_model(spark, small_dir).collect()
    assert [r.week_start for r in got] == sorted(weeks)[1:]
    for r in got:
        assert (r.train_rows, r.test_rows) == (sum(n for w, n in weeks.items() if w < r.week_start), weeks[r.week_start])
        assert r.clicks == clicks[r.week_start] and (r.auc is None or 0 <= r.auc <= 1)


def test_saved_forest_scores_values_it_never_saw(spark, small_dir, out_dir):
    sides = split_sides(tables.impressions(spark, small_dir))
    # A type that only the test side holds.
    imps = sides.withColumn("type", F.when(F.col("side") == "test", "new").otherwise(F.col("type"))).drop("side")
    rows = evaluate_saved_forest(imps, out_dir + "/forest").collect()
    assert Counter(r.impid for r in rows) == Counter(r.impid for r in sides.where("side = 'test'").collect())
    assert all(0 <= r.probability <= 1 and r.prediction == (r.probability > 0.5)
               and r.predictedLabel == str(int(r.prediction)) for r in rows)
    accuracy = sum(r.prediction == r.label for r in rows) / len(rows)
    assert accuracy >= sum(r.label == 0 for r in rows) / len(rows) - 0.01
    assert spark.read.parquet(out_dir + "/forest/metrics").first().accuracy == pytest.approx(accuracy)
    stages = K.load_model("forest", out_dir + "/forest/model").stages
    assert [type(s).__name__ for s in stages] == ["StringIndexerModel", "VectorIndexerModel",
                                                  "RandomForestClassificationModel", "IndexToString"]
    assert stages[2].getFeaturesCol() == "indexedFeatures"
