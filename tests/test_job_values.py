"""Results of whole jobs on a small table, against values computed in plain Python."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from clickwise import jobs, tables
from clickwise.functions.taxonomy import vocabulary
from clickwise.plans.holdout import split_sides
from clickwise.schema import CATEGORY_COLUMNS

QUANTILE_ERROR = 0.001


def text(value):
    return None if value is None else str(value)


def dictionary(values):
    """Index of each distinct value in code-point order; null and unknown values come last."""
    known = sorted({text(v) for v in values} - {None})
    return lambda v, places={v: i for i, v in enumerate(known)}: float(places.get(text(v), len(places)))


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return tables.impressions(spark, small_dir).collect()


@pytest.fixture(scope="module")
def clean(spark, small_dir):
    return jobs.clean_impressions(spark, small_dir).collect()


def vector(row, encoders, codes=vocabulary("legacy")):
    return (*[float(c in (row.interests or "")) for c in codes],
            *[encoders[c](row[c]) for c in CATEGORY_COLUMNS], row.bidfloor)


def multiset(rows):
    return Counter(tuple(tuple(np.asarray(v, float)) if isinstance(v, list) else
                         tuple(v.toArray()) if hasattr(v, "toArray") else v for v in r) for r in rows)


def test_interest_flags_by_substring_and_by_token(spark, small_dir, raw):
    legacy, complete = vocabulary("legacy"), vocabulary("complete")
    tokens = [{t.strip() for t in (r.interests or "").split(",")} for r in raw]
    assert multiset(jobs.interest_flags_legacy(spark, small_dir).collect()) == multiset(
        (r.impid, [c in (r.interests or "") for c in legacy]) for r in raw)
    assert multiset(jobs.interest_flags_token(spark, small_dir).collect()) == multiset(
        (r.impid, [c in t for c in complete]) for r, t in zip(raw, tokens))


def test_indexed_columns(spark, small_dir, raw):
    encoders = {c: dictionary(r[c] for r in raw) for c in ("city", "os", "exchange")}
    assert multiset(jobs.index_columns(spark, small_dir).collect()) == multiset(
        (r.impid, *[f(r[c]) for c, f in encoders.items()]) for r in raw)


def test_held_out_rows_take_training_indexes(spark, small_dir, clean):
    sides = {r.impid: r.side for r in split_sides(tables.impressions(spark, small_dir)).collect()}
    encoders = {c: dictionary(r[c] for r in clean if sides[r.impid] == "train") for c in CATEGORY_COLUMNS}
    assert multiset(jobs.encode_categories(spark, small_dir).collect()) == multiset(
        (r.impid, *[encoders[c](r[c]) for c in CATEGORY_COLUMNS]) for r in clean if sides[r.impid] == "test")


def test_every_feature_slot_and_its_summary(spark, small_dir, clean):
    encoders = {c: dictionary(r[c] for r in clean) for c in CATEGORY_COLUMNS}
    vectors = [vector(r, encoders) for r in clean]
    assert multiset(jobs.assemble_features(spark, small_dir).collect()) == multiset(
        (r.impid, list(v)) for r, v in zip(clean, vectors))
    rate = sum(r.label for r in clean) / len(clean)
    prepared = jobs.prepare_features(spark, small_dir).drop("features").collect()
    assert Counter(map(tuple, prepared)) == Counter(
        (r.impid, r.label, 1 - rate if r.label else rate, float(r.label)) for r in clean)

    table = np.array(vectors)
    summary = sorted(jobs.feature_slot_summary(spark, small_dir).collect())
    assert [r.slot for r in summary] == list(range(402))
    assert [r.name for r in summary] == [*vocabulary("legacy"), *[f"{c}Index" for c in CATEGORY_COLUMNS], "bidfloor"]
    assert [r.nonzero_rows for r in summary] == list((table != 0).sum(axis=0))
    for name, expected in [("min_value", table.min(axis=0)), ("max_value", table.max(axis=0)),
                           ("mean_value", table.mean(axis=0))]:
        assert [r[name] for r in summary] == pytest.approx(list(expected))


def test_all_numeric_columns_in_table_order(spark, small_dir, clean):
    indexed = ["appOrSite", "city", "exchange", "media", "network", "os", "publisher", "type"]
    encoders = {c: dictionary(r[c] for r in clean) for c in indexed}
    order = ["appOrSite", "bidfloor", "city", "exchange", "media", "network", "os", "publisher", "size0", "size1", "type"]
    assert multiset(jobs.assemble_all(spark, small_dir).collect()) == multiset(
        (r.label, [encoders[c](r[c]) if c in encoders else r[c] for c in order]) for r in clean)


def test_reloaded_encoder_holds_the_label_too(spark, small_dir):
    saved = Counter(map(tuple, jobs.persist_feature_encoder(spark, small_dir).collect()))
    fitted = Counter(map(tuple, jobs.category_dictionaries(spark, small_dir).collect()))
    assert saved - fitted == Counter([("label", "0", 0.0), ("label", "1", 1.0), ("label", None, 2.0)])
    assert not fitted - saved


def test_estimates_keep_their_error_bounds(spark, small_dir, clean):
    for r in jobs.approx_category_cardinality(spark, small_dir).collect():
        exact = len({row[r.column] for row in clean} - {None})
        assert r.approx_distinct == pytest.approx(exact, rel=0.05)
    scores = tables.holdout_scores(spark, small_dir).where("probability IS NOT NULL").collect()
    found = jobs.approx_probability_quantiles(spark, small_dir).collect()
    assert len(found) == 7 * len({r.model for r in scores})
    for r in found:
        own = np.array([s.probability for s in scores if s.model == r.model])
        assert r.value in own
        assert (own < r.value).mean() <= r.q + QUANTILE_ERROR and (own <= r.value).mean() >= r.q - QUANTILE_ERROR


def test_row_ids_are_unique_and_change_nothing(spark, small_dir, raw):
    got = jobs.add_row_id(spark, small_dir)
    assert len({r.row_id for r in got.collect()}) == len(raw)
    table = tables.impressions(spark, small_dir)
    assert got.drop("row_id").exceptAll(table).count() == 0 == table.exceptAll(got.drop("row_id")).count()


def test_bayes_predicts_a_click_only_when_far_likelier(spark, small_dir, clean):
    parameters = {(r.label, r.slot): math.log(r.value) for r in jobs.bayes_train(spark, small_dir).collect()}
    prior = np.array([parameters[c, -1] for c in (0, 1)])
    weight = np.array([[parameters[c, j] for j in range(402)] for c in (0, 1)])
    encoders = {c: dictionary(r[c] for r in clean) for c in CATEGORY_COLUMNS}
    expected = {}
    for r in clean:
        if r.bidfloor >= 0:
            a, b = prior + weight @ np.array(vector(r, encoders))
            expected[r.impid] = (b - a > math.log(100), 1 / (1 + math.exp(min(a - b, 700))))
    got = jobs.bayes_predict(spark, small_dir).collect()
    assert Counter(r.impid for r in got) == Counter(r.impid for r in clean if r.bidfloor >= 0)
    for r in got:
        assert (r.prediction == 1.0, r.probability) == (expected[r.impid][0], pytest.approx(expected[r.impid][1], rel=1e-6))


def test_bayes_holdout_counts_rejected_rows(spark, small_dir, clean):
    found = {r.metric: r.value for r in jobs.bayes_holdout_evaluation(spark, small_dir).collect()}
    assert found["rejected_rows"] == sum(r.bidfloor < 0 for r in clean) > 0
    assert found["train_rows"] + found["test_rows"] + found["rejected_rows"] == len(clean)


def test_preview_holds_the_smallest_ids(spark, small_dir, monkeypatch):
    rows = [(f"{i % 60:02d}" if i else "\u00e9", i % 2, i % 60 / 60, 0.0) for i in range(90)]
    scored = spark.createDataFrame(rows, "impid string, label int, probability double, prediction double")
    monkeypatch.setattr(jobs, "logistic_predict", lambda *_: scored.repartition(7))
    assert Counter(map(tuple, jobs.preview_predictions(spark, small_dir).collect())) == Counter(sorted(rows)[:20])


def test_classifiers_on_held_out_rows(spark, small_dir, clean):
    sides = {r.impid: r.side for r in split_sides(tables.impressions(spark, small_dir)).collect()}
    held_out = [r.label for r in clean if sides[r.impid] == "test"]
    floor = held_out.count(0) / len(held_out) - 0.01
    rows = {r.model: r for r in jobs.compare_classifiers(spark, small_dir).collect()}
    assert set(rows) == {"logistic", "forest", "bayes", "perceptron"}
    for name, r in rows.items():
        assert r.weighted_recall == pytest.approx(r.accuracy) and 0 <= r.weighted_precision <= 1
        assert name == "bayes" or r.test_rows == len(held_out)
    assert rows["forest"].accuracy >= floor
    alone = jobs.forest_predict(spark, small_dir).collect()
    assert sum(r.label == r.prediction for r in alone) / len(held_out) >= floor
