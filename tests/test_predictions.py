"""Whole jobs from training to stored predictions, recomputed in plain Python from the fitted
coefficients and the raw rows."""

from __future__ import annotations

import json
import math
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest

from clickwise import jobs, tables
from clickwise.functions.taxonomy import vocabulary
from clickwise.operators import classifiers
from clickwise.plans.holdout import split_sides
from clickwise.schema import CATEGORY_COLUMNS, IMPRESSION_COLUMNS

# Predictions follow from any coefficients, so that the fits may stop early.
ROUGH = 1e-4
CODES = vocabulary("legacy")


def cleaned(r):
    """The fields that a model reads, from a raw record."""
    size = [v or 0 for v in r["size"] or []] + [0, 0]
    return {**{c: r[c] for c in ("appOrSite", "exchange", "publisher", "network", "city", "media")},
            "os": r["os"] and r["os"].upper(), "size0": size[0], "size1": size[1],
            "type": "4" if r["type"] in (None, "CLICK") else r["type"]}


class PlainModel:
    """A logistic model over dictionaries of the training rows' categories."""

    def __init__(self, intercept, coefficients, training_rows):
        self.intercept, self.coefficients = intercept, np.array(coefficients)
        rows = [cleaned(r) for r in training_rows]
        self.indexes = {}
        for c in CATEGORY_COLUMNS:
            known = sorted({str(r[c]) for r in rows if r[c] is not None})
            self.indexes[c] = {v: i for i, v in enumerate(known)}

    def vector(self, r):
        own = cleaned(r)
        places = [self.indexes[c].get(None if own[c] is None else str(own[c]), len(self.indexes[c])) for c in CATEGORY_COLUMNS]
        return np.array([*[code in (r["interests"] or "") for code in CODES], *places, r["bidfloor"] or 0.0], float)

    def accepts(self, r, prediction):
        """Whether a raw record has this prediction; close to one half, either is right."""
        margin = self.intercept + self.coefficients @ self.vector(r)
        chance = 1 / (1 + math.exp(-max(-700.0, min(700.0, margin))))
        return abs(chance - 0.5) < 1e-4 or prediction == float(chance > 0.5)


def key(r, columns):
    return tuple(tuple(v) if isinstance(v, list) else v for v in (r[c] for c in columns))


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return tables.impressions(spark, small_dir).collect()


@pytest.fixture(scope="module")
def scoring(spark, small_dir):
    """The scored lines, the coefficients and the folder of the model that scored them."""
    found = SimpleNamespace()
    train = jobs._train_click_model

    def remembered(impressions, path):
        found.path = path
        found.coefficients = train(impressions, path, tol=ROUGH).coefficients(spark).collect()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(jobs, "_train_click_model", remembered)
        found.rows = jobs.score_impressions(spark, small_dir).collect()
    return found


@pytest.fixture(scope="module")
def model(scoring, raw):
    weights = {r.slot: r.coefficient for r in scoring.coefficients}
    return PlainModel(weights[-1], [weights[i] for i in range(402)], raw)


def test_click_model_names_its_slots_and_ignores_constant_ones(scoring, model, raw):
    names = ["intercept", *CODES, *[f"{c}Index" for c in CATEGORY_COLUMNS], "bidfloor"]
    assert [(r.slot, r.name) for r in sorted(scoring.coefficients)] == list(zip(range(-1, 402), names))
    constant = np.ptp([model.vector(r) for r in raw], axis=0) == 0
    assert constant.any() and not model.coefficients[constant].any()
    assert model.coefficients[~constant].any()


def test_landed_lines_keep_their_own_predictions(spark, small_dir, scoring, model):
    lines = jobs.read_impressions(spark, small_dir).collect()
    columns = [c for c in scoring.rows[0].__fields__ if c not in ("prediction", "size")]
    assert Counter(key(r, columns) for r in scoring.rows) == Counter(key(r, columns) for r in lines)
    sizes = {key(r, columns): r for r in lines}
    for r in scoring.rows:
        record = sizes[key(r, columns)]
        assert model.accepts(record, r.prediction)
        assert r["size"] == (None if record["size"] is None else json.dumps(record["size"], separators=(",", ":")))
    assert {r.prediction for r in scoring.rows} == {0.0, 1.0}


def fitted(monkeypatch, run):
    """The result of a job and the one logistic model that it fits."""
    models, fit = [], classifiers.fit_logistic
    monkeypatch.setattr(classifiers, "fit_logistic", lambda *a, **k: models.append(fit(*a, tol=ROUGH, **k)) or models[-1])
    rows = run().collect()
    (model,) = models
    return rows, model


def test_attached_predictions_belong_to_their_rows(spark, small_dir, raw, monkeypatch):
    got, fit = fitted(monkeypatch, lambda: jobs.attach_predictions(spark, small_dir))
    model = PlainModel(fit.intercept, fit.coefficients.toArray(), raw)
    assert Counter(key(r, IMPRESSION_COLUMNS) for r in got) == Counter(key(r, IMPRESSION_COLUMNS) for r in raw)
    assert all(model.accepts(r, r.prediction) for r in got)
    # Two rows that swap their predictions would be noticed.
    clicked = next(r for r in got if r.prediction == 1.0 and not model.accepts(r, 0.0))
    assert any(r.prediction == 0.0 and not model.accepts(r, clicked.prediction) for r in got)


def test_holdout_counts_follow_from_the_model_and_the_held_out_rows(spark, small_dir, raw, monkeypatch):
    got, fit = fitted(monkeypatch, lambda: jobs.holdout_evaluation(spark, small_dir))
    found = {r.metric: r.value for r in got}
    sides = {r.impid: r.side for r in split_sides(tables.impressions(spark, small_dir)).collect()}
    train, test = ([r for r in raw if sides[r.impid] == side] for side in ("train", "test"))
    model = PlainModel(fit.intercept, fit.coefficients.toArray(), train)
    counts, open_rows = Counter(), 0
    for r in test:
        counts[int(bool(r.label)), int(model.accepts(r, 1.0))] += 1
        open_rows += model.accepts(r, 0.0) and model.accepts(r, 1.0)
    assert (found["train_rows"], found["test_rows"]) == (len(train), len(test))
    for a in (0, 1):
        assert found[f"n_{a}_0"] + found[f"n_{a}_1"] == counts[a, 0] + counts[a, 1]
        assert abs(found[f"n_{a}_1"] - counts[a, 1]) <= open_rows
    n = {(a, b): found[f"n_{a}_{b}"] for a in (0, 1) for b in (0, 1)}
    share = {a: (n[a, 0] + n[a, 1]) / len(test) for a in (0, 1)}
    assert found["accuracy"] == found["weighted_recall"] == pytest.approx((n[0, 0] + n[1, 1]) / len(test))
    assert found["weighted_precision"] == pytest.approx(
        sum(share[b] * n[b, b] / max(1, n[0, b] + n[1, b]) for b in (0, 1)))


def test_perceptron_is_no_worse_than_never_predicting_a_click(spark, small_dir, raw):
    sides = {r.impid: r.side for r in split_sides(tables.impressions(spark, small_dir)).collect()}
    held_out = Counter((r.impid, int(bool(r.label))) for r in raw if sides[r.impid] == "test")
    got = jobs.perceptron_predict(spark, small_dir).collect()
    assert Counter((r.impid, r.label) for r in got) == held_out
    floor = sum(n for (_, label), n in held_out.items() if not label) / len(got) - 0.01
    assert sum(r.label == r.prediction for r in got) / len(got) >= floor
