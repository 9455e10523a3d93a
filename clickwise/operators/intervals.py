"""How sure a difference between two models is, by drawing impressions anew.

Impressions on which the models did the same are alike, so they are counted first. A draw with
replacement then only says how many impressions of each kind it holds, which follows from a
binomial choice per kind. The work depends on the number of kinds, not on that of impressions.
"""

from __future__ import annotations

import hashlib
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.operators.evaluation import counted_rows

DRAWS = 4_000


def _metrics(cells: list[tuple], totals: np.ndarray, model: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, accuracy and weighted precision of a model in each draw, from its rows per cell
    (model, label, prediction)."""
    own = [(i, label, prediction) for i, (name, label, prediction) in enumerate(cells) if name == model]
    rows = totals[:, [i for i, *_ in own]].sum(axis=1)
    correct, precision = np.zeros(len(totals)), np.zeros(len(totals))
    for c in {label for _, label, _ in own}:
        labelled = totals[:, [i for i, label, _ in own if label == c]].sum(axis=1)
        predicted = totals[:, [i for i, _, prediction in own if prediction == c]].sum(axis=1)
        hits = totals[:, [i for i, label, prediction in own if label == prediction == c]].sum(axis=1)
        correct += hits
        precision += labelled * hits / np.maximum(predicted, 1)
    return rows, correct / np.maximum(rows, 1), precision / np.maximum(rows, 1)


def _compare(kinds: pd.DataFrame) -> pd.DataFrame:
    """Differences and intervals of one pair of models, from its kinds of impressions."""
    a, b = kinds["model_a"].iloc[0], kinds["model_b"].iloc[0]
    counted = sorted((tuple((c["model"], c["label"], c["prediction"], c["rows"]) for c in own), n)
                     for own, n in zip(kinds["cells"], kinds["impressions"]))
    cells = sorted({c[:3] for own, _ in counted for c in own})
    place = {c: i for i, c in enumerate(cells)}
    # The same pair gives the same draws on every run.
    random = np.random.default_rng(int.from_bytes(hashlib.sha256(f"{a}\0{b}".encode()).digest()[:8], "big"))
    impressions = rest = sum(n for _, n in counted)
    left = np.full(DRAWS, impressions)
    totals = np.zeros((DRAWS + 1, len(cells)))  # the last row holds the impressions as they are
    for own, n in counted:
        drawn = random.binomial(left, n / rest)
        left, rest = left - drawn, rest - n
        for *cell, rows in own:
            totals[:, place[tuple(cell)]] += rows * np.append(drawn, n)
    (rows_a, *metrics_a), (rows_b, *metrics_b) = (_metrics(cells, totals, model) for model in (a, b))
    whole = (rows_a > 0) & (rows_b > 0)
    found = []
    for name, of_a, of_b in zip(("accuracy", "weighted_precision"), metrics_a, metrics_b):
        difference = of_a - of_b
        low, high = np.quantile(difference[:-1][whole[:-1]], (0.025, 0.975)) if whole[:-1].any() else (None, None)
        found.append((a, b, name, impressions, difference[-1], low, high))
    return pd.DataFrame(found, columns=["model_a", "model_b", "metric", "impressions", "difference", "low", "high"])


def model_difference_intervals(scores: DataFrame) -> DataFrame:
    """(model_a, model_b, metric, impressions, difference, low, high) for each pair of models, by
    name, and the metrics accuracy and weighted precision: model_a's metric minus model_b's, and
    the interval that holds 95% of the differences when impressions are drawn anew.

    An impression brings all its rows of both models, so models scored on the same impressions
    are compared on the same draws. Rows without label or prediction don't count, nor do draws
    that leave a model without rows. The result doesn't depend on row order or partitioning."""
    counted = counted_rows(scores).where("model IS NOT NULL")
    names = sorted(r["model"] for r in counted.select("model").distinct().collect())
    cells = counted.groupBy("impid", "model", F.col("label").cast("double").alias("label"),
                            F.col("prediction").cast("double").alias("prediction")).agg(F.count(F.lit(1)).alias("rows"))
    kinds = cells.groupBy("impid").agg(F.array_sort(F.collect_list(F.struct("model", "label", "prediction", "rows"))).alias(
        "cells")).groupBy("cells").agg(F.count(F.lit(1)).alias("impressions"))
    pairs = F.array(*[F.struct(F.lit(a).alias("model_a"), F.lit(b).alias("model_b")) for a, b in combinations(names, 2)])
    if len(names) < 2:
        pairs = F.array().cast("array<struct<model_a: string, model_b: string>>")
    of_pair = kinds.select("cells", "impressions", F.inline(pairs)).withColumn(
        "cells", F.expr("filter(cells, c -> c.model IN (model_a, model_b))")).where("size(cells) > 0")
    return of_pair.groupBy("model_a", "model_b", "cells").agg(F.sum("impressions").alias("impressions")).groupBy(
        "model_a", "model_b").applyInPandas(_compare, "model_a string, model_b string, metric string, impressions bigint, "
                                                      "difference double, low double, high double")
