"""Holdout evaluation: split by hashed impression id, fit on one side, score the other.

Dictionaries and class weights are fitted on the training side only; test rows are
encoded with the training dictionaries (null and unseen values take the unknown
index), so no information flows from the test side into the model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.hashing import in_first_fraction
from clickwise.operators.balance import require_two_classes
from clickwise.operators import classifiers as K
from clickwise.operators.evaluation import (confusion_counts, metrics_from_confusion, pair_counts,
                                            summary_metrics)
from clickwise.plans.features import PreparedFeatures, encode_with, prepare_features
from clickwise.schema import FEATURES


def split_sides(df: DataFrame, seed: int = 123, fraction: float = 0.8,
                key: str = "impid", side: str = "side") -> DataFrame:
    """Prepend `side` ('train' or 'test') from an MD5 hash of seed and key: rows with the
    same key share a side, whatever the row order or partitioning."""
    is_train = in_first_fraction(seed, F.col(key), fraction)
    return df.select(
        F.when(is_train, F.lit("train")).otherwise(F.lit("test")).alias(side), "*"
    )


def train_and_test(impressions: DataFrame, seed: int, fraction: float) -> tuple[DataFrame, DataFrame]:
    is_train = in_first_fraction(seed, F.col("impid"), fraction)
    return impressions.where(is_train), impressions.where(~F.coalesce(is_train, F.lit(False)))


@dataclass
class HoldoutSplit:
    prepared: PreparedFeatures
    test: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.prepared.table


def prepare_split(impressions: DataFrame, seed: int, fraction: float) -> HoldoutSplit:
    """Encoder and class weights fitted on the training side; the test side encoded
    with them. A caller that reads a side repeatedly caches it."""
    train_raw, test_raw = train_and_test(impressions, seed, fraction)
    prepared = prepare_features(train_raw)
    require_two_classes(prepared.n_negative, prepared.n_total)
    test = encode_with(prepared.encoder, test_raw)
    return HoldoutSplit(prepared, test)


def fit_family(family: str, train: DataFrame, max_bins: int | None = None):
    if family == "logistic":
        return K.fit_logistic(train)
    if family == "forest":
        return K.fit_forest(train, max_bins=max_bins)
    if family == "bayes":
        return K.fit_bayes(train)
    if family == "perceptron":
        return K.fit_perceptron(train)
    raise ValueError(f"unknown classifier family {family!r}")


def forest_bins(prepared: PreparedFeatures) -> int:
    """Bins wide enough for the widest category dictionary plus its unknown index."""
    sizes = prepared.encoder.dictionaries.sizes
    return max(32, max(sizes[c] for c in prepared.encoder.categories) + 2)


def metric_rows(spark: SparkSession, scored: DataFrame, extra: dict[str, float]) -> DataFrame:
    """(metric, value) rows: the `extra` counts, then accuracy, weighted precision and
    recall and the binary confusion counts of a scored table."""
    conf = confusion_counts(scored).cache()
    metrics = metrics_from_confusion(conf).first()
    pairs = pair_counts(conf).first()
    conf.unpersist()
    rows = [(k, float(v)) for k, v in extra.items()]
    rows.append(("test_rows", float(metrics["rows"])))
    for name in ("accuracy", "weighted_precision", "weighted_recall"):
        rows.append((name, None if metrics[name] is None else float(metrics[name])))
    for name in ("n_0_0", "n_0_1", "n_1_0", "n_1_1"):
        rows.append((name, float(pairs[name]) if pairs is not None else 0.0))
    return spark.createDataFrame(rows, "metric string, value double")


def holdout_evaluation(impressions: DataFrame, seed: int = 123, fraction: float = 0.8) -> DataFrame:
    """Weighted logistic regression trained on the training side, evaluated on the
    test side: train_rows, test_rows, accuracy, weighted precision and recall, and
    the binary confusion counts."""
    split = prepare_split(impressions, seed, fraction)
    model = K.fit_logistic(split.train)
    scored = model.transform(split.test)
    return metric_rows(impressions.sparkSession, scored, {"train_rows": split.prepared.n_total})


def bayes_holdout_evaluation(impressions: DataFrame, seed: int = 1234,
                             fraction: float = 0.8) -> DataFrame:
    """Unweighted naive Bayes with thresholds (1, 100), evaluated on the test side.
    Rows with a negative slot (a negative bid floor) are rejected from both sides and
    counted in rejected_rows."""
    split = prepare_split(impressions, seed, fraction)
    ok = K.non_negative(FEATURES)
    train = split.train.withColumn("_ok", ok).cache()
    test = split.test.withColumn("_ok", ok).cache()
    rejected = train.where(~F.col("_ok")).count() + test.where(~F.col("_ok")).count()
    kept_train = train.where(F.col("_ok"))
    model = K.fit_bayes(kept_train)
    scored = model.transform(test.where(F.col("_ok")))
    out = metric_rows(impressions.sparkSession, scored, {
        "train_rows": kept_train.count(), "rejected_rows": rejected,
    })
    train.unpersist()
    test.unpersist()
    return out


def evaluate_saved_forest(impressions: DataFrame, path: str, seed: int = 123, fraction: float = 0.8,
                          max_categories: int = 100) -> DataFrame:
    """Train a forest on feature slots re-coded as categories, save label index, re-coding, forest
    and label decoding as one model at `path`/model, and score the test side with the reloaded
    copy: (impid, label, probability, prediction, predictedLabel). The test metrics are saved as
    a table at `path`/metrics."""
    split = prepare_split(impressions, seed, fraction)
    # Bins need only cover the re-coded slots and their category for new values.
    model = K.fit_forest(split.train, max_bins=max_categories + 1, index_features=True, max_categories=max_categories)
    K.save_model(model, f"{path}/model")
    scored = K.scores(K.load_model("forest", f"{path}/model"), split.test)
    clicked = F.col("probability") > 0.5
    scored = scored.select("impid", "label", "probability", clicked.cast("double").alias("prediction"),
                           clicked.cast("int").cast("string").alias("predictedLabel"))
    summary_metrics(scored).write.parquet(f"{path}/metrics")
    return scored


def compare_classifiers(impressions: DataFrame, seed: int = 123, fraction: float = 0.8,
                        families=("logistic", "forest", "bayes", "perceptron")) -> DataFrame:
    """Train each family on one split and compare holdout metrics: (model, test_rows,
    accuracy, weighted_precision, weighted_recall). Naive Bayes leaves out rows with
    a negative slot, on both sides."""
    spark = impressions.sparkSession
    split = prepare_split(impressions, seed, fraction)
    train = split.train.cache()
    test = split.test.cache()
    rows = []
    for family in families:
        fam_train, fam_test = train, test
        if family == "bayes":
            fam_train = train.where(K.non_negative())
            fam_test = test.where(K.non_negative())
        model = fit_family(family, fam_train, forest_bins(split.prepared))
        scored = K.scores(model, fam_test)
        m = metrics_from_confusion(confusion_counts(scored)).first()
        rows.append((family, int(m["rows"]), m["accuracy"], m["weighted_precision"],
                     m["weighted_recall"]))
    train.unpersist()
    test.unpersist()
    return spark.createDataFrame(
        rows, "model string, test_rows bigint, accuracy double, weighted_precision double, "
              "weighted_recall double")
