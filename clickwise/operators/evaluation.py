"""Classification metrics as DataFrame aggregates.

Everything starts from a confusion table, (group..., label, prediction, rows),
computed with one partial aggregation; the metrics are then derived from that
table, whose size is bounded by the number of classes, not by the data.
With N counted rows, n_c rows labelled c, m_c rows predicted c and tp_c both:

* accuracy            = sum_c tp_c / N
* weighted precision  = sum_c (n_c / N) * (tp_c / m_c), a term being 0 when m_c = 0
* weighted recall     = sum_c (n_c / N) * (tp_c / n_c), which equals accuracy
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.workspace import ensure_checkpoint_dir

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def counted_rows(df: DataFrame, model: str | None = None, label: str = "label",
                 prediction: str = "prediction", model_col: str = "model") -> DataFrame:
    """Rows of one model (all when `model` is None) whose label and prediction are
    both non-null; repeated rows count each time."""
    if model is not None:
        df = df.where(F.col(model_col) == F.lit(model))
    return df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())


def confusion_counts(df: DataFrame, group: Sequence[str] = (), label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """(group..., label, prediction, rows) for the pairs that occur."""
    return df.groupBy(*group, F.col(label).cast("double").alias("label"),
                      F.col(prediction).cast("double").alias("prediction")) \
        .agg(F.count(F.lit(1)).alias("rows"))


def metrics_from_confusion(conf: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """(group..., rows, accuracy, weighted_precision, weighted_recall) from a confusion
    table. Metrics are null when no row counts."""
    group = list(group)
    n = conf.groupBy(*group, F.col("label").alias("class")).agg(F.sum("rows").alias("n_c"))
    m = conf.groupBy(*group, F.col("prediction").alias("class")).agg(F.sum("rows").alias("m_c"))
    tp = conf.where(F.col("label") == F.col("prediction")).select(
        *group, F.col("label").alias("class"), F.col("rows").alias("tp_c"))
    per_class = (
        n.join(m, [*group, "class"], "full").join(tp, [*group, "class"], "left")
        .fillna(0, ["n_c", "m_c", "tp_c"])
    )
    totals = per_class.groupBy(*group).agg(
        F.sum("n_c").alias("rows"),
        F.sum("tp_c").alias("_correct"),
        F.sum(F.col("n_c") * F.coalesce(F.try_divide(F.col("tp_c"), F.col("m_c")), F.lit(0.0)))
        .alias("_wp"),
        F.sum(F.when(F.col("n_c") > 0, F.col("tp_c")).otherwise(F.lit(0))).alias("_wr"),
    )
    return totals.select(
        *group,
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.try_divide(F.col("_correct").cast("double"), F.col("rows")).alias("accuracy"),
        F.try_divide(F.col("_wp").cast("double"), F.col("rows")).alias("weighted_precision"),
        F.try_divide(F.col("_wr").cast("double"), F.col("rows")).alias("weighted_recall"),
    )


def summary_metrics(df: DataFrame, group: Sequence[str] = (), label: str = "label",
                    prediction: str = "prediction") -> DataFrame:
    """Accuracy, weighted precision and recall (and counted rows) per group. With no
    group, one global row, whose metrics are null when nothing counts."""
    conf = confusion_counts(df, group, label, prediction)
    return metrics_from_confusion(conf, group)


def pair_counts(conf: DataFrame, group: Sequence[str] = (), classes=(0.0, 1.0)) -> DataFrame:
    """n_a_b = rows labelled a and predicted b, for a, b in `classes`, per group."""
    cols = []
    for a in classes:
        for b in classes:
            cond = (F.col("label") == F.lit(a)) & (F.col("prediction") == F.lit(b))
            cols.append(F.coalesce(F.sum(F.when(cond, F.col("rows"))), F.lit(0))
                        .cast("bigint").alias(f"n_{int(a)}_{int(b)}"))
    return conf.groupBy(*group).agg(*cols)


def confusion_matrix(df: DataFrame, group: Sequence[str] = (), label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """(group..., label, prediction, rows) for every ordered pair of classes that occur
    as a label or a prediction, zero counts included."""
    group = list(group)
    conf = confusion_counts(df, group, label, prediction)
    classes = conf.select(*group, F.col("label").alias("c")).unionByName(
        conf.select(*group, F.col("prediction").alias("c"))
    ).groupBy(*group).agg(F.array_sort(F.collect_set("c")).alias("_classes"))
    # The class set is tiny (bounded by the number of classes), so its square is too.
    pairs = classes.select(
        *group,
        F.explode(F.flatten(F.transform(
            F.col("_classes"),
            lambda a: F.transform(F.col("_classes"),
                                  lambda b: F.struct(a.alias("label"), b.alias("prediction"))),
        ))).alias("_p"),
    ).select(*group, "_p.label", "_p.prediction")
    return pairs.join(conf, [*group, "label", "prediction"], "left").select(
        *group, "label", "prediction", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def metrics_by_model(df: DataFrame, model_col: str = "model") -> DataFrame:
    """Per model: counted rows, accuracy, weighted precision and recall, and the four
    binary confusion counts."""
    counted = counted_rows(df, None, model_col=model_col)
    conf = confusion_counts(counted, [model_col])
    return metrics_from_confusion(conf, [model_col]).join(pair_counts(conf, [model_col]), model_col)


def probability_quantiles(df: DataFrame, quantiles: Sequence[float] = QUANTILES,
                          accuracy: int = 10000, group: str = "model",
                          probability: str = "probability") -> DataFrame:
    """Approximate quantiles of the probability per group, with rank error at most
    1/accuracy of the group's rows. Sketches merge map-side, so hot groups are cheap."""
    qs = [float(q) for q in quantiles]
    sketch = df.where(F.col(probability).isNotNull()).groupBy(group).agg(
        F.percentile_approx(probability, qs, accuracy).alias("_values"))
    return sketch.select(
        group,
        F.posexplode("_values").alias("_i", "value"),
    ).select(group, F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"),
             "value")


def ranking_quality(scored: DataFrame, label: str = "label", probability: str = "probability") -> float | None:
    """Share of pairs of a clicked and an unclicked row in which the clicked one has the higher
    probability, ties counting half (the exact area under the ROC curve); None without pairs."""
    if scored.select(label).distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol=probability, labelCol=label, numBins=0).evaluate(scored)


def calibrate_probabilities(df: DataFrame, group: str = "model", label: str = "label",
                            probability: str = "probability") -> DataFrame:
    """(group, probability, rows, clicks, calibrated) for every distinct probability of rows that
    have a label: `calibrated` is the click rate as the best-fitting (least squares) function
    that never falls as the probability rises, fitted for each group by itself.

    Rows are counted per probability first. The fit sorts those counts across the cluster, and
    only the steps of each partition's function reach Spark's driver."""
    ensure_checkpoint_dir(df.sparkSession)
    counts = df.where(F.col(label).isNotNull() & F.col(probability).isNotNull()).groupBy(group, probability).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("clicks"),
    ).withColumn("_rate", F.col("clicks") / F.col("rows")).checkpoint()
    regression = IsotonicRegression(featuresCol=probability, labelCol="_rate", weightCol="rows",
                                    predictionCol="calibrated")
    result = counts.withColumn("calibrated", F.lit(0.0)).where(F.lit(False))
    for name, in counts.select(group).distinct().collect():
        own = counts.where(F.col(group).eqNullSafe(F.lit(name)))
        result = result.unionByName(regression.fit(own).transform(own))
    return result.drop("_rate")
