"""Class balance and class weights for rare-click training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.schema import LABEL, WEIGHT


def class_balance(df: DataFrame, label: str = LABEL) -> DataFrame:
    """One row: n_negative (label 0), n_total and positive_rate. `label` must already
    be 0/1 (see label_to_int). A single global aggregate with map-side partials."""
    agg = df.agg(
        F.count_if(F.col(label) == 0).alias("n_negative"),
        F.count(F.lit(1)).alias("n_total"),
    )
    return agg.withColumn(
        "positive_rate",
        F.try_divide((F.col("n_total") - F.col("n_negative")).cast("double"), F.col("n_total")),
    )


def positive_rate(df: DataFrame, label: str = LABEL) -> tuple[float, int, int]:
    """(positive rate, negatives, total), computed by one aggregate; one row reaches the
    driver."""
    row = class_balance(df, label).first()
    return row["positive_rate"], row["n_negative"], row["n_total"]


def weight_expression(rate: float, label: str = LABEL):
    """Weight p for label 0 and 1 - p otherwise, so both classes weigh the same in
    total. With one class only, every weight is 0.0."""
    return F.when(F.col(label) == 0, F.lit(float(rate))).otherwise(F.lit(1.0 - float(rate)))


def class_weights(df: DataFrame, rate: float | None = None, label: str = LABEL,
                  weight: str = WEIGHT) -> DataFrame:
    """Append the class weight column. The positive rate is a scalar computed once
    (or passed in) and inlined as a literal: no join is needed."""
    if rate is None:
        rate, _, _ = positive_rate(df, label)
    rate = 0.0 if rate is None else rate
    return df.withColumn(weight, weight_expression(rate, label))


def require_two_classes(n_negative: int, n_total: int) -> None:
    """Refuse training input whose labels are all one class: every class weight would
    be 0 and the fit meaningless."""
    if n_total == 0 or n_negative == 0 or n_negative == n_total:
        raise ValueError(
            f"training input needs both classes; got {n_total - n_negative} positive and "
            f"{n_negative} negative rows"
        )
