"""Fitting a weighted logistic regression in a few passes over the rows, by Newton's method.

Impressions make a badly conditioned table: rare interest codes nearly separate the classes, and
some slots repeat others. Methods that only follow the gradient need thousands of passes there. One
pass can also tell how the loss curves, since that takes no more than the products of the slots
with each other, which Spark adds up; then some tens of passes do.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import SparkContext
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import Interaction, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keeps steps finite along slots that repeat others, in units of each slot's own curvature.
DAMPING = 1e-10


def model_of(settings: LogisticRegression, coefficients: np.ndarray, intercept: float) -> LogisticRegressionModel:
    """A model with given coefficients and the columns and threshold of `settings`."""
    context, estimator = SparkContext.getOrCreate(), settings._to_java()
    model = context._jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
        estimator.uid(), _py2java(context, Vectors.dense(coefficients)), float(intercept))
    return LogisticRegressionModel._from_java(estimator.copyValues(model, estimator.extractParamMap()))


@dataclass
class Surface:
    """The mean loss at a point, with its gradient and curvature; the intercept comes last."""

    loss: float
    gradient: np.ndarray
    curvature: np.ndarray


def _surface(rows: DataFrame, model: LogisticRegressionModel, total: float) -> Surface:
    """One pass over `rows` (label, weight, features). Each row becomes one vector, such that the
    products of these vectors' slots add up to all three parts."""
    score = vector_to_array("rawPrediction")[1]
    scored = model.transform(rows).select("features", "label", "weight", score.alias("score"))
    margin = F.when(F.col("label") == 1, F.col("score")).otherwise(-F.col("score"))
    size = F.exp(-F.abs("score"))
    scored = scored.select(
        "features", F.lit(1.0).alias("one"),
        # p (1 - p) for the click probability p, and what the label and the loss are next to it.
        (F.sqrt("weight") * F.sqrt(size) / (1 + size)).alias("root"),
        (F.when(F.col("label") == 1, 1.0).otherwise(-1.0) * (1 + F.exp(-margin))).alias("pull"),
        (F.sqrt(F.log1p(size) + F.greatest(-margin, F.lit(0.0))) * (1 + size) / F.sqrt(size)).alias("loss"))
    joined = VectorAssembler(inputCols=["features", "one", "pull", "loss"], outputCol="row").transform(scored)
    vectors = Interaction(inputCols=["root", "row"], outputCol="vector").transform(joined).select("vector")
    products = RowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector")).computeGramianMatrix().toArray() / total
    return Surface(products[-1, -1], -products[:-2, -2], products[:-2, :-2])


def _step(at: Surface) -> np.ndarray:
    """The way to the lowest point of the parabola that fits the loss here."""
    weight, shared = at.curvature[-1, -1], at.curvature[:-1, -1]
    curvature = at.curvature[:-1, :-1] - np.outer(shared, shared) / weight
    gradient = at.gradient[:-1] - shared * at.gradient[-1] / weight
    # A constant slot leaves nothing but rounding errors, and gets no coefficient.
    varies = np.diag(curvature) > 1e-12 * np.diag(at.curvature)[:-1]
    scale = np.sqrt(np.diag(curvature)[varies])
    scaled = curvature[np.ix_(varies, varies)] / np.outer(scale, scale) + DAMPING * np.eye(len(scale))
    step = np.zeros(len(at.gradient))
    step[:-1][varies] = -np.linalg.solve(scaled, gradient[varies] / scale) / scale
    step[-1] = -(at.gradient[-1] + shared @ step[:-1]) / weight
    return step


def minimise_loss(rows: DataFrame, max_iter: int, tol: float, strength: float) -> tuple[np.ndarray, list[float]]:
    """Coefficients with the intercept last, and the objective at the start and after each step, of
    a logistic regression on `rows` (label, weight, features), which are read some tens of times.

    The objective is the weighted mean log-loss plus `strength` / 2 times the sum of squared
    coefficients, each in units of its slot's standard deviation. The search ends when another step
    would gain less than `tol` of it."""
    spread, total, ones = rows.agg(
        Summarizer.metrics("std").summary(F.col("features"), F.col("weight"))["std"], F.sum("weight"),
        F.sum(F.when(F.col("label") == 1, F.col("weight")).otherwise(0.0))).first()
    if not total:
        raise ValueError("logistic regression needs rows with a positive weight")
    point = np.zeros(len(spread) + 1)
    if ones in (0.0, total):
        point[-1] = np.inf if ones else -np.inf
        return point, [0.0]
    point[-1] = np.log(ones / (total - ones))
    penalty = np.append(strength * spread.toArray() ** 2, 0.0)

    def look(at: np.ndarray) -> Surface:
        found = _surface(rows, model_of(LogisticRegression(), at[:-1], at[-1]), total)
        return Surface(float(found.loss + penalty @ at ** 2 / 2), found.gradient + penalty * at,
                       found.curvature + np.diag(penalty))

    here, losses, last_gain, stretched = look(point), [], np.inf, False
    while True:
        losses.append(here.loss)
        step = _step(here)
        gain = -here.gradient @ step / 2
        # Where the classes can be separated wholly, the loss itself goes to nothing.
        if gain <= tol * max(here.loss, 1e-3 * losses[0]):
            return point, losses
        if len(losses) > max_iter:
            raise RuntimeError(f"logistic regression did not converge within {max_iter} iterations")
        # Where a slot separates the classes, the lowest point is infinitely far and each plain step
        # gains the same share. Every other step is then a longer one.
        stretched = not stretched and gain > 0.2 * last_gain
        length = 6.0 if stretched else 1.0
        ahead = look(point + length * step)
        while not ahead.loss <= here.loss:
            length /= 4
            if length < 1e-6:
                raise RuntimeError("logistic regression did not converge: no step lowers the loss")
            ahead = look(point + length * step)
        point, here, last_gain = point + length * step, ahead, gain
