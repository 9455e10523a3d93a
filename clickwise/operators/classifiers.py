"""The four classifier families, as stock pyspark.ml estimators.

Every family trains on a feature table with `label` (0/1) and `features`, scores a
table into `probability` (of a click) and `prediction`, and saves and reloads with
MLlib's own writers. Fitting is distributed by MLlib (tree aggregates of gradients
or sufficient statistics); only model parameters reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (LogisticRegression, LogisticRegressionModel,
                                       MultilayerPerceptronClassificationModel,
                                       MultilayerPerceptronClassifier, NaiveBayes,
                                       NaiveBayesModel, RandomForestClassifier)
from pyspark.ml.feature import IndexToString, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.operators.features import label_indexer
from clickwise.operators.logistic import minimise_loss, model_of
from clickwise.schema import FEATURES, LABEL, WEIGHT


def vector_width(df: DataFrame, features: str = FEATURES) -> int:
    """Width of a vector column, read from its ML metadata (no pass over the data), or
    from the first row when the column carries none."""
    meta = df.schema[features].metadata.get("ml_attr", {})
    if "num_attrs" in meta:
        return int(meta["num_attrs"])
    attrs = meta.get("attrs", {})
    n = sum(len(v) for v in attrs.values())
    if n:
        return n
    first = df.select(features).first()
    if first is None:
        raise ValueError(f"vector column {features} carries no size metadata and no rows")
    return int(first[0].size)


def click_probability(probability: str = "probability"):
    """Probability of class 1 from an ML probability vector."""
    return vector_to_array(F.col(probability))[1]


# Logistic regression ---------------------------------------------------------------

# Predictions near the 0.5 threshold depend on reaching the least achievable log-loss, which
# takes some tens of iterations.
MAX_ITER = 20_000
TOL = 1e-9


def logistic_regression(max_iter: int = MAX_ITER, tol: float = TOL, weight: str | None = WEIGHT,
                        features: str = FEATURES, label: str = LABEL,
                        strength: float = 0.0) -> LogisticRegression:
    """Class-weighted binomial logistic regression with intercept. The weighted mean log-loss
    is minimised together with `strength` / 2 times the sum of squared coefficients, each in
    units of its slot's standard deviation."""
    lr = LogisticRegression(
        featuresCol=features, labelCol=label, family="binomial", maxIter=max_iter, tol=tol,
        regParam=strength, elasticNetParam=0.0, standardization=True, fitIntercept=True,
        threshold=0.5,
    )
    if weight:
        lr.setWeightCol(weight)
    return lr


def fit_logistic_history(df: DataFrame, max_iter: int = MAX_ITER, tol: float = TOL, weight: str | None = WEIGHT,
                         features: str = FEATURES, label: str = LABEL,
                         strength: float = 0.0) -> tuple[LogisticRegressionModel, list[float]]:
    """Fit the weighted logistic model, and tell the objective at the start and after each
    iteration. A fit that uses up its iterations has not converged and is refused."""
    rows = df.select(F.col(label).alias("label"), (F.col(weight) if weight else F.lit(1.0)).alias("weight"),
                     F.col(features).alias("features")).persist()
    try:
        found, losses = minimise_loss(rows, max_iter, tol, strength)
    finally:
        rows.unpersist()
    settings = logistic_regression(max_iter, tol, weight, features, label, strength)
    return model_of(settings, found[:-1], found[-1]), losses


def fit_logistic(df: DataFrame, **kwargs) -> LogisticRegressionModel:
    """The model of `fit_logistic_history` alone."""
    return fit_logistic_history(df, **kwargs)[0]


# Random forest ---------------------------------------------------------------------

def fit_forest(df: DataFrame, max_bins: int, num_trees: int = 100, max_depth: int = 10,
               index_features: bool = False, max_categories: int = 100, seed: int = 1234,
               features: str = FEATURES, label: str = LABEL,
               max_rows: int = 2_000_000) -> PipelineModel:
    """Unweighted random forest on the indexed label. `max_bins` must exceed the
    widest category dictionary (values plus the unknown index). With
    `index_features`, slots of at most `max_categories` values are first re-coded as
    categories; a value that only turns up when scoring counts as one more category.

    Wide dictionaries need many bins, and split search then looks at nearly all rows and
    keeps a histogram per bin; `max_rows` bounds that. Of a larger table about so many
    rows are drawn at random, by `seed`; smaller tables are used whole."""
    rows = df.count()
    if rows > max_rows:
        df = df.sample(max_rows / rows, seed)
    # Indexing, split search and training read the rows again, so they are encoded only once.
    df = df.persist()
    indexer = label_indexer(label, "indexedLabel", unknown="error").fit(df)
    stages = [indexer]
    forest_features = features
    if index_features:
        stages.append(VectorIndexer(inputCol=features, outputCol="indexedFeatures",
                                    maxCategories=max_categories, handleInvalid="keep"))
        forest_features = "indexedFeatures"
    stages.append(RandomForestClassifier(
        labelCol="indexedLabel", featuresCol=forest_features, numTrees=num_trees,
        maxDepth=max_depth, maxBins=max_bins, seed=seed,
    ))
    stages.append(IndexToString(inputCol="prediction", outputCol="predictedLabel",
                                labels=indexer.labelsArray[0]))
    model = Pipeline(stages=stages).fit(df)
    df.unpersist()
    return model


def forest_scores(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Score with a fitted forest pipeline: the prediction is mapped back to the
    label value, and probability is that of label 1."""
    scored = model.transform(df)
    labels = model.stages[0].labelsArray[0]
    position = labels.index("1") if "1" in labels else None
    probability = (vector_to_array(F.col("probability"))[position]
                   if position is not None else F.lit(0.0))
    return scored.withColumn("probability", probability).withColumn(
        "prediction", F.col("predictedLabel").cast("double")
    ).drop("indexedLabel", "indexedFeatures", "rawPrediction", "predictedLabel")


# Naive Bayes -----------------------------------------------------------------------

def fit_bayes(df: DataFrame, smoothing: float = 1.0, thresholds=(1.0, 100.0),
              weight: str | None = None, features: str = FEATURES,
              label: str = LABEL) -> NaiveBayesModel:
    """Multinomial naive Bayes with additive smoothing. With thresholds (1, 100) a
    click is predicted only when P(1) / 100 > P(0). Features must be non-negative."""
    nb = NaiveBayes(featuresCol=features, labelCol=label, modelType="multinomial",
                    smoothing=smoothing, thresholds=list(thresholds))
    if weight:
        nb.setWeightCol(weight)
    return nb.fit(df)


def non_negative(features: str = FEATURES):
    """True when no slot of the vector is negative (multinomial Bayes rejects those). Only stored
    values are looked at, as slots that a sparse vector leaves out are 0. A vector without slots is
    left out, and a missing one is kept for MLlib to refuse."""
    stored = F.unwrap_udt(F.col(features))
    return F.coalesce(F.array_min(stored["values"]) >= 0, stored["size"] > 0, stored.isNull())


# Perceptron ------------------------------------------------------------------------

TASK_BYTES = 256 * 1024 * 1024


def fit_perceptron(df: DataFrame, hidden=(10, 10), max_iter: int = 100, block_size: int = 128,
                   seed: int = 1234, features: str = FEATURES,
                   label: str = LABEL) -> MultilayerPerceptronClassificationModel:
    """Unweighted feed-forward network; the input width is read from the vector's
    metadata, so extra table columns never change it. Rows are spread over so many tasks
    that each holds at most about `TASK_BYTES` of them, since training keeps every slot of
    every row, zeros included."""
    layers = [vector_width(df, features), *hidden, 2]
    tasks = math.ceil(df.count() * layers[0] * 8 / TASK_BYTES)
    if tasks > 1:
        df = df.select(label, features).repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism))
    return MultilayerPerceptronClassifier(
        featuresCol=features, labelCol=label, layers=layers, blockSize=block_size,
        seed=seed, maxIter=max_iter,
    ).fit(df)


# Scoring ---------------------------------------------------------------------------

def scores(model, df: DataFrame) -> DataFrame:
    """Score with any fitted family: adds `probability` (of a click, a double) and
    `prediction`, dropping the raw score columns."""
    if isinstance(model, PipelineModel):
        return forest_scores(model, df)
    scored = model.transform(df)
    return scored.withColumn("probability", click_probability()).drop("rawPrediction")


LOADERS = {
    "logistic": LogisticRegressionModel.load,
    "forest": PipelineModel.load,
    "bayes": NaiveBayesModel.load,
    "perceptron": MultilayerPerceptronClassificationModel.load,
}


def save_model(model, path: str, overwrite: bool = False) -> None:
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_model(family: str, path: str):
    return LOADERS[family](path)
