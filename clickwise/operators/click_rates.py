"""Categories replaced by click rates that a row's own label has no part in."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.functions import taxonomy
from clickwise.functions.hashing import fold
from clickwise.operators.features import INTEREST_VECTOR, interest_vector
from clickwise.schema import CATEGORY_COLUMNS, FEATURES
from clickwise.workspace import current_version, intermediate_path, new_version

PRIOR_ROWS = 20
RATE_COLUMNS = [f"{c}Rate" for c in CATEGORY_COLUMNS]


def out_of_fold_click_rates(clean: DataFrame, folds: int = 3, seed: int = 1234, prior_rows: int = PRIOR_ROWS,
                            carry: Sequence[str] = ()) -> DataFrame:
    """(impid, label, fold, <category>Rate...) for every row of cleaned impressions.

    Rows are dealt into folds by their impid. A category becomes the click rate of its value in
    the other folds, drawn towards the click rate of all rows there as if by `prior_rows` more.
    So a value that the other folds lack gets just that rate. Null is a value of its own. Columns named in
    `carry` are passed through."""
    rows = clean.select("impid", "label", fold(seed, F.col("impid"), folds).alias("fold"), *carry, *CATEGORY_COLUMNS)
    sizes = {r["fold"]: (r["n"], r["clicks"]) for r in rows.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("clicks")).collect()}
    others = {f: [sum(s[i] for g, s in sizes.items() if g != f) for i in (0, 1)] for f in sizes}
    prior = F.coalesce(*[F.when(F.col("fold") == f, F.lit(clicks / n)) for f, (n, clicks) in others.items() if n],
                       F.lit(None).cast("double"))

    # All values are counted in one pass. Each column's counts are stored by themselves, so that Spark
    # sees how small they are and need not shuffle the rows by a value that many of them share.
    path, value = intermediate_path(rows.sparkSession, "fold-counts"), Window.partitionBy("column", "value")
    values = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in CATEGORY_COLUMNS])
    rows.select("label", F.col("fold").alias("own"), F.inline(values)).groupBy("column", "value", "own").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("clicks"),
    ).select("column", "value", "own", (F.sum("n").over(value) - F.col("n")).alias("n"),
             (F.sum("clicks").over(value) - F.col("clicks")).alias("clicks"),
             ).write.partitionBy("column").parquet(path)
    stored = rows.sparkSession.read.schema("value string, own int, n long, clicks long, column string").parquet(path)

    def with_rate(table: DataFrame, column: str) -> DataFrame:
        counts = stored.where(F.col("column") == column).drop("column")
        rate = (F.col("clicks") + prior_rows * prior) / (F.col("n") + prior_rows)
        return table.join(counts, F.col(column).cast("string").eqNullSafe(F.col("value")) & (F.col("fold") == F.col("own"))).withColumn(
            f"{column}Rate", rate).drop("value", "own", "n", "clicks", column)

    return reduce(with_rate, CATEGORY_COLUMNS, rows)


def rate_features(rows: DataFrame, out: str = FEATURES) -> DataFrame:
    """Add the feature vector with click rates in the slots of the category indexes. `rows` has the
    rate columns, `interests` and `bidfloor`."""
    return VectorAssembler(inputCols=[INTEREST_VECTOR, *RATE_COLUMNS, "bidfloor"], outputCol=out, handleInvalid="error").transform(
        interest_vector(rows)).drop(INTEREST_VECTOR)


class RateEncoder:
    """Click rates of all category values of a training table, to encode other impressions with.

    `rates` holds (column, value, rate), with values as text. `prior` is the click rate of all
    rows, which unseen values get. Rates are looked up with joins; Spark broadcasts a column's
    rates if they are small."""

    feature_names = [*taxonomy.vocabulary("legacy"), *RATE_COLUMNS, "bidfloor"]

    def __init__(self, rates: DataFrame, prior: float):
        self.rates, self.prior = rates, prior

    @classmethod
    def fit(cls, clean: DataFrame, prior_rows: int = PRIOR_ROWS) -> "RateEncoder":
        prior = clean.agg(F.avg("label")).first()[0] or 0.0
        values = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in CATEGORY_COLUMNS])
        rate = (F.sum("label") + prior_rows * F.lit(float(prior))) / (F.count(F.lit(1)) + prior_rows)
        return cls(clean.select("label", F.inline(values)).groupBy("column", "value").agg(rate.alias("rate")), float(prior))

    def transform(self, clean: DataFrame) -> DataFrame:
        """Add the rate columns and the feature vector."""
        for column, out in zip(CATEGORY_COLUMNS, RATE_COLUMNS):
            own = self.rates.where(F.col("column") == column).select(F.col("value").alias("_value"), F.col("rate").alias("_rate"))
            clean = clean.join(own, F.col(column).cast("string").eqNullSafe(F.col("_value")), "left").withColumn(
                out, F.coalesce("_rate", F.lit(self.prior))).drop("_value", "_rate")
        return rate_features(clean)

    def save(self, path: str, overwrite: bool = False) -> None:
        spark = self.rates.sparkSession
        with new_version(spark, path, overwrite) as root:
            self.rates.write.parquet(f"{root}/rates")
            spark.createDataFrame([(self.prior,)], "prior double").write.parquet(f"{root}/prior")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RateEncoder":
        root = current_version(spark, path)
        return cls(spark.read.parquet(f"{root}/rates"), spark.read.parquet(f"{root}/prior").first()["prior"])
