"""Data profiles that guard the encoder and the classifiers.

All profiles are single-pass aggregates with map-side partial aggregation; where a
profile needs one row per slot or per value, the per-row data is exploded into
(key, value) pairs first and aggregated by key, so a hot key costs one row per
partition in the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.stat import Summarizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions import taxonomy
from clickwise.functions.cleaning import empty_after_trim, label_to_int
from clickwise.operators.dictionaries import category_value_counts
from clickwise.schema import CATEGORY_COLUMNS, FEATURES
from clickwise.workspace import ensure_checkpoint_dir


def ctr_by_category(clean: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """(column, value, rows, clicks, ctr) for every value of every category, null being
    its own value. `clean` has the 0/1 label of clean_impressions."""
    counts = category_value_counts(clean, columns, label="label")
    return counts.withColumn("ctr", F.col("clicks") / F.col("rows"))


def category_cardinality(clean: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """(column, distinct_values, null_rows): exact distinct non-null values and null rows
    per category, from the same per-value counts as the dictionaries."""
    counts = category_value_counts(clean, columns)
    return counts.groupBy("column").agg(
        F.count("value").alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0))
        .cast("bigint").alias("null_rows"),
    )


def approx_category_cardinality(clean: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS,
                                rsd: float = 0.01) -> DataFrame:
    """(column, approx_distinct): HyperLogLog++ estimates with relative standard
    deviation `rsd`, one fixed-size sketch per column and partition."""
    row = clean.agg(*[
        F.approx_count_distinct(F.col(c).cast("string"), rsd).alias(c) for c in columns
    ])
    stacked = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    return row.selectExpr(f"stack({len(columns)}, {stacked}) AS (column, approx_distinct)")


def category_drift(trained: DataFrame, landed: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """(column, scored_rows, null_rows, unseen_rows, unseen_values, shift): how the categories of
    `landed` differ from those of `trained`, both cleaned. Unseen values are non-null and in no
    trained row. `shift` is half the sum of the differences between the two sides' shares of
    every value, null included: 0 for equal distributions, 1 for disjoint ones, and null if a
    side has no rows."""
    none = F.lit(0).cast("bigint")
    values = category_value_counts(trained, columns).withColumn("landed", none).withColumnRenamed("rows", "trained") \
        .unionByName(category_value_counts(landed, columns).withColumn("trained", none)
                     .withColumnRenamed("rows", "landed")) \
        .groupBy("column", "value").agg(F.sum("trained").alias("trained"), F.sum("landed").alias("landed"))
    ensure_checkpoint_dir(trained.sparkSession)
    values = values.checkpoint()
    # One row per column.
    totals = values.groupBy("column").agg(F.sum("trained").alias("_trained"), F.sum("landed").alias("_landed"))
    unseen = F.col("value").isNotNull() & (F.col("trained") == 0)
    difference = F.abs(F.try_divide(F.col("trained"), F.col("_trained")) - F.try_divide(F.col("landed"), F.col("_landed")))
    return values.join(F.broadcast(totals), "column").groupBy("column").agg(
        F.sum("landed").alias("scored_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("landed")).otherwise(0)).alias("null_rows"),
        F.sum(F.when(unseen, F.col("landed")).otherwise(0)).alias("unseen_rows"),
        F.count_if(unseen).alias("unseen_values"),
        (F.sum(difference) / 2).alias("shift"))


def interest_code_counts(impressions: DataFrame, vocabulary_name: str = "complete") -> DataFrame:
    """(code, rows, clicks, in_vocabulary) for every interest token sent: tokens are
    comma-separated and trimmed, empty ones dropped, counted once per row."""
    codes = list(taxonomy.vocabulary(vocabulary_name))
    tokens = impressions.select(
        F.explode(F.array_distinct(taxonomy.interest_tokens(F.col("interests")))).alias("code"),
        (label_to_int(F.col("label")) == 1).alias("_click"),
    )
    return tokens.groupBy("code").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("_click").alias("clicks"),
    ).withColumn("in_vocabulary", F.col("code").isin(codes))


def interest_flag_counts(impressions: DataFrame, vocabulary_name: str = "legacy",
                         match: str = "substring") -> DataFrame:
    """(slot, code, rows, clicks) for every vocabulary slot, slots never set included."""
    codes = taxonomy.vocabulary(vocabulary_name)
    spark = impressions.sparkSession
    set_slots = impressions.select(
        F.explode(taxonomy.interest_slots(F.col("interests"), vocabulary_name, match)).alias("slot"),
        (label_to_int(F.col("label")) == 1).alias("_click"),
    ).groupBy("slot").agg(F.count(F.lit(1)).alias("rows"), F.count_if("_click").alias("clicks"))
    # The slot list is the vocabulary itself: fixed size, independent of the data.
    slots = spark.createDataFrame(list(enumerate(codes)), "slot int, code string")
    return F.broadcast(slots).join(set_slots, "slot", "left").select(
        "slot", "code",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
    )


def ctr_by_interest_code(impressions: DataFrame) -> DataFrame:
    """For every interest token sent: rows, clicks and click rate, the legacy slots that its text
    sets, and, for codes of the legacy vocabulary, the same figures over the impressions whose
    interests contain the text anywhere (flag_rows, flag_clicks, flag_ctr; null for others)."""
    sent = interest_code_counts(impressions).drop("in_vocabulary")
    # Two codes fill two slots each, with equal counts. One row per code of a fixed vocabulary.
    flags = interest_flag_counts(impressions).groupBy("code").agg(
        F.max("rows").alias("flag_rows"), F.max("clicks").alias("flag_clicks"))
    return sent.join(F.broadcast(flags), "code", "left").select(
        "code", "rows", "clicks", (F.col("clicks") / F.col("rows")).alias("ctr"),
        taxonomy.interest_slots(F.col("code")).alias("slots"),
        "flag_rows", "flag_clicks", (F.col("flag_clicks") / F.col("flag_rows")).alias("flag_ctr"))


def feature_slot_summary(features: DataFrame, names: Sequence[str],
                         column: str = FEATURES) -> DataFrame:
    """(slot, name, nonzero_rows, min_value, max_value, mean_value) over all rows, zeros
    of sparse vectors included. Uses MLlib's vector Summarizer: one aggregate whose
    buffer is a few arrays of the vector's width."""
    summarizer = Summarizer.metrics("numNonZeros", "min", "max", "mean", "count")
    stats = features.agg(summarizer.summary(F.col(column)).alias("_s")).select(
        vector_to_array("_s.numNonZeros").alias("nz"),
        vector_to_array("_s.min").alias("mn"),
        vector_to_array("_s.max").alias("mx"),
        vector_to_array("_s.mean").alias("mean"),
        F.col("_s.count").alias("n"),
    )
    name_array = F.array(*[F.lit(n) for n in names])
    exploded = stats.select(
        F.posexplode(F.arrays_zip("nz", "mn", "mx", "mean")).alias("slot", "_v"), "n"
    )
    empty = F.col("n") == 0
    return exploded.select(
        F.col("slot").cast("int").alias("slot"),
        F.element_at(name_array, F.col("slot") + 1).alias("name"),
        F.col("_v.nz").cast("bigint").alias("nonzero_rows"),
        F.when(empty, F.lit(0.0)).otherwise(F.col("_v.mn")).alias("min_value"),
        F.when(empty, F.lit(0.0)).otherwise(F.col("_v.mx")).alias("max_value"),
        F.when(empty, F.lit(0.0)).otherwise(F.col("_v.mean")).alias("mean_value"),
    )


CHECKS = [
    "rows", "null_label", "positive", "negative_bidfloor", "nan_bidfloor", "short_size",
    "long_size", "null_size_element", "empty_interests", "single_class",
]


def validate_training_input(impressions: DataFrame) -> DataFrame:
    """(check, rows) for the conditions that make training or later steps fail or
    mislead; one aggregate over the raw impressions."""
    col = F.col
    size_n = F.size(col("size"))
    first_two = F.slice(col("size"), 1, 2)
    label01 = label_to_int(col("label"))
    agg = impressions.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(col("label").isNull()).alias("null_label"),
        F.count_if(col("label")).alias("positive"),
        F.count_if(col("bidfloor") < 0).alias("negative_bidfloor"),
        F.count_if(F.isnan(col("bidfloor"))).alias("nan_bidfloor"),
        F.count_if(col("size").isNull() | (size_n < 2)).alias("short_size"),
        F.count_if(size_n > 2).alias("long_size"),
        F.count_if(F.coalesce(F.exists(first_two, lambda x: x.isNull()), F.lit(False)))
        .alias("null_size_element"),
        F.count_if(empty_after_trim(col("interests"))).alias("empty_interests"),
        F.count_if(label01 == 1).alias("_clicked"),
    ).withColumn(
        "single_class",
        F.when((col("_clicked") == 0) | (col("_clicked") == col("rows")), F.lit(1))
        .otherwise(F.lit(0)).cast("bigint"),
    )
    stacked = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in CHECKS)
    return agg.selectExpr(f"stack({len(CHECKS)}, {stacked}) AS (check, rows)")
