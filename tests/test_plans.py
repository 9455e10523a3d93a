"""Physical plans stay scalable: pruned scans, no Python in the hot path, broadcast
lookups with checked sizes, and whole results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clickwise import jobs, tables
from clickwise.operators.cleaning import clean_impressions
from clickwise.operators.dictionaries import fit_dictionaries
from clickwise.operators.features import FeatureEncoder
from clickwise.operators.profiling import interest_code_counts


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_encoding_is_jvm_only_and_broadcasts_small_dictionaries(spark, small_dir):
    clean = clean_impressions(tables.impressions(spark, small_dir))
    encoder = FeatureEncoder.fit(clean)
    plan = plan_text(encoder.transform(clean))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("BroadcastHashJoin") == 10
    assert "SortMergeJoin" not in plan


def test_large_dictionaries_fall_back_to_a_shuffled_join(spark, small_dir):
    clean = clean_impressions(tables.impressions(spark, small_dir))
    d = fit_dictionaries(clean, ["publisher"], broadcast_limit=0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = d.index(clean, ["publisher"])._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in plan


def test_scan_reads_only_the_needed_columns(spark, small_dir):
    plan = plan_text(jobs.clean_type(spark, small_dir))
    assert "ReadSchema: struct<impid:string,type:string>" in plan or \
        "struct<impid:string,type:string>" in plan


def test_interest_profile_aggregates_partially_before_the_shuffle(spark, small_dir):
    plan = plan_text(interest_code_counts(tables.impressions(spark, small_dir)))
    assert plan.count("HashAggregate") >= 2


def test_fitted_encoder_reproduces_features_after_reload(spark, small_dir, out_dir):
    clean = clean_impressions(tables.impressions(spark, small_dir))
    encoder = FeatureEncoder.fit(clean)
    encoder.save(out_dir + "/enc")
    again = FeatureEncoder.load(spark, out_dir + "/enc")
    a = encoder.transform(clean).select("impid", F.col("features").alias("a"))
    b = again.transform(clean).select("impid", F.col("features").alias("b"))
    pairs = a.join(b, "impid").collect()
    assert pairs and all(r["a"] == r["b"] for r in pairs)
    assert FeatureEncoder.load_or_fit(clean, out_dir + "/enc").feature_names == encoder.feature_names


def test_every_row_is_kept_when_scoring(spark, small_dir):
    lines = tables.impression_lines(spark, small_dir)
    nonblank = lines.where("line <> ''").count()
    assert jobs.read_impressions(spark, small_dir).count() == nonblank
