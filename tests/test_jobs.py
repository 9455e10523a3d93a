"""End-to-end properties of the training, scoring and streaming jobs on sf0.001."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickwise import jobs, tables
from clickwise.operators.classifiers import vector_width
from clickwise.plans.holdout import split_sides
from clickwise.schema import IMPRESSION_COLUMNS
from clickwise.streaming.balance import latest_balance, start_balance


def test_attach_predictions_keeps_every_raw_row(spark, small_dir):
    out = jobs.attach_predictions(spark, small_dir)
    raw = tables.impressions(spark, small_dir)
    assert out.count() == raw.count()
    assert out.drop("prediction").exceptAll(raw.select(*IMPRESSION_COLUMNS)).count() == 0


def test_split_is_stable_under_repartitioning(spark, small_dir):
    imps = tables.impressions(spark, small_dir)
    a = split_sides(imps).select("impid", "side")
    b = split_sides(imps.repartition(5)).select("impid", "side")
    assert a.exceptAll(b).count() == 0 and a.count() == imps.count()
    sides = a.groupBy("impid").agg(F.countDistinct("side").alias("n"))
    assert sides.where("n > 1").count() == 0


def test_holdout_metrics_are_consistent(spark, small_dir):
    m = {r["metric"]: r["value"] for r in jobs.holdout_evaluation(spark, small_dir).collect()}
    assert m["test_rows"] == m["n_0_0"] + m["n_0_1"] + m["n_1_0"] + m["n_1_1"]
    assert m["weighted_recall"] == pytest.approx(m["accuracy"])
    assert m["train_rows"] + m["test_rows"] == tables.impressions(spark, small_dir).count()


def test_perceptron_width_comes_from_metadata(spark, small_dir):
    table = jobs._prepare_features(tables.impressions(spark, small_dir)).table
    assert vector_width(table.withColumn("extra", F.lit(1))) == 402


def _land(lines, landing):
    (lines.repartition("source_file").sortWithinPartitions("line_no")
     .write.mode("append").partitionBy("source_file").parquet(landing))


def test_stream_balance_equals_batch_balance(spark, small_dir, out_dir):
    imps = tables.impressions(spark, small_dir)
    half = F.pmod(F.xxhash64("impid"), F.lit(2)) == 0
    for part in (imps.where(half), imps.where(~half)):
        part.repartition(3).write.mode("append").parquet(out_dir + "/landing")
        start_balance(spark, out_dir + "/landing", out_dir + "/totals", out_dir + "/cp",
                      max_files_per_trigger=1).awaitTermination()
    got = latest_balance(spark, out_dir + "/totals").collect()
    want = jobs.class_balance(spark, small_dir).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]
