"""Loading the named input tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "impressions")


def impression_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "impression_lines")


def partner_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "partner_lines")


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "holdout_scores")
