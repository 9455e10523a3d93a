"""Storing each landed impression once, however late and however often it is replayed.

Every batch looks up its own ids among the stored rows, of which only the id and order columns
are read. A small batch is broadcast by Spark, so that the stored rows are scanned but never
shuffled. Nothing has to be kept in memory between batches, and no id is forgotten.

A batch first writes its rows, under a name of its own, and then commits that name. Rows of an
attempt that broke off are never read, so a batch may run again after any failure.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickwise.schema import CORRUPT_COLUMN, LANDED_LINE_SCHEMA, LINE_SCHEMA
from clickwise.sources.json_lines import parse_lines
from clickwise.streaming.sources import landed_lines

ORIGIN = ("source_file", "line_no", "arrived_at")
_ORDER = "struct(arrived_at, source_file, line_no)"
_COMMITS = "batch long, attempt string"
_ROWS = T.StructType([
    *[LANDED_LINE_SCHEMA[c] for c in ORIGIN], *[f for f in LINE_SCHEMA.fields if f.name != CORRUPT_COLUMN],
    T.StructField("replaces", T.StructType([LANDED_LINE_SCHEMA[c] for c in ORIGIN[:2]])),
    T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())])


def _committed(spark: SparkSession, store: str) -> DataFrame:
    """Rows of committed batches. A batch that was committed twice holds the same rows twice, of
    which one attempt counts."""
    commits = spark.read.schema(_COMMITS).parquet(f"{store}/commits").groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return spark.read.schema(_ROWS).parquet(f"{store}/rows").join(commits, ["batch", "attempt"], "left_semi")


def store_unique(batch: DataFrame, number: int, store: str) -> None:
    """Add the impressions of a batch of landed lines that are not replays.

    Files that arrive at the same moment may come in either order. So a row may turn out to be
    earlier than the stored one of its id; it then says which row it replaces."""
    spark = batch.sparkSession
    rows = parse_lines(batch, keep=ORIGIN).where(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN).persist()
    first = rows.where("impid IS NOT NULL").groupBy("impid").agg(
        F.min_by(F.struct(*rows.columns), F.expr(_ORDER)).alias("row")).select("row.*")
    stored = _committed(spark, store).where((F.col("batch") < number) & F.col("impid").isNotNull())
    known = stored.select("impid", F.expr(_ORDER).alias("known")).join(first.select("impid"), "impid", "left_semi").groupBy(
        "impid").agg(F.min("known").alias("known"))
    new = first.join(known, "impid", "left").where(f"known IS NULL OR {_ORDER} < known").withColumn(
        "replaces", F.when(F.col("known").isNotNull(), F.struct("known.source_file", "known.line_no"))).drop("known")
    attempt = uuid.uuid4().hex
    new.unionByName(rows.where("impid IS NULL"), allowMissingColumns=True).withColumns(
        {"batch": F.lit(number).cast("long"), "attempt": F.lit(attempt)},
    ).write.mode("append").partitionBy("batch", "attempt").parquet(f"{store}/rows")
    spark.createDataFrame([(number, attempt)], _COMMITS).write.mode("append").parquet(f"{store}/commits")
    rows.unpersist()


def start_unique(spark: SparkSession, landing: str, store: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Store the impressions of everything landed so far, then stop; a later start goes on from there."""
    spark.createDataFrame([], _ROWS).write.mode("append").partitionBy("batch", "attempt").parquet(f"{store}/rows")
    spark.createDataFrame([], _COMMITS).write.mode("append").parquet(f"{store}/commits")
    return landed_lines(spark, landing, max_files_per_trigger).writeStream.foreachBatch(
        lambda batch, number: store_unique(batch, number, store),
    ).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def unique_impressions(spark: SparkSession, store: str) -> DataFrame:
    """The stored impressions: of all rows with one id the first to arrive, and those without an id."""
    rows = _committed(spark, store)
    replaced = rows.where("replaces IS NOT NULL").select("replaces.*")
    return rows.join(replaced, ["source_file", "line_no"], "left_anti").drop("replaces", "batch", "attempt")
