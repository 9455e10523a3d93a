"""Running class balance over an impression stream.

A stateful streaming aggregate keeps the counts in the checkpointed state store, so
a restarted query resumes from the last committed batch without counting any row
twice. Each micro-batch appends the current totals tagged with its batch id; a
batch replayed after a failure appends identical totals, so the latest state is
the row(s) with the highest batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwise.functions.cleaning import label_to_int
from clickwise.streaming.sources import impression_files


def start_balance(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                  max_files_per_trigger: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    stream = impression_files(spark, landing_dir, max_files_per_trigger)
    counts = stream.agg(
        F.count_if(label_to_int(F.col("label")) == 0).alias("n_negative"),
        F.count(F.lit(1)).alias("n_total"),
    )

    def append_totals(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
            .write.mode("append").parquet(output_dir)

    writer = (
        counts.writeStream.outputMode("complete").foreachBatch(append_totals)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_balance(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest totals: (n_negative, n_total, positive_rate)."""
    totals = spark.read.parquet(output_dir)
    last = totals.agg(F.max("batch_id").alias("batch_id"))
    return (
        totals.join(last, "batch_id").select("n_negative", "n_total").distinct()
        .withColumn("positive_rate", F.try_divide(
            (F.col("n_total") - F.col("n_negative")).cast("double"), F.col("n_total")))
    )
