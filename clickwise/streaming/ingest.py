"""Continuous ingestion of landed impression lines into a typed table and a quarantine.

Two streaming queries read the same landing folder: one appends the parsed rows to
the table, the other appends unreadable lines to the quarantine. Each writes with
Spark's file sink, whose commit log makes the output exactly-once across stops and
restarts (readers see only committed files), and each records its progress in its
own checkpoint folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickwise.sources.json_lines import parse_lines, rejected_lines
from clickwise.streaming.sources import landed_lines


@dataclass
class IngestPaths:
    landing: str
    table: str
    quarantine: str
    checkpoints: str


def start_ingest(spark: SparkSession, paths: IngestPaths, max_files_per_trigger: int | None = None,
                 available_now: bool = True,
                 processing_time: str | None = None) -> list[StreamingQuery]:
    """Start the table and quarantine queries. With `available_now` they process
    everything landed so far, in batches of `max_files_per_trigger` files, then stop;
    otherwise they keep running on `processing_time` triggers."""
    lines = landed_lines(spark, paths.landing, max_files_per_trigger)
    outputs = [
        (parse_lines(lines), paths.table, "table"),
        (rejected_lines(lines), paths.quarantine, "quarantine"),
    ]
    queries = []
    for frame, target, name in outputs:
        writer = (
            frame.writeStream.format("parquet").outputMode("append")
            .option("path", target)
            .option("checkpointLocation", f"{paths.checkpoints}/{name}")
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        queries.append(writer.start())
    return queries


def run_ingest(spark: SparkSession, paths: IngestPaths, max_files_per_trigger: int | None = None) -> None:
    """Process everything landed so far and wait for both queries to finish."""
    for q in start_ingest(spark, paths, max_files_per_trigger, available_now=True):
        q.awaitTermination()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Committed rows of a file-sink output folder."""
    return spark.read.parquet(path)
