"""Persistent rows keyed by a digest, kept in levelled sorted runs.

A run is a table bucketed and sorted by digest with one file per bucket, so a merge join
reads it in order, without a shuffle or a sort. Each batch adds one run to the lowest level.
A level that has filled up is merged into one run of the next level, so a row is rewritten
only as often as there are levels, and the number of runs grows with the logarithm of the
number of batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.workspace import current_version, new_version

_FILE_ORDER = "spark.sql.legacy.bucketedTableScan.outputOrdering"


@contextmanager
def in_file_order(spark: SparkSession) -> Iterator[None]:
    """Queries that run in this block rely on the order of rows within bucket files."""
    before = spark.conf.get(_FILE_ORDER)
    spark.conf.set(_FILE_ORDER, "true")
    try:
        yield
    finally:
        spark.conf.set(_FILE_ORDER, before)


class SortedRuns:
    """Runs of rows (digest binary, `value` long) in the folder `path` of shared storage. Runs written there earlier are opened again and must be opened with the
    same number of `buckets`. Choose them so that one bucket of all rows fits a task.

    A level holds fewer than `fanout` runs; `combine` turns the rows of merged runs into those
    to keep, by default all. A batch that fails half-way leaves the runs as they were."""

    def __init__(self, spark: SparkSession, path: str, value: str, buckets: int, fanout: int = 4,
                 combine: Callable[[DataFrame], DataFrame] = lambda rows: rows):
        self.spark, self.path, self.value, self.buckets = spark, path, value, buckets
        self.fanout, self.combine = fanout, combine
        version = current_version(spark, path)
        self.levels = {} if version is None else {
            r["run"]: r["level"] for r in spark.read.schema("run string, level int").parquet(version).collect()}
        for run in self.levels:
            spark.sql(f"CREATE TABLE IF NOT EXISTS {run} (digest BINARY, {value} BIGINT) USING parquet "
                      f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}/{run}'")

    def tables(self) -> list[DataFrame]:
        """The runs, oldest first."""
        return [self.spark.table(run) for run in sorted(self.levels, key=self.levels.get, reverse=True)]

    def never_met(self, rows: DataFrame) -> DataFrame:
        """The `rows` whose digest no run holds. Run it in `in_file_order`."""
        dealt = rows.repartition(self.buckets, "digest") if self.levels else rows
        return reduce(lambda left, run: left.join(run.hint("merge"), "digest", "left_anti"), self.tables(), dealt)

    def met(self, rows: DataFrame) -> DataFrame:
        """The other `rows`, once for each run that holds their digest, with its value. Run it in
        `in_file_order`."""
        dealt = rows.repartition(self.buckets, "digest")
        none = rows.where("false").withColumn(self.value, F.lit(None).cast("long"))
        return reduce(DataFrame.union, [dealt.join(run.hint("merge"), "digest") for run in self.tables()], none)

    def _write(self, rows: DataFrame) -> str:
        run = f"run_{uuid.uuid4().hex}"
        (rows.repartition(self.buckets, "digest").write.bucketBy(self.buckets, "digest").sortBy("digest")
         .option("path", f"{self.path}/{run}").saveAsTable(run))
        return run

    def add(self, rows: DataFrame) -> None:
        """Add a run of `rows`, one per digest, and merge the levels that this fills."""
        levels, level = {**self.levels, self._write(rows): 0}, 0
        while len(full := [run for run, at in levels.items() if at == level]) >= self.fanout:
            # Read as plain files: Spark 4.1 groups a union of bucketed tables wrongly where it drops
            # their bucketed scans after it has planned without a shuffle.
            files = self.spark.read.parquet(*[f"{self.path}/{run}" for run in full])
            merged = self._write(self.combine(files))
            levels = {run: at for run, at in levels.items() if at != level} | {merged: level + 1}
            level += 1
        listed = ", ".join(f"('{run}', {at})" for run, at in levels.items())
        with new_version(self.spark, self.path, overwrite=True) as version:
            self.spark.sql(f"SELECT * FROM VALUES {listed} AS runs(run, level)").write.parquet(version)
        self.close(set(self.levels) - set(levels))
        self.levels = levels

    def close(self, runs: set[str] | None = None) -> None:
        """Take the runs out of the session's catalog. Their files stay."""
        for run in self.levels if runs is None else runs:
            self.spark.sql(f"DROP TABLE IF EXISTS {run}")
