"""Category dictionaries: value -> index maps fitted and applied as DataFrames.

A dictionary ranks the distinct non-null values of a column in code-point order
(Spark's binary string order) from 0; null and unseen values take the unknown
index K, the number of distinct values. Fitting is distributed end to end: the
distinct values are range-partitioned and sorted by value, each partition numbers
its rows, and a tiny per-partition count table turns local positions into global
ranks. No dictionary is ever gathered into a single task or onto the driver.

Applying a dictionary is a left join on the value. A dictionary whose measured size
is under the broadcast limit is broadcast (a map-side hash join, no shuffle of the
impressions); a larger one falls back to a shuffled join, where adaptive execution
splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.workspace import ensure_checkpoint_dir, fresh_path

DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
# Rough per-entry cost of a broadcast hash relation row beyond the value bytes.
ENTRY_OVERHEAD_BYTES = 48


def category_value_counts(df: DataFrame, columns: Sequence[str],
                          label: str | None = None) -> DataFrame:
    """Rows (and clicks, when `label` is given) per (column, value), null being its
    own value. Values are compared as exact text; numbers are cast to decimal text.
    One scan; the aggregation is partial on the map side, so a hot value costs one
    row per partition in the shuffle."""
    entries = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"`{c}`").cast("string").alias("value"),
            *([(F.col(label) == 1).alias("_click")] if label else []),
        )
        for c in columns
    ]
    long = df.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
    aggs = [F.count(F.lit(1)).alias("rows")]
    if label:
        aggs.append(F.count_if(F.col("_click")).alias("clicks"))
    return long.groupBy("column", "value").agg(*aggs)


def rank_values(pairs: DataFrame, group: str = "column", value: str = "value",
                out: str = "index") -> DataFrame:
    """Add `out`, the 0-based rank of `value` within its `group`, ascending by value.
    Values must be distinct within a group.

    The pairs are range-partitioned and sorted; the sorted layout is checkpointed
    (so the positions are stable), then each row's rank is the number of the group's
    rows in earlier partitions plus its position within its own partition."""
    ensure_checkpoint_dir(pairs.sparkSession)
    placed = (
        pairs.repartitionByRange(group, value)
        .sortWithinPartitions(group, value)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint()
    )
    spans = placed.groupBy("_part", group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        "_part", group, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base")
    )
    # `spans` has one row per (partition, group): bounded by the partition count.
    return (
        placed.join(F.broadcast(spans), ["_part", group])
        .withColumn(out, (F.col("_base") + F.col("_pos") - F.col("_first")).cast("double"))
        .drop("_part", "_pos", "_first", "_base")
    )


@dataclass
class Dictionaries:
    """Fitted dictionaries: `table` holds (column, value, index, rows) for every
    distinct non-null value; `sizes` the unknown index K per column; `nbytes` the
    value bytes per column, which decides broadcasting."""

    table: DataFrame
    sizes: dict[str, int]
    nbytes: dict[str, int] = field(default_factory=dict)
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT

    @property
    def columns(self) -> list[str]:
        return list(self.sizes)

    def entries(self, include_unknown: bool = True) -> DataFrame:
        """The dictionaries as (column, value, index) rows, plus one row per column
        with a null value holding the unknown index when `include_unknown`."""
        known = self.table.select("column", "value", "index")
        if not include_unknown:
            return known
        spark = self.table.sparkSession
        unknown = spark.createDataFrame(
            [(c, None, float(k)) for c, k in self.sizes.items()],
            "column string, value string, index double",
        )
        return known.unionByName(unknown)

    def fits_broadcast(self, column: str) -> bool:
        estimate = self.nbytes.get(column, 0) + ENTRY_OVERHEAD_BYTES * self.sizes.get(column, 0)
        return estimate <= self.broadcast_limit

    def index(self, df: DataFrame, columns: Sequence[str],
              outputs: Sequence[str] | None = None) -> DataFrame:
        """Replace or add index columns: `outputs[i]` is the index of `columns[i]`;
        null and unseen values get the column's K. An output equal to its input
        replaces it in place."""
        outputs = list(outputs) if outputs is not None else [f"{c}Index" for c in columns]
        for c, out in zip(columns, outputs):
            if c not in self.sizes:
                raise ValueError(f"no dictionary fitted for column {c}")
            value_col, index_col = f"_dv_{c}", f"_di_{c}"
            d = self.table.where(F.col("column") == F.lit(c)).select(
                F.col("value").alias(value_col), F.col("index").alias(index_col)
            )
            if self.fits_broadcast(c):
                d = F.broadcast(d)
            df = df.join(d, F.col(f"`{c}`").cast("string") == F.col(value_col), "left")
            df = df.withColumn(out, F.coalesce(F.col(index_col), F.lit(float(self.sizes[c]))))
            df = df.drop(value_col, index_col)
        return df

    def save(self, path: str, mode: str = "errorifexists") -> None:
        self.table.write.mode(mode).parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str,
             broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
             columns: Sequence[str] | None = None) -> "Dictionaries":
        table = spark.read.parquet(path)
        sizes, nbytes = _column_stats(table)
        if columns is not None:
            sizes = {c: sizes.get(c, 0) for c in columns}
        return cls(table, sizes, nbytes, broadcast_limit)


def _column_stats(table: DataFrame) -> tuple[dict[str, int], dict[str, int]]:
    """K and value bytes per column; one small row per column reaches the driver."""
    rows = table.groupBy("column").agg(
        F.count(F.lit(1)).alias("k"), F.sum(F.octet_length("value")).alias("b")
    ).collect()
    return {r["column"]: int(r["k"]) for r in rows}, {r["column"]: int(r["b"] or 0) for r in rows}


def fit_dictionaries(df: DataFrame, columns: Sequence[str], path: str | None = None,
                     label: str | None = None,
                     broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> Dictionaries:
    """Fit one dictionary per column in a single pass over `df` and write them as a
    table at `path` (a fresh shared folder when not given). Row (and click) counts
    per value ride along, so class balance needs no extra pass."""
    spark = df.sparkSession
    counts = category_value_counts(df, columns, label).where(F.col("value").isNotNull())
    ranked = rank_values(counts)
    target = path or fresh_path(spark, "dictionaries")
    ranked.write.parquet(target)
    table = spark.read.parquet(target)
    sizes, nbytes = _column_stats(table)
    sizes = {c: sizes.get(c, 0) for c in columns}
    return Dictionaries(table, sizes, nbytes, broadcast_limit)
