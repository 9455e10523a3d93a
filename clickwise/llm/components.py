"""Connected components of a link table, found with joins and minimum aggregations.

Alternates two steps until the links form stars: every vertex hands its larger
neighbours to the smallest vertex it knows, then its smaller ones. The number of
rounds grows with the logarithm of the longest path. Minima are pre-aggregated before
the shuffle and adaptive execution splits the joins of a vertex with many links, so a
hot vertex never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.workspace import intermediate_path


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to a fresh table in the shared folder and read it back, which cuts its
    lineage and lets several steps read it without computing it again. The table stays unless
    the caller works in `intermediate_tables`."""
    path = intermediate_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex of `links` (a long, b long), the component
    being the smallest vertex reachable. Repeated links, both directions and links of a
    vertex to itself are allowed; an empty table gives no rows."""
    links = written(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a <> b").distinct(), "links")
    before = _state(links)
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        links = written(
            small.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
            .union(least.select("a", "least")).distinct(), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("vertex"), F.col("b").alias("component")).union(
        roots.select("b", "b"))
