"""Distinct users over any span of days, from small summaries kept per exchange and day.

A summary is a HyperLogLog sketch. Sketches of several days merge into that of the whole span,
so users who come back are counted once and the log is read only once. With `PRECISION` 14 an
estimate has a standard error of about 0.8%, and a sketch takes at most 16 KB.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRECISION = 14


def daily_user_summaries(impressions: DataFrame, group: str = "exchange") -> DataFrame:
    """(group, day, users): a sketch of the users with an impression on each UTC day. Impressions
    without a user don't count; a null group is one of its own."""
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / 86_400).cast("int"))
    # Hashed, because a sketch passes over empty texts.
    return impressions.where("user IS NOT NULL AND timestamp IS NOT NULL").groupBy(group, day.alias("day")).agg(
        F.hll_sketch_agg(F.xxhash64("user"), F.lit(PRECISION)).alias("users"))


def reach(summaries: DataFrame, periods: Sequence[int] = (1, 7, 28), group: str = "exchange") -> DataFrame:
    """(group, day, days, reach): estimated distinct users in the `days` days that end with `day`,
    for every day that has a summary. Late rows may be summarised by themselves and added to the
    table: several summaries of one day count as one."""
    daily = summaries.groupBy(group, "day").agg(F.hll_union_agg("users").alias("users"))
    number = F.unix_date("day")
    spans = [F.struct(F.lit(n).alias("days"), F.hll_sketch_estimate(F.hll_union_agg("users").over(
        Window.partitionBy(group).orderBy(number).rangeBetween(1 - n, 0))).alias("reach")) for n in periods]
    return daily.select(group, "day", F.array(*spans).alias("spans")).select(group, "day", F.inline("spans"))
