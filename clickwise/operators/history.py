"""What is known of a user before an impression, and what repeated impressions in a day bring.

Both work by user and day, so that a user with very many impressions is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _day(timestamp: str) -> Column:
    return F.floor(F.col(timestamp) / 86_400).alias("day")


def _totals(over) -> list[Column]:
    """The totals of `found` and `clicked_first` and the latest row that has any, over a window."""
    return [F.sum("found").over(over), F.sum("clicked_first").over(over), F.max("latest").over(over)]


def attach_user_history(landed: DataFrame, impressions: DataFrame) -> DataFrame:
    """Each landed row's source_file, line_no, impid, user and timestamp, with the history that its
    user has in `impressions` before that second: earlier_impressions and earlier_clicks (distinct
    impids), last_timestamp, and last_clicked, whether anything was clicked then. Without history,
    or with a null user or timestamp, the counts are 0 and the others null."""
    known = impressions.where("user IS NOT NULL AND timestamp IS NOT NULL").select(
        "user", "impid", "timestamp", F.coalesce("label", F.lit(False)).alias("clicked"))
    # An impression counts from its first row on, and as clicked from its first clicked row on.
    first = known.groupBy("user", "impid").agg(
        F.min("timestamp").alias("seen"), F.min(F.when(F.col("clicked"), F.col("timestamp"))).alias("clicked"))
    marks = first.select("user", F.expr("stack(2, seen, 1, 0, clicked, 0, 1) AS (timestamp, found, clicked_first)")).where(
        "timestamp IS NOT NULL").select("*", F.lit(False).alias("clicked"))
    seconds = marks.unionByName(known.select("user", "timestamp", "clicked", F.lit(0).alias("found"), F.lit(0).alias("clicked_first")))
    seconds = seconds.groupBy("user", "timestamp").agg(
        F.sum("found").alias("found"), F.sum("clicked_first").alias("clicked_first"), F.max("clicked").alias("clicked"))
    steps = seconds.select("user", _day("timestamp"), "timestamp", "found", "clicked_first",
                           F.struct("timestamp", "clicked").alias("latest"))

    rows = landed.select("source_file", "line_no", "impid", "user", "timestamp", _day("timestamp"))
    unknown = rows.where("user IS NULL OR timestamp IS NULL").drop("day")
    rows = rows.where("user IS NOT NULL AND timestamp IS NOT NULL")
    days = steps.groupBy("user", "day").agg(F.sum("found").alias("found"), F.sum("clicked_first").alias("clicked_first"),
                                            F.max("latest").alias("latest"))
    days = days.unionByName(rows.select("user", "day").distinct(), allowMissingColumns=True)
    earlier_days = Window.partitionBy("user").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    found, clicked, latest = _totals(earlier_days)
    days = days.select("user", "day", found.alias("days_found"), clicked.alias("days_clicked"),
                       latest.alias("days_latest")).distinct()

    earlier_today = Window.partitionBy("user", "day").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -1)
    found, clicked, latest = _totals(earlier_today)
    today = rows.withColumn("landed", F.lit(True)).unionByName(steps, allowMissingColumns=True).select(
        "*", found.alias("today_found"), clicked.alias("today_clicked"), latest.alias("today_latest")).where("landed")
    whole = today.join(days, ["user", "day"], "left")
    latest = F.coalesce("today_latest", "days_latest")
    return whole.select(
        "source_file", "line_no", "impid", "user", "timestamp",
        (F.coalesce("today_found", F.lit(0)) + F.coalesce("days_found", F.lit(0))).alias("earlier_impressions"),
        (F.coalesce("today_clicked", F.lit(0)) + F.coalesce("days_clicked", F.lit(0))).alias("earlier_clicks"),
        latest["timestamp"].alias("last_timestamp"), latest["clicked"].alias("last_clicked")).union(
        unknown.selectExpr("*", "0L", "0L", "CAST(NULL AS BIGINT)", "CAST(NULL AS BOOLEAN)"))


def frequency_cap_report(impressions: DataFrame) -> DataFrame:
    """How the click rate changes with a user's n-th impression of a UTC day, and what a cap at n
    would keep: (exposure, impressions, clicks, ctr, impression_share, click_share). Rows of one
    impression on one day are one exposure, at their earliest time, clicked if any of them is."""
    exposures = impressions.where("user IS NOT NULL").groupBy("user", _day("timestamp"), "impid").agg(
        F.min("timestamp").alias("at"), F.max(F.coalesce("label", F.lit(False))).alias("clicked"))
    order = Window.partitionBy("user", "day").orderBy("at", "impid")
    counts = exposures.select("clicked", F.row_number().over(order).cast("long").alias("exposure")).groupBy("exposure").agg(
        F.count(F.lit(1)).alias("impressions"), F.count_if("clicked").alias("clicks"))
    # One row per number: as many as the busiest user's impressions of one day.
    everything, so_far = Window.partitionBy(), Window.orderBy("exposure")

    def share(name: str) -> Column:
        return F.try_divide(F.sum(name).over(so_far), F.sum(name).over(everything))

    return counts.select("exposure", "impressions", "clicks", (F.col("clicks") / F.col("impressions")).alias("ctr"),
                         share("impressions").alias("impression_share"), share("clicks").alias("click_share"))
