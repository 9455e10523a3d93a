"""Reach, unique impressions, model intervals, ablation and rate encoding against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwise import jobs, tables
from clickwise.operators.cleaning import clean_impressions
from clickwise.operators.intervals import model_difference_intervals
from clickwise.operators.reach import daily_user_summaries, reach
from clickwise.plans.holdout import train_and_test
from clickwise.schema import LANDED_LINE_SCHEMA
from clickwise.streaming.unique import start_unique, unique_impressions


def plain_reach(rows):
    users = defaultdict(set)
    for exchange, at, user in rows:
        if user is not None:
            users[exchange, at // 86_400].add(user)
    return {(e, dt.date(1970, 1, 1) + dt.timedelta(day), n): len(set().union(*(users.get((e, day - i), ()) for i in range(n))))
            for e, day in users for n in (1, 7, 28)}


def test_reach_is_close_to_exact_counts(spark, small_dir):
    expected = plain_reach([(r.exchange, r.timestamp, r.user) for r in tables.impressions(spark, small_dir).collect()])
    found = {tuple(r)[:3]: r.reach for r in jobs.reach_by_exchange(spark, small_dir).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in expected.items())


def test_reach_of_many_users_and_of_late_rows(spark):
    day = F.expr("86400 * (id % 40)").alias("timestamp")
    log = spark.range(400_000).select(F.lit(None).cast("string").alias("exchange"), day,
                                      F.expr("CAST(id DIV 3 AS STRING)").alias("user"))
    odd = spark.createDataFrame([("x", 5, ""), ("x", 6, " "), ("x", 7, None), ("x", 86_400, ""), ("y", 9, None)],
                                "exchange string, timestamp long, user string")
    log = log.union(odd)
    late = F.pmod(F.xxhash64("user"), F.lit(9)) == 0
    summaries = daily_user_summaries(log.where(late)).union(daily_user_summaries(log.where(~F.coalesce(late, F.lit(False)))))
    found = {tuple(r)[:3]: r.reach for r in reach(summaries).collect()}
    expected = plain_reach(map(tuple, log.collect()))
    assert found.keys() == expected.keys() and ("y", dt.date(1970, 1, 1), 1) not in found
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in expected.items())
    assert found["x", dt.date(1970, 1, 2), 7] == 2


def land(spark, folder, lines):
    """One Parquet file per (source_file, arrived_at), dated by its arrival."""
    for (source, at), own in lines.items():
        rows = [(source, i, dt.datetime.fromtimestamp(at, dt.timezone.utc), line) for i, line in enumerate(own, 1)]
        path = f"{folder}/{source}"
        spark.createDataFrame(rows, LANDED_LINE_SCHEMA).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(f"{path}/{name}", (at, at))


@pytest.mark.parametrize("files_per_batch", [1, 2, None])
def test_replays_are_stored_once_whatever_the_batches(spark, out_dir, files_per_batch):
    # Made-up lines: replays in one file, in the next and weeks later, with other values; no ids; broken lines.
    a, b, c = ('{"impid": "%s", "city": "%s"}' % pair for pair in (("a", "1"), ("a", "2"), ("c", "3")))
    day = 86_400
    first = {("z", 10 * day): [a, b, "{oops", "", "{}"], ("y", 11 * day): [b, "{}", c]}
    # Files that arrive together: the one that comes first by name counts, whichever is read first.
    second = {("n", 60 * day): [c, '{"impid": "t", "city": "late"}'], ("m", 60 * day): ['{"impid": "t", "city": "early"}']}
    for wave in (first, second):
        land(spark, f"{out_dir}/landing", wave)
        start_unique(spark, f"{out_dir}/landing/*", f"{out_dir}/store", f"{out_dir}/checkpoint", files_per_batch).awaitTermination()
    found = unique_impressions(spark, f"{out_dir}/store").collect()
    assert sorted((r.source_file, r.line_no, r.impid, r.city) for r in found if r.impid) == [
        ("m", 1, "t", "early"), ("y", 3, "c", "3"), ("z", 1, "a", "1")]
    assert sorted((r.source_file, r.line_no) for r in found if r.impid is None) == [("y", 2), ("z", 5)]


def test_a_broken_off_batch_leaves_nothing_behind(spark, out_dir):
    land(spark, f"{out_dir}/landing", {("f", 86_400): ['{"impid": "a"}', '{"impid": "b"}']})
    start = lambda checkpoint: start_unique(spark, f"{out_dir}/landing/*", f"{out_dir}/store", f"{out_dir}/{checkpoint}").awaitTermination()
    start("one")
    stored = spark.read.parquet(f"{out_dir}/store/rows").where("batch = 0").drop("batch", "attempt")
    stored.withColumns({"batch": F.lit(1), "attempt": F.lit("broken")}).write.mode("append").partitionBy(
        "batch", "attempt").parquet(f"{out_dir}/store/rows")
    start("two")  # the same batch again, as after a stop between its commit and the stream's own
    assert sorted(r.impid for r in unique_impressions(spark, f"{out_dir}/store").collect()) == ["a", "b"]


def plain_metrics(rows):
    n = len(rows)
    precision = 0.0
    for c in {label for label, _ in rows}:
        predicted = [label for label, prediction in rows if prediction == c]
        precision += sum(label == c for label, _ in rows) / n * (predicted.count(c) / len(predicted) if predicted else 0.0)
    return {"accuracy": sum(a == b for a, b in rows) / n, "weighted_precision": precision}


def test_intervals_are_those_of_redrawn_impressions(spark):
    rng = random.Random(3)
    rows = []
    for i in range(120):
        label = float(rng.random() < 0.3)
        for model, skill in (("a", 0.9), ("b", 0.7), ("B", 0.7)):
            if rng.random() < 0.9:
                rows += [(f"i{i}", model, label, label if rng.random() < skill else 1 - label)] * rng.choice((1, 1, 2))
    odd = [("i1", "a", None, 1.0), ("i1", "b", 1.0, None), ("i2", "c", None, None)]
    schema = "impid string, model string, label double, prediction double"
    found = model_difference_intervals(spark.createDataFrame(rows + odd, schema)).collect()
    assert {(r.model_a, r.model_b) for r in found} == {("B", "a"), ("B", "b"), ("a", "b")} and len(found) == 6
    rng.shuffle(rows)
    again = model_difference_intervals(spark.createDataFrame(rows, schema).repartition(5)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, found))

    own = defaultdict(lambda: {"a": [], "b": []})
    for impid, model, label, prediction in rows:
        if model in ("a", "b"):
            own[impid][model].append((label, prediction))
    ids = sorted(own)
    difference = lambda drawn, metric: (plain_metrics([r for i in drawn for r in own[i]["a"]])[metric]
                                        - plain_metrics([r for i in drawn for r in own[i]["b"]])[metric])
    for r in found:
        if (r.model_a, r.model_b) == ("a", "b"):
            assert r.impressions == len(ids) and r.difference == pytest.approx(difference(ids, r.metric))
            low, high = np.quantile([difference(rng.choices(ids, k=len(ids)), r.metric) for _ in range(3000)], (0.025, 0.975))
            slack = 0.15 * (high - low) + 1 / len(ids)
            assert abs(r.low - low) < slack and abs(r.high - high) < slack
    assert model_difference_intervals(spark.createDataFrame([], schema)).count() == 0
