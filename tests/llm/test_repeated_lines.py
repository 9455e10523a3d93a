"""Removal of shared lines, and the sorted runs that remember them."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from clickwise.llm.repeated_lines import drop_repeated_lines, line_runs
from clickwise.llm.sorted_runs import in_file_order
from clickwise.workspace import fresh_path

SCHEMA = "doc_id long, text string, id long, lines string"


def new_runs(spark, **options):
    return line_runs(spark, fresh_path(spark, "line-runs"), 4, **options)


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))


def plain(rows, min_docs=5):
    """The expected rows, by counting the documents of every line."""
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = "\n".join(x for x in lines if len(holders[key(x)]) < min_docs or max(holders[key(x)]) == i)
        dropped = sum(len(holders[key(x)]) >= min_docs and max(holders[key(x)]) != i for x in lines)
        yield i, len(lines), dropped, hashlib.sha256(kept.encode()).hexdigest(), kept


def test_lines_equal_a_plain_count(spark):
    rng = random.Random(3)  # made-up lines
    shared = ["Ä" + "x" * k + " tail of a line that many pages share" for k in range(1, 9)]
    forms = [str, str.upper, lambda s: f" \t{s}\r", lambda s: s + " ", lambda s: s[:39], lambda s: ""]
    rows = [(i, "\n".join(rng.choice(forms)(rng.choice(shared)) for _ in range(rng.randrange(1, 12)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "\n"), (103, "\n".join([shared[0]] * 5000 + ["end"])), (104, shared[0] + "\n")]
    docs = spark.createDataFrame([(*r, 1, "other") for r in rows], SCHEMA).repartition(5)
    got = drop_repeated_lines(docs, new_runs(spark), with_text=True).collect()
    assert sorted(map(tuple, got)) == sorted(plain(rows))
    assert any(r.n_dropped for r in got)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    line = "this made-up line is longer than forty code points"
    rows = [(1, line)] * 3 + [(None, line), (7, line), (7, line), (7, "other text")]
    got = drop_repeated_lines(spark.createDataFrame([(*r, 1, "") for r in rows], SCHEMA), new_runs(spark))
    assert sorted((r.doc_id or 0, r.n_lines, r.n_dropped) for r in got.collect()) == [
        (0, 1, 1), (1, 1, 1), (1, 1, 1), (1, 1, 1), (7, 1, 0), (7, 1, 0), (7, 1, 0)]
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA), new_runs(spark)).count() == 0


def test_later_batches_know_the_lines_of_earlier_ones(spark):
    runs = new_runs(spark, fanout=2)
    lines = [f"made-up line number {k} with more than forty code points" for k in range(3)]
    dropped = []
    for batch in range(6):
        docs = spark.createDataFrame([(10 * batch + i, "\n".join(lines[:1 + i]), 1, "") for i in range(2)], SCHEMA)
        dropped.append([r.n_dropped for r in drop_repeated_lines(docs, runs).orderBy("doc_id").collect()])
        runs.close()
        runs = line_runs(spark, runs.path, 4, fanout=2)
    # The first line is in two documents a batch, the second in one.
    assert dropped == [[0, 0], [0, 0], [1, 1], [1, 1], [1, 2], [1, 2]]
    assert sorted(runs.levels.values()) == [1, 2]
    totals = spark.read.parquet(*[f"{runs.path}/{run}" for run in runs.levels]).groupBy("digest").agg(
        F.sum("n_docs").alias("n"))
    assert sorted(r.n for r in totals.collect()) == [6, 12]


def test_runs_are_joined_without_a_shuffle_or_sort_of_theirs(spark):
    runs = new_runs(spark)
    digests = spark.range(5000).select(F.unhex(F.md5(F.col("id").cast("string"))).alias("digest"), F.lit(1).alias("n_docs"))
    runs.add(digests)
    with in_file_order(spark):
        plan = runs.never_met(digests)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert plan.count("Exchange ") == 1 and plan.count("Sort [") == 1  # the batch's own
