"""Hand-derived answers on small made-up rows, odd values included."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from clickwise.functions import cleaning as C
from clickwise.functions import taxonomy
from clickwise.operators import evaluation as E
from clickwise.operators.balance import class_weights, require_two_classes
from clickwise.operators.columns import (drop_columns, ensure_columns, keep_columns,
                                         require_not_null)
from clickwise.operators.dictionaries import fit_dictionaries
from clickwise.operators.features import index_vector
from clickwise.schema import IMPRESSION_COLUMNS, IMPRESSION_SCHEMA
from clickwise.workspace import fresh_path, intermediate_path, intermediate_tables


def test_vocabularies_follow_the_rule():
    complete = taxonomy.complete_vocabulary()
    legacy = taxonomy.legacy_vocabulary()
    assert len(complete) == 392 and len(set(complete)) == 392
    assert len(legacy) == 391 and len(set(legacy)) == 389
    assert legacy[16] == legacy[53] == "IAB2-8"
    assert legacy[83] == legacy[148] == "IAB9"
    assert "IAB24" not in legacy and "IAB24" in complete


def test_split_size(spark):
    df = spark.createDataFrame(
        [([320, 50],), (None,), ([1, 2, 3],), ([300],), ([],), ([320, None],)], "size array<bigint>")
    got = [(r[0], r[1]) for r in df.select(C.size_element(F.col("size"), 0),
                                           C.size_element(F.col("size"), 1)).collect()]
    assert got == [(320, 50), (0, 0), (1, 2), (300, 0), (0, 0), (320, 0)]


def test_clean_type_os_bidfloor_labels(spark):
    df = spark.createDataFrame(
        [(None, "iOS", None, True, 1), ("CLICK", " ios", 1.5, False, 0), ("click", None, -1.0, None, 2),
         ("0", "Android ", float("nan"), None, None), ("video", "ANDROID", 0.0, True, 1)],
        "type string, os string, bidfloor double, label boolean, n int")
    rows = df.select(C.clean_type(F.col("type")), C.normalize_os(F.col("os")),
                     C.fill_bidfloor(F.col("bidfloor")), C.label_to_int(F.col("label")),
                     C.label_to_double(F.col("n"))).collect()
    assert [r[0] for r in rows] == ["4", "4", "click", "0", "video"]
    assert [r[1] for r in rows] == ["IOS", " IOS", None, "ANDROID ", "ANDROID"]
    assert [r[2] for r in rows][:3] == [0.0, 1.5, -1.0] and math.isnan(rows[3][2])
    assert [r[3] for r in rows] == [1, 0, 0, 0, 1]
    assert [r[4] for r in rows] == [1.0, 0.0, 0.0, 0.0, 1.0]


def test_app_site_flags_and_render_array(spark):
    df = spark.createDataFrame([("app", [320, 50]), ("site", [1, None]), ("App", []), (None, None)],
                               "appOrSite string, size array<bigint>")
    rows = df.select(C.is_value(F.col("appOrSite"), "app"), C.is_value(F.col("appOrSite"), "site"),
                     C.render_array(F.col("size"))).collect()
    assert [tuple(r) for r in rows] == [(1, 0, "[320,50]"), (0, 1, "[1,null]"), (0, 0, "[]"),
                                       (0, 0, None)]


@pytest.mark.parametrize("interests,substring,token", [
    (None, [], []),
    ("", [], []),
    ("IAB17-12", ["IAB1", "IAB17", "IAB17-1", "IAB17-12"], ["IAB17-12"]),
    ("IAB7,IAB4-8,IAB24", ["IAB2", "IAB4"], ["IAB4-8", "IAB7", "IAB24"]),
    ("IAB2-8,IAB9", ["IAB2", "IAB2-8", "IAB2-8", "IAB9", "IAB9"], ["IAB2-8", "IAB9"]),
    ("iab3-1, IAB 9,,IAB17-120 ,", ["IAB1", "IAB17", "IAB17-1", "IAB17-12"], []),
])
def test_interest_flags(spark, interests, substring, token):
    df = spark.createDataFrame([(interests,)], "interests string")
    row = df.select(taxonomy.interest_slots(F.col("interests"), "legacy", "substring").alias("s"),
                    taxonomy.interest_slots(F.col("interests"), "complete", "token").alias("t")).first()
    legacy, complete = taxonomy.legacy_vocabulary(), taxonomy.complete_vocabulary()
    assert [legacy[i] for i in row["s"]] == substring
    assert sorted(complete[i] for i in row["t"]) == sorted(token)
    # Brute force: the substring rule over every slot.
    expected = [i for i, code in enumerate(legacy) if interests and code in interests]
    assert row["s"] == expected


def test_slot_indexes_of_the_documented_case(spark):
    df = spark.createDataFrame([("IAB2-8,IAB9",)], "interests string")
    assert df.select(taxonomy.interest_slots(F.col("interests"))).first()[0] == [8, 16, 53, 83, 148]


def test_dictionary_ranks_as_text_with_unknown_last(spark):
    df = spark.createDataFrame([(320,), (1024,), (0,), (50,), (None,)], "size0 bigint")
    d = fit_dictionaries(df, ["size0"])
    probe = spark.createDataFrame([(0,), (1024,), (320,), (50,), (None,), (7,)], "size0 bigint")
    got = [r[0] for r in d.index(probe, ["size0"], ["i"]).select("i").collect()]
    assert sorted(zip([0, 1024, 320, 50, None, 7], got), key=str) == sorted(
        [(0, 0.0), (1024, 1.0), (320, 2.0), (50, 3.0), (None, 4.0), (7, 4.0)], key=str)


def test_dictionary_rank_matches_sorted_distinct_on_many_partitions(spark):
    values = [f"v{(i * 7919) % 997:04d}" for i in range(3000)] + ["Ä", "A", " a", "a"]
    df = spark.createDataFrame([(v,) for v in values], "c string").repartition(7)
    d = fit_dictionaries(df, ["c"])
    got = {r["value"]: r["index"] for r in d.table.collect()}
    expected = {v: float(i) for i, v in enumerate(sorted(set(values), key=lambda s: s.encode()))}
    assert got == expected and d.sizes["c"] == len(expected)


def test_index_vector_recodes_low_cardinality_slots(spark):
    df = spark.createDataFrame([(Vectors.dense([-1.0, 1.0]),), (Vectors.dense([0.0, 2.0]),),
                                (Vectors.dense([5.0, 3.0]),), (Vectors.dense([5.0, 4.0]),)],
                               ["features"])
    got = [r[0].toArray().tolist() for r in index_vector(df, 3).select("indexedFeatures").collect()]
    assert got == [[1.0, 1.0], [0.0, 2.0], [2.0, 3.0], [2.0, 4.0]]


def test_class_weights_balance_and_single_class(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "label int")
    assert [r[0] for r in class_weights(df).select("classWeightCol").collect()] == [0.25, 0.25, 0.25, 0.75]
    zeros = spark.createDataFrame([(0,), (0,)], "label int")
    assert [r[0] for r in class_weights(zeros).select("classWeightCol").collect()] == [0.0, 0.0]
    with pytest.raises(ValueError):
        require_two_classes(2, 2)


def test_metrics_on_a_known_confusion(spark):
    pairs = [(0.0, 0.0)] * 5 + [(0.0, 1.0)] * 2 + [(1.0, 0.0)] + [(1.0, 1.0)] * 2
    df = spark.createDataFrame(pairs, "label double, prediction double")
    m = E.summary_metrics(df).first()
    assert m["rows"] == 10 and m["accuracy"] == pytest.approx(0.7)
    assert m["weighted_precision"] == pytest.approx(0.733333, abs=1e-6)
    assert m["weighted_recall"] == pytest.approx(0.7)
    conf = {(r[0], r[1]): r[2] for r in E.confusion_matrix(df).collect()}
    assert conf == {(0.0, 0.0): 5, (0.0, 1.0): 2, (1.0, 0.0): 1, (1.0, 1.0): 2}


def test_metrics_with_no_rows_are_null(spark):
    df = spark.createDataFrame([], "label double, prediction double")
    m = E.summary_metrics(df).collect()
    assert len(m) == 1 and m[0]["accuracy"] is None and m[0]["rows"] == 0


def test_confusion_matrix_includes_zero_pairs(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (1.0, 0.0)], "label double, prediction double")
    conf = {(r[0], r[1]): r[2] for r in E.confusion_matrix(df).collect()}
    assert conf == {(0.0, 0.0): 2, (0.0, 1.0): 0, (1.0, 0.0): 1, (1.0, 1.0): 0}


def test_column_operations(spark):
    df = spark.createDataFrame([("a", "iOS", 5)], "impid string, os string, extra int")
    padded = ensure_columns(df)
    assert padded.columns == IMPRESSION_COLUMNS + ["extra"]
    assert padded.schema["size"].dataType == IMPRESSION_SCHEMA["size"].dataType
    assert keep_columns(padded, ["label", "size", "nonexistent", "appOrSite"]).columns == [
        "appOrSite", "label", "size"]
    with pytest.raises(ValueError, match="nope"):
        drop_columns(padded, ["impid", "nope"])
    filled = spark.createDataFrame([(None,), (3,)], "x bigint").select(
        F.coalesce(F.col("x"), F.lit(0).cast("bigint")).alias("x"))
    checked = require_not_null(filled, ["x"])
    assert checked.schema["x"].nullable is False and [r[0] for r in checked.collect()] == [0, 3]
    with pytest.raises(Exception, match="x holds a null"):
        require_not_null(spark.createDataFrame([(None,)], "x bigint"), ["x"]).collect()


# Made-up landed lines for the test, including malformed ones.
LINES = [
    '{"impid":"a","appOrSite":"app","bidfloor":1.5,"interests":"IAB17-12","label":true,"os":"iOS","size":[320,50],"type":1}',
    '{"impid":"b","appOrSite":"site","label":false,"os":"android","type":"CLICK","bidfloor":2}',
    '{"impid":"c","id":99,"size":[300],"deal":"d1","city":"\\u00d1omi"}',
    '',
    '{oops',
    '{"impid":"e","size":"wide"}',
]


def test_only_intermediate_tables_of_the_block_are_removed(spark):
    def exists(path: str) -> bool:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)

    before, result = intermediate_path(spark, "before"), fresh_path(spark, "result")
    spark.range(3).write.parquet(before)
    with pytest.raises(ValueError), intermediate_tables(spark):
        within, never_written = intermediate_path(spark, "within"), intermediate_path(spark, "never")
        spark.range(5).write.parquet(within)
        spark.read.parquet(within).write.parquet(result)
        raise ValueError
    assert exists(before) and not exists(within) and not exists(never_written)
    assert spark.read.parquet(result).count() == 5
