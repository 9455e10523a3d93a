"""Hard negatives against a comparison of every anchor with every vector."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwise.llm import hard_negatives
from clickwise.llm.hard_negatives import mine_hard_negatives, spanning_tree

SCHEMA = "vec_id long, embedding array<double>, label string, id int, score string, anchor int"


def plain(rows, every, positives=5, negatives=10, low=30, high=90):
    known = {i: (np.array(v, dtype=np.int64), label) for i, v, label in rows
             if i is not None and v is not None and label is not None and None not in v}
    out = []
    for a, (anchor, own) in known.items():
        if a % every:
            continue
        ranked = sorted((-int(anchor @ v), i, label) for i, (v, label) in known.items() if i != a)
        for s, p, _ in [r for r in ranked if r[2] == own][:positives]:
            inside = [r for r in ranked if r[2] != own and low * -s <= 100 * -r[0] <= high * -s]
            out += [(a, p, k, i, -s, -t) for k, (t, i, _) in enumerate(inside[:negatives], 1)]
    return sorted(out)


def table(spark, rows):
    return spark.createDataFrame([(*r, 7, "x", 0) for r in rows], SCHEMA)


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_pairs_equal_a_comparison_of_all_vectors(spark, monkeypatch, spread):
    """Many small blocks and slices, of clustered and of scattered vectors, with ties."""
    rng = np.random.default_rng(4)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "SLICE_VECTORS", 150)
    centres = rng.normal(size=(6, 8)) * 40
    rows = [(i, np.round(centres[i % 6] + spread * 40 * rng.normal(size=8)).tolist(), "abc"[rng.integers(3)])
            for i in range(600)]
    rows += [(600 + i, rows[0][1], "abc"[i % 3]) for i in range(60)]  # copies of one vector
    rows += [(700, None, "a"), (705, [1.0, None], "a"), (710, [0.0] * 8, "a"), (715, [5.0] * 8, None), (None, [1.0] * 8, "a")]
    got = mine_hard_negatives(table(spark, rows), F.col("vec_id") % 5 == 0).collect()
    assert sorted(map(tuple, got)) == plain(rows, 5)


def test_bounds_spare_scores_of_clustered_vectors():
    """Anchors that lie close together need few vectors scored again."""
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(size=(4000, 16)) * 100)
    anchors = np.round(vectors[0] + rng.normal(size=(50, 16)))
    offered = []

    class Window(hard_negatives._Best):
        def add(self, scores, ids):
            offered.append(len(scores))
            super().add(scores, ids)

    top = (vectors @ anchors[0]).max() * 0.9
    windows = [[Window(10, 0.5 * top, top)] for _ in anchors]
    hard_negatives._search(anchors, windows, lambda a, chunk: np.ones(4000, bool), vectors, np.arange(4000))
    assert sum(offered) < 0.2 * 50 * 4000
    for anchor, (window,) in zip(anchors, windows):
        scores = vectors @ anchor
        inside = [i for i in np.lexsort((np.arange(4000), -scores)) if 0.5 * top <= scores[i] <= top]
        assert sorted(window.ids) == sorted(inside[:10])


def test_tree_spans_repeated_points():
    points = np.array([[0.0, 0.0], [5.0, 0.0], [0.0, 0.0], [5.0, 1.0]])
    tree = list(spanning_tree(points))
    assert sorted(a for a, _, _ in tree) == [0, 1, 2, 3]
    assert sum(edge for _, _, edge in tree) == 6.0


def test_repeated_ids_short_vectors_and_empty_tables(spark):
    rows = [(0, [10.0], "a"), (1, [9.0, 3.0], "a"), (1, [9.0, 3.0], "b"), (2, [5.0, 1.0], "b"), (2, [5.0, 1.0], "b")]
    got = mine_hard_negatives(table(spark, rows), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 90, 50)]
    assert mine_hard_negatives(table(spark, []), F.col("vec_id") == 0).count() == 0
