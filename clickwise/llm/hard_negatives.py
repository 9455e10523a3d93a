"""Hard negatives: for pairs of like vectors, unlike ones that score nearly as high.

Anchors are dealt into blocks, and a minimum spanning tree joins those of a block. The score
of a vector v with an anchor differs from its score with the parent anchor by at most the
length of v times the length of the edge. So bounds on all scores follow from the parent's,
and only vectors whose bounds reach into a window of wanted scores are scored again.

Every block of anchors meets every slice of the vectors in a task of its own. A task returns a
few rows for each of its anchors, and the best of all slices are picked by a window function.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.llm.components import written

BLOCK_ANCHORS = 4096
SLICE_VECTORS = 1 << 15
_CHUNK = 4096  # vectors whose bounds are held at once, for each anchor on a path of the tree


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of whole doubles; shorter ones are filled up with zeros."""
    column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def spanning_tree(anchors: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """(anchor, parent, edge length) of the minimum spanning tree, parents first; the first
    anchor is its root and has itself as parent."""
    squares = np.einsum("ij,ij->i", anchors, anchors)
    nearest = np.full(len(anchors), np.inf)
    parent, new = np.zeros(len(anchors), np.int64), 0
    nearest[0] = -1.0
    yield 0, 0, 0.0
    for _ in range(len(anchors) - 1):
        distance = squares + squares[new] - 2.0 * (anchors @ anchors[new])
        closer = distance < nearest
        nearest[closer], parent[closer] = np.maximum(distance[closer], 0.0), new
        new = int(np.argmin(np.where(nearest < 0, np.inf, nearest)))
        nearest[new] = -1.0
        yield new, int(parent[new]), float(np.linalg.norm(anchors[new] - anchors[parent[new]]))


class _Best:
    """The highest scores met within [low, high]; of equal scores the smallest ids."""

    def __init__(self, most: int, low: float = -np.inf, high: float = np.inf):
        self.most, self.low, self.high = most, low, high
        self.scores, self.ids = np.zeros(0), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        inside = (scores >= self.low) & (scores <= self.high)
        scores, ids = np.concatenate([self.scores, scores[inside]]), np.concatenate([self.ids, ids[inside]])
        if len(scores) > self.most:
            least = -np.partition(-scores, self.most - 1)[self.most - 1]
            scores, ids = scores[scores >= least], ids[scores >= least]
            order = np.lexsort((ids, -scores))[:self.most]
            scores, ids = scores[order], ids[order]
            self.low = max(self.low, scores[-1])  # nothing below can enter any more
        self.scores, self.ids = scores, ids


def _search(anchors: np.ndarray, windows: list[list[_Best]], wanted, vectors: np.ndarray, ids: np.ndarray) -> None:
    """Fill every anchor's windows from `vectors`; `wanted(anchor, chunk)` tells which may enter them."""
    lengths = np.linalg.norm(vectors, axis=1)
    tree = list(spanning_tree(anchors))
    children: dict[int, list[tuple[int, float]]] = {}
    for anchor, parent, edge in tree[1:]:
        children.setdefault(parent, []).append((anchor, edge))
    for start in range(0, len(vectors), _CHUNK):
        chunk = slice(start, start + _CHUNK)
        part, length, part_ids = vectors[chunk], lengths[chunk], ids[chunk]
        exact = part @ anchors[0]
        waiting = [(0, 0.0, exact, exact)]
        while waiting:
            anchor, edge, low, high = waiting.pop()
            spread = edge * length * (1 + 1e-9)  # more than rounding can take away
            low, high = low - spread, high + spread
            near = np.zeros(len(part), bool)
            for window in windows[anchor]:
                near |= (high >= window.low) & (low <= window.high)
            near = np.flatnonzero(near & wanted(anchor, chunk))
            if len(near):
                scores = (part if len(near) > len(part) // 2 else part[near]) @ anchors[anchor]
                scores = scores[near] if len(scores) == len(part) else scores
                low[near] = high[near] = scores
                for window in windows[anchor]:
                    window.add(scores, part_ids[near])
            waiting.extend((child, length_, low, high) for child, length_ in children.get(anchor, ()))


def _columns(anchors: pa.Table, vectors: pa.Table) -> tuple[np.ndarray, ...]:
    width = max(int(t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max(initial=0))
                for t in (anchors, vectors))
    points, rows = _matrix(anchors["vector"], width), _matrix(vectors["vector"], width)
    reach = np.abs(points).max(initial=0) * np.abs(rows).max(initial=0) * max(1, width)
    if reach >= 2.0 ** 53:
        raise ValueError("components are too large for exact scores in double precision")
    labels = np.unique(np.concatenate([t["label"].to_numpy() for t in (anchors, vectors)]), return_inverse=True)[1]
    return points, rows, labels[:len(points)], labels[len(points):], anchors["id"].to_numpy(), vectors["id"].to_numpy()


def _find_positives(most: int):
    def run(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        if not anchors.num_rows or not vectors.num_rows:
            return pa.table({"anchor_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.int64())})
        points, rows, own, others, names, ids = _columns(anchors, vectors)
        windows = [[_Best(most)] for _ in points]
        _search(points, windows, lambda a, chunk: (others[chunk] == own[a]) & (ids[chunk] != names[a]), rows, ids)
        found = [w[0] for w in windows]
        return pa.table({"anchor_id": np.repeat(names, [len(f.ids) for f in found]),
                         "id": np.concatenate([f.ids for f in found]),
                         "score": np.concatenate([f.scores for f in found]).astype(np.int64)})
    return run


def _find_negatives(most: int, low: int, high: int):
    def run(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        out = {name: [] for name in ("anchor_id", "positive_id", "positive_score", "id", "score")}
        if anchors.num_rows and vectors.num_rows:
            points, rows, own, others, names, ids = _columns(anchors, vectors)
            positives = anchors["positives"].to_pylist()
            windows = [[_Best(most, -(-low * p["score"] // 100), high * p["score"] // 100) for p in near]
                       for near in positives]
            _search(points, windows, lambda a, chunk: others[chunk] != own[a], rows, ids)
            for name, near, found in zip(names.tolist(), positives, windows):
                for p, best in zip(near, found):
                    size = len(best.ids)
                    for column, values in zip(out.values(), ([name] * size, [p["id"]] * size, [p["score"]] * size,
                                                             best.ids.tolist(), best.scores.astype(np.int64).tolist())):
                        column.extend(values)
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})
    return run


def _meet(anchors: DataFrame, vectors: DataFrame, blocks: int, slices: int, search, schema: str) -> DataFrame:
    """Run `search` on every block of anchors with every slice of vectors."""
    def parts(name: str, count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)

    left = anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).select("*", parts("slice", slices))
    right = vectors.withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int")).select("*", parts("block", blocks))
    return left.groupBy("block", "slice").cogroup(right.groupBy("block", "slice")).applyInArrow(search, schema)


def _first(rows: DataFrame, keys: list[str], most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors
    among `vectors`, whose components are whole numbers.

    A vector's score with an anchor is their inner product; higher scores come first, then smaller
    ids. An anchor's positives are the first `positives` other vectors of its label. For each of
    them, the first `negatives` vectors of other labels are returned whose score lies within
    `window`, in per cent of the positive's. Fewer are returned where there are fewer.

    Rows with a null label, id or vector or a null component take no part. Of rows that repeat an
    id, the one with the least label, then vector counts. Shorter vectors count as if filled up
    with zeros. Scores that double precision can't hold exactly are an error. Other columns are
    ignored.
    """
    rows = written(
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                       F.col(vector_col).cast("array<double>").alias("vector"), is_anchor.alias("anchor"))
        .where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
        .groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*"), "whole-vectors")
    total, chosen = rows.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    blocks, slices = max(1, math.ceil(chosen / BLOCK_ANCHORS)), max(1, math.ceil(total / SLICE_VECTORS))
    anchors, others = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    near = _meet(anchors, others, blocks, slices, _find_positives(positives), "anchor_id long, id long, score long")
    near = written(_first(near, ["anchor_id"], positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct("id", "score")).alias("positives")), "positives")
    anchors = written(anchors.join(near.withColumnRenamed("anchor_id", "id"), "id"), "anchors")
    found = _meet(anchors, others, blocks, slices, _find_negatives(negatives, *window),
                  "anchor_id long, positive_id long, positive_score long, id long, score long")
    return _first(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
