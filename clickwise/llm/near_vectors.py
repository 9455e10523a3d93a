"""Near-duplicate embeddings by iterative quantisation and exact cosines.

Rotations learned from a sample turn vectors into balanced binary codes: each alternates
between rounding the rotated sample to signs and finding the rotation that best fits them.
Each hash table takes some bits of the codes as its key, as many as leave about 256 vectors
per key; the number of tables follows from the wanted recall and the angles after centring. Vectors that share a key in
any table are compared by their original components in double precision. A pair counts in
the first table that brings it together, so pairs are never listed or made distinct.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.components import connected_components, written

PER_KEY = 256
BLOCK = 1024


def learn_rotation(sample: np.ndarray, bits: int, seed: int, rounds: int = 30) -> np.ndarray:
    """A matrix that maps centred vectors to `bits` balanced code bits."""
    _, vectors = np.linalg.eigh(sample.T @ sample)
    projection = vectors[:, ::-1][:, :bits]
    projected = sample @ projection
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(projection.shape[1],) * 2))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(projected @ rotation).T @ projected)
        rotation = (left @ right).T
    return projection @ rotation


def tables_needed(sample: np.ndarray, mean: np.ndarray, threshold: float, width: int, recall: float) -> int:
    """How many hash tables with keys of `width` bits bring together the wanted share of pairs right
    at the threshold. Codes are made of centred vectors. Where vectors share a direction, centring
    shortens them and widens the angle of a pair, so each needs more tables."""
    squared = np.maximum(((sample - mean) ** 2).sum(axis=1), 1e-12)
    cosine = np.clip(1 - (1 - threshold) / squared, 0, 1)
    apart = 1 - (1 - np.arccos(cosine) / math.pi) ** width
    low, high = 0, 1
    while 1 - (apart ** high).mean() < recall:
        low, high = high, 2 * high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (low, middle) if 1 - (apart ** middle).mean() >= recall else (middle, high)
    return high


def _unit(batch_column: pa.Array) -> np.ndarray | None:
    """A vector's components at unit length in double precision, or None if it has no direction."""
    if batch_column is None or not len(batch_column) or any(v is None for v in batch_column):
        return None
    vector = np.array(batch_column, np.float64)
    if not np.isfinite(vector).all() or not vector.any():
        return None
    vector = vector / np.abs(vector).max()
    return vector / np.linalg.norm(vector)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_unit(v) for v in batch.column(1).to_pylist()]
        yield pa.record_batch([batch.column(0), pa.array([None if v is None else v.tobytes() for v in found], pa.binary())],
                              names=["id", "unit"])


def _compare(threshold: float):
    """Links between the sides of a block: for each vector their number, weighted by copies, and
    the smallest id of its connected part of the block."""
    def run(block: pd.DataFrame) -> pd.DataFrame:
        left, right = np.flatnonzero(block["left"]), np.flatnonzero(~block["left"])
        same = not len(right)  # a block against itself
        right = left if same else right
        units = np.stack([np.frombuffer(u) for u in block["unit"]])
        keys, table = np.stack(block["keys"].to_numpy()), int(block["table"].iloc[0])
        ids, copies = block["id"].to_numpy(), block["copies"].to_numpy()
        linked = units[left] @ units[right].T >= threshold
        if same:
            np.fill_diagonal(linked, False)
        again = linked.copy()
        for earlier in range(table):  # pairs that an earlier table has brought together
            again &= keys[left, earlier][:, None] != keys[right, earlier][None, :]
        number = np.zeros(len(ids), np.int64)
        number[left] += again @ copies[right]
        if not same:
            number[right] += again.T @ copies[left]
        root = ids.copy()
        while True:
            low = root.copy()
            low[left] = np.minimum(low[left], np.where(linked, root[right][None, :], np.iinfo(np.int64).max).min(axis=1))
            low[right] = np.minimum(low[right], np.where(linked, low[left][:, None], np.iinfo(np.int64).max).min(axis=0))
            if (low == root).all():
                break
            root = low
        keep = (number > 0) | (root != ids)
        return pd.DataFrame({"id": ids[keep], "n": number[keep], "root": root[keep]})
    return run


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           threshold: float = 0.9, recall: float = 0.97, max_sample: int = 10_000) -> DataFrame:
    """(id_col, n_links, component_id, kept) for every row of `vectors`.

    Vectors are linked when the cosine of their angle is at least `threshold`; no pair below it
    is linked, and a pair right at it is found with about the probability `recall`, closer ones
    more surely. With two or three components code bits depend on each other, and about 0.9 of all
    pairs are found. `n_links` counts the other rows linked directly, `component_id` is the smallest
    id reachable, and that row is kept. Null, empty and zero vectors and those with a null or
    non-finite component are linked with nothing. Vectors of different lengths are an error.
    Repeated rows are linked rows. The rotations are learned from at most about `max_sample`
    vectors chosen by a hash of the id; all vectors are indexed. Other columns are ignored.
    """
    units = written(vectors.select(F.col(id_col).cast("long"), F.col(vector_col)).mapInArrow(
        _units, "id long, unit binary"), "unit-vectors")
    classes = written(units.where("unit IS NOT NULL").groupBy("unit").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vector-classes")
    total = classes.count()
    share = int(1_000_000 * min(1.0, max_sample / max(1, total)))
    rows = classes.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share).select("unit").toArrow()["unit"].to_pylist()
    found = classes.select("id", F.lit(0).cast("long").alias("n"), F.col("id").alias("root")).limit(0)
    if len(rows) > 1:
        sample = np.stack([np.frombuffer(r) for r in rows])
        mean = sample.mean(axis=0)
        width = max(1, math.ceil(math.log2(max(2, total / PER_KEY))))
        tables = tables_needed(sample, mean, threshold, width, recall)
        # A code has at most a bit per component; where a key takes more, several codes make it up.
        per_code = max(min(width, sample.shape[1]), sample.shape[1] // width * width)
        rotation = np.hstack([learn_rotation(sample - mean, per_code, seed)
                              for seed in range(-(-tables * width // per_code))])[:, :tables * width]

        def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            powers = 1 << np.arange(width, dtype=np.int64)
            for batch in batches:
                if batch.num_rows:
                    own = np.stack([np.frombuffer(u) for u in batch.column(0).to_pylist()])
                    bits = ((own - mean) @ rotation > 0).reshape(len(own), -1, width)
                    yield pa.record_batch([*batch.columns, pa.array(list(bits @ powers), pa.list_(pa.int64()))],
                                          names=["unit", "id", "copies", "keys"])

        keyed = written(classes.select("unit", "id", "copies").mapInArrow(
            keys, "unit binary, id long, copies long, keys array<long>"), "vector-keys")
        places = keyed.select("id", F.posexplode("keys").alias("table", "key"))
        sizes = places.groupBy("table", "key").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
        # A key with many vectors is dealt into blocks, and each block meets each other once.
        own = F.pmod(F.xxhash64("id"), "blocks").cast("int")
        dealt = (keyed.select("*", F.posexplode("keys").alias("table", "key")).join(sizes, ["table", "key"])
                 .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                 .select("table", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                         (F.col("own") <= F.col("other")).alias("left"), "id", "unit", "copies", "keys"))
        found = written(dealt.groupBy("table", "key", "low", "high").applyInPandas(
            _compare(threshold), "id long, n long, root long"), "vector-links")

    merged = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    settled = written(classes.join(links, "id", "left").join(merged, classes["id"] == merged["vertex"], "left").select(
        "unit", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")), "settled-vectors")
    return units.join(settled, "unit", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"))
