"""Near-duplicate documents by HyperMinHash signatures, verified on full shingle sets.

Every document's shingle hashes fall into 256 buckets by their leading bits. A bucket's
register keeps its smallest hash in 16 bits: the count of leading zeros and ten mantissa
bits. Runs of six registers form band keys, and documents that share a key are
candidates. Two documents at the similarity threshold of 0.8 miss each other in all 42
bands with a probability of about 3 in a million.

Groups of copies may be huge, so pairs are never listed. Documents with equal shingle
sets are one class from the start. Then each class is compared with the most central
class of its keys, which joins nearly every group. Only keys that still hold several
components are examined further: their classes outside the key's main component are
compared with all classes of the key, in blocks of bounded size. In a block, registers
give a collision-corrected similarity estimate that rules out distant pairs, and full
sets decide the rest.

Texts made from one template crowd into the same keys though few of them are alike enough.
The classes of such keys are dealt out anew by their rarest shingles: two sets of the wanted
similarity have one in common among the rarest fifth of each, while the template's own
shingles are common and bring nobody together. No link is lost by this.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.components import connected_components, written
from clickwise.llm.words import mix, shingle_sets, text_buffer, word_hashes

BUCKET_BITS = 8
MANTISSA_BITS = 10
BAND_ROWS = 6
BLOCK = 512
# A key with more classes than this outside its main component is crowded.
CROWD = 64
# Shingles are counted in so many counters, which bounds what their order by rarity takes.
COUNTERS = 1 << 18
# Chance that the registers of two unrelated buckets agree: a quarter of the mean ratio
# of a register's cell width to its value.
CHANCE_MATCH = 0.18 / 2 ** MANTISSA_BITS

_BUCKETS = 1 << BUCKET_BITS
_BORROW = mix(np.arange(1, _BUCKETS ** 2 + 1, dtype=np.uint64)).reshape(_BUCKETS, _BUCKETS)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The 256 registers of a non-empty sorted set of 64-bit hashes. An empty bucket takes
    the register of another one, chosen in an order fixed for that bucket."""
    buckets = (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(buckets, prepend=-1))
    filled = buckets[first]
    rest = (shingles[first] << np.uint64(BUCKET_BITS)) >> np.uint64(11) | np.uint64(1)
    # The exponent and leading mantissa bits of a float are the zero count and what follows.
    code = (rest.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)).astype(np.int64)
    out = np.zeros(_BUCKETS, np.uint16)
    out[filled] = code - (1023 << MANTISSA_BITS)
    if len(filled) < _BUCKETS:
        empty = np.setdiff1d(np.arange(_BUCKETS), filled, assume_unique=True)
        out[empty] = out[filled[_BORROW[empty][:, filled].argmin(axis=1)]]
    return out


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key per row and band of a matrix of registers."""
    bands = _BUCKETS // BAND_ROWS
    rows = signatures[:, :bands * BAND_ROWS].reshape(len(signatures), bands, BAND_ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), rows.shape[:2]).copy()
    for k in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
    return keys.view(np.int64)


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    return shingle_sets(*word_hashes(*text_buffer(batch.column(1))), size)


def _signatures(size: int):
    schema = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("digest", pa.binary()),
                        ("keys", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                counts, digests, rows = [], [], []
                for s in _sets(batch, size):
                    counts.append(len(s))
                    digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                    if len(s):
                        rows.append(registers(s))
                keys = iter(band_keys(np.array(rows, np.uint16)) if rows else ())
                yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                                       pa.array([next(keys) if n else None for n in counts], pa.list_(pa.int64()))],
                                      schema=schema)
    return run


def _full_sets(size: int):
    schema = pa.schema([("id", pa.int64()), ("shingles", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                yield pa.record_batch([batch.column(0), pa.array([s.tobytes() for s in _sets(batch, size)], pa.binary())],
                                      schema=schema)
    return run


def _links_in_block(percent: int):
    """Links between a block's queries and its members, one per query and component."""
    least = percent / 100
    floor = least - 5 * (least * (1 - least) / _BUCKETS) ** 0.5

    def run(block: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in block["shingles"]]
        size = np.array([len(s) for s in sets])
        signatures = np.array([registers(s) for s in sets])
        ids, component = block["id"].to_numpy(), block["component"].to_numpy()
        member = block["member"].to_numpy()
        owner = np.repeat(np.arange(len(sets)), size)
        terms, place = np.unique(np.concatenate(sets), return_inverse=True)
        owner = owner[np.argsort(place, kind="stable")]
        bounds = np.concatenate(([0], np.cumsum(np.bincount(place, minlength=len(terms)))))
        found = []
        for q in np.flatnonzero(block["query"].to_numpy()):
            match = (signatures == signatures[q]).mean(axis=1)
            near = member & (component != component[q]) & ((match - CHANCE_MATCH) / (1 - CHANCE_MATCH) >= floor)
            if not near.any():
                continue
            at = np.searchsorted(terms, sets[q])
            shared = np.bincount(np.concatenate([owner[a:b] for a, b in zip(bounds[at], bounds[at + 1])]),
                                 minlength=len(sets))
            linked = np.flatnonzero(near & (100 * shared >= percent * (size + size[q] - shared)))
            linked = linked[np.unique(component[linked], return_index=True)[1]]
            found += [(ids[q], ids[m]) for m in linked]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return run


def _confirmed(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links among `groups` (key, id, component, query, member): each query is compared with
    each member of its key. Both are dealt into blocks, so no task holds a whole group."""
    spark = groups.sparkSession
    sizes = groups.groupBy("key").agg(
        F.ceil(F.count_if("member") / BLOCK).cast("int").alias("m"),
        F.ceil(F.count_if("query") / BLOCK).cast("int").alias("q"))
    dealt = groups.join(sizes, "key").where("m > 0 AND q > 0")
    own_m, own_q = F.pmod(F.xxhash64("id"), "m").cast("int"), F.pmod(F.xxhash64("id", F.lit(1)), "q").cast("int")
    as_member = dealt.where("member").select(
        "key", own_m.alias("mb"), F.explode(F.sequence(F.lit(0), F.col("q") - 1)).alias("qb"),
        "id", "component", F.lit(False).alias("query"), F.lit(True).alias("member"))
    as_query = dealt.where("query").select(
        "key", F.explode(F.sequence(F.lit(0), F.col("m") - 1)).alias("mb"), own_q.alias("qb"),
        "id", "component", F.lit(True).alias("query"), F.lit(False).alias("member"))
    rows = as_member.union(as_query).join(sets, "id")
    found = rows.groupBy("key", "mb", "qb").applyInPandas(_links_in_block(percent), "a long, b long")
    return written(found, "near-links")


def _open_keys(keyed: DataFrame, merged: DataFrame) -> DataFrame:
    """Rows of `keyed` (key, id) under keys that hold several components of `merged`. Classes
    outside a key's main component are its queries, and `apart` is their number."""
    placed = keyed.join(merged, keyed["id"] == merged["vertex"], "left").select(
        "key", "id", F.coalesce("component", "id").alias("component"))
    parts = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("size"))
    main = parts.groupBy("key").agg(
        F.max_by("component", F.struct("size", "component")).alias("main"),
        (F.sum("size") - F.max("size")).alias("apart")).where("apart > 0")
    return placed.join(main, "key").select("key", "id", "component", (F.col("component") != F.col("main")).alias("query"),
                                           F.lit(True).alias("member"), "apart")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a task's sets the shingles of each counter occur."""
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        shingles = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64)
        counts += np.bincount((shingles % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    used = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["counter", "n"])


def _rarest(counts: np.ndarray, percent: int):
    """The shingles of each set of which one is shared with every set that is similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = [np.zeros(0, np.uint64)]
            for content in batch.column(1).to_pylist():
                s = np.frombuffer(content, np.uint64)
                order = np.lexsort((s, counts[(s % np.uint64(COUNTERS)).astype(np.int64)]))
                chosen.append(s[order[:len(s) + 1 + -percent * len(s) // 100]])
            ids = np.repeat(batch.column(0).to_numpy(), [len(s) for s in chosen[1:]])
            yield pa.record_batch([pa.array(np.concatenate(chosen).view(np.int64)), pa.array(ids)], ["key", "id"])
    return run


def _rare_keys(sets: DataFrame, percent: int) -> DataFrame:
    """(key, id): the rarest shingles of `sets` (id, shingles) as keys. The counts that order
    them are one number per counter, however many sets there are."""
    found = (sets.select("shingles").mapInArrow(_counted, "counter long, n long")
             .groupBy("counter").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    return sets.select("id", "shingles").mapInArrow(_rarest(counts, percent), "key long, id long")


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(id_col, n_shingles, component_id, kept) for every row of `docs`.

    Two documents are linked when the Jaccard similarity of their sets of `shingle_words`
    consecutive words is at least `percent` / 100; a component is named by its smallest id,
    and that document is kept. A document with fewer words has its whole sequence as its one
    shingle. Null, empty and blank texts have no shingles and are linked with nothing. Repeated
    rows get the same component each. Where rows repeat an id with different texts, each goes with
    the rows of equal text, and only one of the texts may be compared with others. Other columns
    are ignored. Ids are integers.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = written(docs.mapInArrow(_signatures(shingle_words),
                                     "id long, n long, digest binary, keys array<long>"), "signatures")
    classes = written(signed.where("n > 0").groupBy("digest").agg(
        F.min("id").alias("id"), F.min_by("keys", "id").alias("keys")), "classes")

    keyed = classes.select("id", F.explode("keys").alias("key"))
    shared = keyed.join(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "key")
    shared = written(shared, "band-keys")
    wanted = shared.groupBy("id").agg(F.sum("size").alias("central"))
    sets = written(docs.join(wanted.select("id"), "id", "left_semi").dropDuplicates(["id"])
                   .mapInArrow(_full_sets(shingle_words), "id long, shingles binary"), "shingle-sets")

    # Compare each class with the most central class of its keys.
    ranked = shared.join(wanted, "id")
    centre = ranked.groupBy("key").agg(F.max(F.struct("central", (-F.col("id")).alias("id"))).alias("c"))
    nearest = (shared.join(centre, "key").select("id", (-F.col("c.id")).alias("key")).where("id <> key")
               .groupBy("id", "key").agg(F.count(F.lit(1)).alias("bands"))
               .groupBy("id").agg(F.max_by("key", F.struct("bands", "key")).alias("key")))
    stars = nearest.select("key", "id", F.col("id").alias("component"), F.lit(False).alias("query"),
                           F.lit(True).alias("member"))
    stars = stars.union(nearest.select("key").distinct().select(
        "key", F.col("key").alias("id"), F.col("key").alias("component"), F.lit(True), F.lit(False)))
    links = _confirmed(stars, sets, percent)

    # Keys that still hold several components: compare what lies outside the main one.
    merged = connected_components(links)
    rest = written(_open_keys(shared, merged), "open-keys")
    links = links.union(_confirmed(rest.where(F.col("apart") <= CROWD), sets, percent))
    crowded = written(sets.join(rest.where(F.col("apart") > CROWD).select("id").distinct(), "id", "left_semi"),
                      "crowded-sets")
    if not crowded.isEmpty():
        rare = written(_rare_keys(crowded, percent), "rare-shingles")
        links = links.union(_confirmed(written(_open_keys(rare, merged), "open-shingles"), crowded, percent))
    merged = connected_components(links)

    # From classes back to documents. Rows that repeat an id may hold different texts.
    named = classes.join(merged, classes["id"] == merged["vertex"], "left").select(
        "digest", F.coalesce("component", "id").alias("component_id"))
    return signed.join(named, "digest", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"))
