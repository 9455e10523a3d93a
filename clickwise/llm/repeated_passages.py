"""Removal of long passages that occur more than once, within or across documents.

A passage is a run of 200 bytes. Among the 32-byte pieces of a passage, the one with the
least hash is its anchor, so equal passages have equal anchors at equal places. Anchors that
occur once in the corpus rule out everything around them. The rest bring their surroundings
together, aligned by the anchor.

There the order of all suffixes is built column by column, from the right: each round puts
one more byte in front of every string, sorts the strings by it, stably, and updates the
common prefixes of neighbours. Where a prefix shared with a neighbour reaches 200 bytes, a
repeated passage begins. An anchor with very many occurrences is first divided by the bytes
next to it, until its parts are small or hold equal passages only.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.components import written
from clickwise.llm.words import run_hashes, text_buffer
from clickwise.workspace import intermediate_path

ANCHOR_BYTES = 32
SLICE_BYTES = 1 << 19
STRINGS_PER_TASK = 16_384
_PLACE = np.uint64((1 << 20) - 1)


def anchors(data: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(key, place, first, last) arrays: the passages that start from `first` to `last` have
    their anchor at `place`, and `key` is its hash."""
    width = length - ANCHOR_BYTES + 1
    for a in range(0, len(data) - length + 1, SLICE_BYTES):
        part = data[a:a + SLICE_BYTES + length - 1]
        hashes = run_hashes(part, ANCHOR_BYTES)
        ranked = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        blocks = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max, np.uint64)
        blocks[:len(ranked)] = ranked
        blocks = blocks.reshape(-1, width)
        to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        from_start = np.minimum.accumulate(blocks, axis=1).ravel()
        count = len(part) - length + 1
        place = (np.minimum(to_end[:count], from_start[width - 1:width - 1 + count]) & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(first[1:], count) - 1
        yield hashes[place[first]].view(np.int64), place[first] + a, first + a, last + a


def _texts(batch: pa.RecordBatch, column: int) -> Iterator[np.ndarray]:
    data, offsets = text_buffer(batch.column(column))
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield data[a:b]


def _find_anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                found = [(i, *part) for i, text in zip(batch.column(0).to_pylist(), _texts(batch, 1))
                         for part in anchors(text, length)]
                if found:
                    ids = np.repeat([f[0] for f in found], [len(f[1]) for f in found])
                    yield pa.record_batch([pa.array(ids), *[pa.array(np.concatenate(c)) for c in list(zip(*found))[1:]]],
                                          names=["id", "key", "place", "first", "last"])
    return run


def _surroundings(length: int):
    """The bytes of all passages of an anchor, with the columns they span next to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                rows = [(i, a["key"], a["first"], a["place"] - a["last"], a["place"] - a["first"],
                         text[a["first"]:a["last"] + length].tobytes())
                        for i, text, own in zip(batch.column(0).to_pylist(), _texts(batch, 1), batch.column(2).to_pylist())
                        for a in own]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(
                    zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
                    names=["id", "key", "start", "near", "far", "bytes"])
    return run


def _repeats(length: int):
    """Byte ranges covered by passages that several strings of a key share."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key", kind="stable")
        group = np.unique(rows["key"].to_numpy(), return_inverse=True)[1]
        size = rows["bytes"].str.len().to_numpy()
        far = rows["far"].to_numpy()
        begin = far.max() - far  # the column of each string's first byte
        columns = int((begin + size).max())
        cells = np.full((columns, len(rows)), 256, np.int64)
        for i, (at, string) in enumerate(zip(begin.tolist(), rows["bytes"])):
            cells[at:at + len(string), i] = np.frombuffer(string, np.uint8)

        order, common = np.arange(len(rows)), np.zeros(len(rows), np.int64)
        repeated = np.zeros((columns, len(rows)), bool)
        for column in range(columns - 1, -1, -1):
            # common[i]: shared prefix of the strings ranked i - 1 and i, from this column on.
            symbols = cells[column][order]
            ranked = np.argsort(group[order] * 257 + symbols, kind="stable")
            before = np.roll(ranked, 1)
            alike = (symbols[ranked] == symbols[before]) & (group[order[ranked]] == group[order[before]]) & (symbols[ranked] < 256)
            alike[0] = False
            after = np.zeros(len(rows), np.int64)
            after[alike] = 1 + _range_minima(common, before[alike] + 1, ranked[alike])
            order, common = order[ranked], after
            long = common >= length
            repeated[column, order[long]] = True
            repeated[column, order[np.flatnonzero(long) - 1]] = True

        edge = np.diff(repeated.astype(np.int8), axis=0, prepend=0, append=0).T
        string, on = np.nonzero(edge == 1)
        off = np.nonzero(edge == -1)[1]
        shift = rows["start"].to_numpy()[string] - begin[string]
        return pd.DataFrame({"id": rows["id"].to_numpy()[string], "start": shift + on, "end": shift + off - 1 + length})
    return run


def _range_minima(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """min(values[first:last + 1]) for each pair, by minima over runs of doubling length."""
    out = np.empty(len(first), np.int64)
    power = np.frexp((last - first + 1).astype(np.float64))[1] - 1
    level = values
    for k in range(int(power.max(initial=-1)) + 1):
        own = power == k
        out[own] = np.minimum(level[first[own]], level[last[own] - (1 << k) + 1])
        level = np.minimum(level[:-(1 << k)], level[1 << k:]) if len(level) > 1 << k else level
    return out


def _divided(strings: DataFrame, length: int, most: int) -> tuple[DataFrame, DataFrame]:
    """Strings of keys with at most `most` strings, and byte ranges repeated under larger keys.

    `near` and `far` bound how far before the anchor a string's passages start. Of a large key's
    strings, equal ones are repeated from end to end, and one of them stands for all from then on.
    The passages of those left are halved by their distance. All passages of a half share more
    bytes around the anchor, and their hash makes the new keys. So a passage that many texts share
    soon shrinks to one string. At a single distance a key holds equal passages only."""
    strings = strings.withColumn("a", F.lit(0)).withColumn("b", F.lit(length - ANCHOR_BYTES))
    small, settled = [], []
    while True:
        counts = strings.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        sized = written(strings.join(counts, "key"), "anchored-strings")
        small.append(sized.where(f"size <= {most}").select("id", "key", "start", "far", "bytes"))
        large = sized.where(f"size > {most}").withColumn("digest", F.md5("bytes"))
        if large.isEmpty():
            break
        same = ["key", "a", "b", "near", "far", "digest"]
        kinds = written(large.groupBy(same).agg(F.count(F.lit(1)).alias("copies"), F.min(
            F.struct("id", "start", "bytes")).alias("one")), "string-kinds")
        settled.append(large.join(kinds.where("copies > 1").select(same), same).select(
            "id", "start", (F.col("start") + F.octet_length("bytes")).alias("end")))
        middle = F.expr("CAST(floor((a + b) / 2) AS INT)")
        halves = kinds.where("a < b").select("key", "near", "far", "a", "b", "one.*").withColumn("half", F.explode(F.array(
            F.struct(F.col("a").alias("a"), middle.alias("b")), F.struct((middle + 1).alias("a"), F.col("b").alias("b")))))
        strings = (halves.select("id", "key", "start", "far", "bytes", "half.a", "half.b",
                                 F.greatest("near", "half.a").alias("least"), F.least("far", "half.b").alias("most"))
                   .where("least <= most").select(
            "id", F.xxhash64("key", "a", "b", F.expr(f"substring(bytes, far - a + 1, {length} - b + a)")).alias("key"),
            (F.col("start") + F.col("far") - F.col("most")).alias("start"), F.col("least").alias("near"),
            F.col("most").alias("far"), F.expr(f"substring(bytes, far - most + 1, most - least + {length})").alias("bytes"),
            "a", "b"))
    none = sized.where("false").select("id", "start", F.col("start").alias("end"))
    return reduce(DataFrame.union, small), reduce(DataFrame.union, settled, none)


def _cut(length: int):
    """Texts without their repeated ranges; of a text with copies nothing is left."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 1000):
                batch = whole.slice(begin, 1000)
                rows = []
                for text, copies, ranges in zip(_texts(batch, 1), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                    steps = np.zeros(len(text) + 1, np.int64)
                    for r in ranges or ():
                        steps[r["start"]] += 1
                        steps[r["end"]] -= 1
                    gone = np.cumsum(steps[:-1]) > 0
                    if copies > 1 and len(text) >= length:
                        gone[:] = True
                    kept = text[~gone].tobytes()
                    spans = np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)
                    rows.append((len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
                yield pa.record_batch([batch.column(0), *[pa.array(c, t) for c, t in zip(
                    zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))]],
                    names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200,
                             strings_per_key: int = STRINGS_PER_TASK, with_text: bool = False) -> DataFrame:
    """(id_col, n_bytes, n_removed, n_spans, kept_sha256) for every row of `docs`.

    Of each text, as UTF-8, every byte is removed that a run of `length` bytes covers which also
    starts anywhere else, in the same text or another; runs may overlap, and all are judged on
    the texts as given. `n_spans` counts the maximal removed stretches and `kept_sha256` is the
    digest of what remains; `with_text` adds it as `kept`, in bytes, since a cut may fall within a
    character. Null counts as empty; texts shorter than `length` stay whole. Repeated rows are
    copies and remove each other. An id names one text; other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.unhex(F.sha2(text, 256))
    digests = written(docs.select(F.col(id_col).cast("long").alias("id"), digest.alias("digest")), "text-digests")
    # A text that no id names goes by a hash of its own.
    classes = written(digests.groupBy("digest").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
                      .withColumn("first_id", F.coalesce("first_id", F.xxhash64("digest"))), "text-classes")

    # One text of each kind, bucketed by id, so that the two joins below don't shuffle texts.
    name, buckets = f"passages_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.coalesce(F.col(id_col).cast("long"), F.xxhash64(digest)).alias("id"), text.alias("text"))
     .join(classes.select(F.col("first_id").alias("id"), "copies").repartition(buckets, "id"), "id")
     .dropDuplicates(["id"]).repartition(buckets, "id")
     .write.bucketBy(buckets, "id").sortBy("id").option("path", intermediate_path(spark, "passage-texts")).saveAsTable(name))
    texts = spark.table(name)

    found = written(texts.select("id", "text").mapInArrow(
        _find_anchors(length), "id long, key long, place long, first long, last long"), "anchors")
    shared = found.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("key")
    shared = found.join(shared, "key").groupBy("id").agg(
        F.collect_list(F.struct("key", "place", "first", "last")).alias("own"))
    strings = texts.join(shared, "id").select("id", "text", "own").mapInArrow(
        _surroundings(length), "id long, key long, start long, near int, far int, bytes binary")
    small, settled = _divided(strings, length, strings_per_key)
    small = written(small, "passage-strings")
    tasks = max(1, small.count() // STRINGS_PER_TASK)
    ranges = small.groupBy(F.pmod("key", F.lit(tasks)).alias("task")).applyInPandas(
        _repeats(length), "id long, start long, end long").union(settled)
    ranges = written(ranges, "repeated-ranges").groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    result = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    cut = texts.join(ranges, "id", "left").select("id", "text", "copies", "ranges").mapInArrow(
        _cut(length), f"id long, {result}")
    columns = ["n_bytes", "n_removed", "n_spans", "kept_sha256", *["kept"] * with_text]
    cut = written(cut.select("id", *columns), "cut-texts")
    settled_classes = written(classes.join(cut, classes["first_id"] == cut["id"]).select("digest", *columns), "cut-classes")
    spark.sql(f"DROP TABLE {name}")  # from the catalog; its files are an intermediate table's
    return digests.join(settled_classes, "digest").select(F.col("id").alias(id_col), *columns)
