"""Packing of tokenised documents into fixed-length training sequences.

Only the number of pieces of each length matters for a packing plan, so the plan is made
from a histogram with one entry per length, whatever the size of the corpus. Linear
grouping: lengths above an eighth of a sequence are sorted and cut into groups of equal
cardinality, and each is rounded up to its group's largest, which leaves few sizes.
Configurations of these sizes are then chosen to fill sequences as well as possible, the
largest remaining size first. Real lengths take the rounded ones' places, and small pieces
go by best fit into what is left. Pieces of a length are interchangeable; each finds its
place in the plan by its rank among them.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.llm.components import written
from clickwise.llm.tokens import WordTokenizer

GROUPS = 2048
PLAN_SCHEMA = "length long, first long, last long, sequence long, offset long"


def _fill(sizes: list[int], left: dict[int, int], space: int) -> list[int]:
    """The sizes, within their remaining numbers, whose sum comes closest to `space`."""
    reached = np.zeros(space + 1, bool)
    reached[0] = True
    choice = np.zeros(space + 1, np.int64)
    for size in sizes:
        for _ in range(min(left[size], space // size)):
            new = np.flatnonzero(reached[:space + 1 - size] & ~reached[size:]) + size
            if not len(new):
                break
            reached[new] = True
            choice[new] = size
        if reached[space]:
            break
    total, chosen = int(np.flatnonzero(reached)[-1]), []
    while total:
        chosen.append(int(choice[total]))
        total -= chosen[-1]
    return chosen


def plan_packing(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> list[tuple]:
    """Rows (length, first, last, sequence, offset): of the pieces of a length, those ranked
    `first` to `last` go to consecutive sequences from `sequence` on, at `offset`. The number
    of rows depends on the capacity, not on the number of pieces."""
    small = capacity // 8
    used: Counter = Counter()
    plan: list[tuple] = []
    next_sequence = 0
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> (first sequence, how many)

    def place(length: int, number: int, sequence: int, offset: int) -> None:
        plan.append((length, used[length], used[length] + number - 1, sequence, offset))
        used[length] += number

    # Equal-cardinality groups of the large lengths, each rounded up to its largest.
    large = sorted((n for n in counts if n > small and counts[n]), reverse=True)
    share = max(1, -(-sum(counts[n] for n in large) // groups))
    rounded: dict[int, list[list[int]]] = {}
    taken = 0
    for length in large:
        number = counts[length]
        while number:
            if taken % share == 0:
                top = length
            part = min(number, share - taken % share)
            rounded.setdefault(top, []).append([length, part])
            taken, number = taken + part, number - part
    left = {size: sum(n for _, n in runs) for size, runs in rounded.items()}

    # Few-size configurations, and real lengths in their slots.
    while left:
        sizes = sorted(left, reverse=True)
        biggest = sizes[0]
        left[biggest] -= 1
        config = Counter([biggest, *_fill(sizes, left, capacity - biggest)])
        left[biggest] += 1
        times = min(left[size] // n for size, n in config.items())
        slots = list(config.elements())
        for size, n in config.items():
            left[size] -= n * times
            if not left[size]:
                del left[size]
        while times:
            ahead = {size: rounded[size][0][1] // n for size, n in config.items()}
            step = max(1, min(times, *ahead.values())) if min(ahead.values()) else 1
            offset = 0
            for size in slots:
                run = rounded[size][0]
                place(run[0], step, next_sequence, offset)
                offset += run[0]
                run[1] -= step
                if not run[1]:
                    rounded[size].pop(0)
            if offset < capacity:
                room.setdefault(capacity - offset, []).append((next_sequence, step))
            next_sequence += step
            times -= step

    # Small pieces by best fit: the least room that holds one, filled as far as it goes.
    rooms = sorted(room)
    for length in sorted((n for n in counts if n <= small and counts[n]), reverse=True):
        number = counts[length]
        while number:
            at = next((r for r in rooms if r >= length), None)
            if at is None:
                fit = capacity // length
                first, many = next_sequence, -(-number // fit)
                next_sequence += many
                at = capacity
            else:
                fit = at // length
                first, many = room[at].pop()
                if not room[at]:
                    del room[at]
                    rooms.remove(at)
            full = min(many, number // fit)
            for k in range(fit if full else 0):
                place(length, full, first, capacity - at + k * length)
            number -= full * fit
            changed = [(at - fit * length, first, full)] if full else []
            if full < many and number:  # the last ones share one more sequence
                for k in range(number):
                    place(length, 1, first + full, capacity - at + k * length)
                changed.append((at - number * length, first + full, 1))
                number, full = 0, full + 1
            if full < many:
                changed.append((at, first + full, many - full))
            for free, begin, n in changed:
                if free and n:
                    if free not in room:
                        room[free] = []
                        rooms = sorted(room)
                    room[free].append((begin, n))
    return plan


def _pieces(tokenizer: str, capacity: int, end_id: int, with_ids: bool):
    fields = [("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
              ("ids_crc32", pa.int64()), ("part", pa.int32()), ("place", pa.int64())]
    schema = pa.schema(fields + [("ids", pa.binary())] * with_ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = WordTokenizer.load(tokenizer), end_id.to_bytes(4, "little")
        part, seen = TaskContext.get().partitionId(), Counter()
        for whole in batches:
            for begin in range(0, whole.num_rows, 500):
                batch = whole.slice(begin, 500)
                texts = [t or "" for t in batch.column(1).to_pylist()]
                rows = []
                for doc_id, ids in zip(batch.column(0).to_pylist(), words.encode(texts)):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        cut = ids[at:at + 4 * capacity]
                        length = len(cut) // 4
                        rows.append((doc_id, piece, at // 4, length, zlib.crc32(cut), part, seen[length], cut))
                        seen[length] += 1
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
    return run


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """One row per piece: id_col, piece, start, length, ids_crc32, sequence_id, offset.

    A document is the token ids of its whole text (no special tokens) followed by `end_id`.
    Documents longer than `capacity` are cut into pieces of `capacity` tokens and a last one
    that may be shorter; nothing else is cut. `piece` counts from 0, `start` is the number of
    the document's ids before the piece, `offset` its place in the sequence, without gaps.
    `with_ids` adds the piece's ids (little-endian unsigned 32-bit). `ids_crc32` is their
    checksum either way.

    Null and empty texts are a single `end_id`. Rows that repeat are packed each on its own.
    Other columns are ignored; an empty table packs into no sequence. `tokenizer` is the path
    of a tokenizer file that every executor can read.
    """
    spark = docs.sparkSession
    schema = ("id long, piece int, start long, length long, ids_crc32 long, part int, place long"
              + ", ids binary" * with_ids)
    pieces = written(docs.select(F.col(id_col).cast("long"), F.col(text_col))
                     .mapInArrow(_pieces(tokenizer, capacity, end_id, with_ids), schema), "pieces")

    # A piece's rank among those of its length: those of earlier partitions, then its own place.
    parts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = written(parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-counts")
    totals = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    # Both the totals and the plan are bounded by the capacity.
    plan = spark.createDataFrame(plan_packing(totals, capacity), PLAN_SCHEMA)
    ranked = (pieces.join(parts.select("part", "length", "before"), ["part", "length"])
              .withColumn("rank", F.col("before") + F.col("place")))
    in_plan = (ranked["length"] == plan["length"]) & ranked["rank"].between(plan["first"], plan["last"])
    return ranked.join(F.broadcast(plan), in_plan).select(
        F.col("id").alias(id_col), "piece", "start", ranked["length"], "ids_crc32",
        (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset", *["ids"] * with_ids)
