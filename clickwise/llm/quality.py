"""Quality grades of documents by ordinal cumulative-link regression on hashed text.

One weight vector is shared by all grades, and ordered thresholds cut its score into
grades: P(grade > k) = sigmoid(score - threshold k). The features of a text are its
distinct words, their beginnings, which inflected forms share, and the shapes of its
characters in runs of three (letters, capitals, digits, space, each punctuation mark),
all hashed, and steps of the share of words that repeat the word before. Words say what
is written, the others how.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.components import written
from clickwise.llm.words import mix, text_buffer, word_hashes

WORD_SLOTS = 1 << 20
BEGINNINGS = (4, 5, 6)
SHAPES = 40
SHAPE_SLOTS = SHAPES ** 3
REPEAT_SHARES = (0.02, 0.05, 0.1, 0.2, 0.4, 0.6, 0.8)
SLOTS = WORD_SLOTS + SHAPE_SLOTS + len(REPEAT_SHARES)


def _shape_codes() -> np.ndarray:
    codes = np.full(256, 1, np.int32)  # bytes of letters beyond ASCII
    codes[:128] = 0  # control characters
    codes[[9, 10, 13, 32]] = 2
    codes[ord("0"):ord("9") + 1] = 3
    codes[ord("A"):ord("Z") + 1] = 4
    codes[ord("a"):ord("z") + 1] = 1
    marks = [c for c in range(33, 127) if not chr(c).isalnum()]
    codes[marks] = 5 + np.arange(len(marks))
    return codes


_SHAPE = _shape_codes()


def features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(slots, values) of each text: 1 for a word or beginning that occurs, and for a shape
    the square root of its share of the text."""
    data, offsets = text_buffer(column)
    words = []
    for length in (None, *BEGINNINGS):
        hashes, bounds = word_hashes(data, offsets, length)
        words.append((hashes & np.uint64(WORD_SLOTS - 1)).astype(np.int32))
    words = np.stack(words)
    for i in range(len(column)):
        slots = np.unique(words[:, bounds[i]:bounds[i + 1]])
        shape = _SHAPE[data[offsets[i]:offsets[i + 1]]]
        runs = (shape[:-2] * SHAPES + shape[1:-1]) * SHAPES + shape[2:]
        seen = np.bincount(runs) if len(runs) else np.zeros(0)
        kinds = np.flatnonzero(seen)
        own = words[0, bounds[i]:bounds[i + 1]]
        repeated = (own[1:] == own[:-1]).mean() if len(own) > 1 else 0.0
        steps = WORD_SLOTS + SHAPE_SLOTS + np.flatnonzero(repeated >= np.array(REPEAT_SHARES))
        yield (np.concatenate([slots, steps, WORD_SLOTS + kinds]),
               np.concatenate([np.ones(len(slots) + len(steps)), np.sqrt(seen[kinds] / max(1, len(runs)))]))


@dataclass
class GradeModel:
    """Shared `weights` per feature slot, and ascending `thresholds` between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, score: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score and threshold k."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -50, 50)))


def fit_grades(slots: np.ndarray, values: np.ndarray, sizes: np.ndarray, grades: np.ndarray,
               penalty: float = 1e-5, steps: int = 1500) -> GradeModel:
    """Fit weights and thresholds by gradient descent with momentum and per-slot scaling.
    Text i has the next `sizes[i]` of `slots` and `values` as features."""
    if len(np.unique(grades)) < 2:
        raise ValueError("the labelled sample holds fewer than two grades")
    top, rows = int(grades.max()), len(grades)
    owner = np.repeat(np.arange(rows), sizes)
    used, column = np.unique(slots, return_inverse=True)

    theta = np.concatenate([np.zeros(len(used)), np.linspace(-2.0, 0.0, top)])
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        weights, cuts = theta[:len(used)], np.sort(theta[len(used):])
        score = np.bincount(owner, values * weights[column], minlength=rows)
        tail = 1 / (1 + np.exp(np.clip(cuts - score[:, None], -50, 50)))
        # Likelihood of a grade: the difference of neighbouring tails.
        upper = np.concatenate([np.ones((rows, 1)), tail], axis=1)[np.arange(rows), grades]
        lower = np.concatenate([tail, np.zeros((rows, 1))], axis=1)[np.arange(rows), grades]
        chance = np.maximum(upper - lower, 1e-9)
        pull = np.zeros((rows, top))
        at = np.flatnonzero(grades > 0)
        pull[at, grades[at] - 1] += (upper * (1 - upper) / chance)[at]
        at = np.flatnonzero(grades < top)
        pull[at, grades[at]] -= (lower * (1 - lower) / chance)[at]
        pull /= rows
        gradient = np.concatenate([
            penalty * weights - np.bincount(column, values * pull.sum(axis=1)[owner], minlength=len(used)),
            pull.sum(axis=0)])
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        rate = 0.1 * min(1.0, 2 * (1 - step / (steps + 1)))
        theta = theta - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    full = np.zeros(SLOTS)
    full[used] = theta[:len(used)]
    return GradeModel(full, np.sort(theta[len(used):]))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(features(batch.column(0)))
        yield pa.record_batch([pa.array([s for s, _ in found], pa.list_(pa.int32())),
                               pa.array([v for _, v in found], pa.list_(pa.float32())), batch.column(1)],
                              names=["slots", "values", "grade"])


def _slot_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots, place = np.unique(batch.column(0).flatten().to_numpy(), return_inverse=True)
        values = batch.column(1).flatten().to_numpy().astype(np.float64)
        grades = np.repeat(batch.column(2).to_numpy(), batch.column(0).value_lengths().to_numpy())
        yield pa.record_batch([pa.array(slots)] + [pa.array(np.bincount(place, v, len(slots)))
                                                   for v in (values, values ** 2, values * grades)],
                              names=["slot", "v", "v2", "vg"])


def _only(chosen: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column(0).flatten().to_numpy()
            keep = np.isin(slots, chosen)
            owner = np.repeat(np.arange(batch.num_rows), batch.column(0).value_lengths().to_numpy())[keep]
            ends = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=batch.num_rows)))).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x[keep]))
                     for x in (slots, batch.column(1).flatten().to_numpy())]
            yield pa.record_batch([*lists, batch.column(2)], names=["slots", "values", "grade"])
    return run


def train_grade_model(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      grade_col: str = "grade", max_rows: int = 15_000, least_evidence: float = 4.5,
                      least_effect: float = 0.6) -> GradeModel:
    """Fit on rated documents. `ratings` holds (id_col, grade_col) with grades from 0 up; null
    grades are left out. At most about `max_rows` rated documents, chosen by a hash of the id,
    are used, which bounds what the fit reads.

    Only features whose texts exceed some grade more or less often than others, by at least
    `least_evidence` standard errors and `least_effect` standard deviations, get a weight. That
    keeps rare words, and common ones that merely go with long texts, from drowning the few
    that tell."""
    rated = ratings.select(F.col(id_col).cast("long").alias("id"), F.col(grade_col).cast("int").alias("grade")).where(
        "id IS NOT NULL AND grade IS NOT NULL").groupBy("id").agg(F.max("grade").alias("grade"))
    share = min(1.0, max_rows / max(1, rated.count()))
    chosen = rated.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))

    # The chosen ids are bounded by max_rows, so they may be broadcast.
    schema = "slots array<int>, values array<float>, grade int"
    table = written(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                    .join(F.broadcast(chosen), "id").select("text", "grade").mapInArrow(_feature_rows, schema),
                    "rated-features")
    top, lowest = table.agg(F.max("grade"), F.min("grade")).first()
    if top == lowest:
        raise ValueError("the labelled sample holds fewer than two grades")
    telling = []
    for k in range(top):
        above = table.withColumn("grade", (F.col("grade") > k).cast("int"))
        mean = above.agg(F.avg("grade")).first()[0]
        sums = (above.mapInArrow(_slot_sums, "slot int, v double, v2 double, vg double")
                .groupBy("slot").agg(F.sum("v").alias("v"), F.sum("v2").alias("v2"), F.sum("vg").alias("vg")))
        off = F.abs(F.col("vg") - mean * F.col("v"))
        spread = (mean * (1 - mean)) ** 0.5
        telling.append(sums.where((off > spread * least_evidence * F.sqrt("v2"))
                                  & (off > spread * least_effect * F.col("v"))).select("slot"))
    telling = reduce(DataFrame.union, telling).distinct()
    slots = telling.toArrow()["slot"].to_numpy()
    sample = table.mapInArrow(_only(slots), schema).toArrow()
    slots, values = sample["slots"].combine_chunks(), sample["values"].combine_chunks()
    return fit_grades(slots.flatten().to_numpy(), values.flatten().to_numpy(),
                      slots.value_lengths().to_numpy(), sample["grade"].to_numpy())


def grade_documents(docs: DataFrame, model: GradeModel, id_col: str = "doc_id", text_col: str = "text",
                    least_grade: int | None = None, least_tail: float = 0.5) -> DataFrame:
    """(id_col, expected_grade, tail_probability, kept) for every row of `docs`.

    `tail_probability` is the chance of `least_grade` (by default the highest) or better, and a
    document is kept when it reaches `least_tail`. Null and empty texts have no features and are
    graded by the thresholds alone. Repeated rows get the same grade each; other columns are
    ignored.
    """
    level = len(model.thresholds) if least_grade is None else least_grade

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                score = np.array([values @ model.weights[slots] for slots, values in features(batch.column(1))])
                tails = model.tails(score)
                tail = tails[:, level - 1]
                yield pa.record_batch([batch.column(0), pa.array(tails.sum(axis=1)), pa.array(tail),
                                       pa.array(tail >= least_tail)],
                                      names=["id", "expected_grade", "tail_probability", "kept"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col)).mapInArrow(
        run, "id long, expected_grade double, tail_probability double, kept boolean").withColumnRenamed("id", id_col)
