"""Phrases whose words occur together far more often than by chance.

A phrase can only be frequent if all shorter phrases in it are. So the texts are read several
times. The first readings count runs of one to four words by their hashes, and the
frequent ones set bits in a filter of fixed size. The last reading takes, from every word on,
the longest run that the filters let through. Runs that share a bit only let more through.

Tasks hand over their distinct runs with their counts. These are sorted, and each range of the
order becomes a weighted acyclic automaton: only the path of the latest run is open, and a state
that the order has moved past is final, with the count of all runs that begin with its words.
States that the edge of a range cuts are added up. What a phrase is made of is then looked up in
the union of all automata.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.llm.components import written
from clickwise.llm.words import hash_places, mix, text_blocks, text_buffer, word_places

FILTER_BITS = 1 << 26
FILTERED_WORDS = 4  # runs of up to so many words have a filter
BLOCK_BYTES = 1 << 22
HELD_RUNS = 1 << 19  # distinct runs that a task adds up before it hands them over
_BITMAP_BITS = 1 << 15  # of one value of Spark's bitmap aggregation
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def _bytes(values: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(values)] = True
    return found


_ENDS = _bytes(b".,;:!?\n\v\f\r")  # of a piece of text
_GAPS = _bytes(b"\t ") | _ENDS


class _Words:
    """The words of a block of rows (lang, lang_hash, text)."""

    def __init__(self, rows: pa.Table):
        self.langs = rows.column(0)
        self.data, offsets = text_buffer(rows.column(2).combine_chunks())
        self.begins, self.ends = word_places(self.data, offsets, _GAPS)
        self.text = np.searchsorted(offsets, self.begins, "right") - 1
        self.lang_hash = rows.column(1).to_numpy().view(np.uint64)[self.text]
        self.hashes = mix(hash_places(self.data, self.begins, self.ends) ^ self.lang_hash)
        # A word belongs to the piece of the word before it if no text or piece ends between them.
        piece = np.cumsum(_ENDS[self.data])[self.begins]
        self.joined = (np.diff(piece, prepend=-1) == 0) & (np.diff(self.text, prepend=-1) == 0)

    def runs(self, filters: list[np.ndarray], most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length up to `most`, the hashes of the runs of so many words from every word
        on, and whether the filters let them through, with all runs inside them."""
        run, passed = self.hashes, np.ones(len(self.hashes), bool)
        for length in range(1, most + 1):
            if length > 1:
                count = max(0, len(passed) - 1)
                run = mix(run[:count] * _PRIME + self.hashes[length - 1:])
                passed = passed[:-1] & passed[1:] & self.joined[length - 1:]
            if length <= len(filters):
                bit = run & np.uint64(FILTER_BITS - 1)
                bits = filters[length - 1][(bit >> np.uint64(3)).astype(np.int64)]
                passed = passed & ((bits >> (bit & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
            yield run, passed

    def words(self, places: np.ndarray) -> pa.Array:
        """The words at the given places, with A-Z lower-cased."""
        _, first, at = np.unique(self.hashes[places], return_index=True, return_inverse=True)
        known = places[first]
        return pa.array([self.data[a:b].tobytes().lower().decode() for a, b in
                         zip(self.begins[known].tolist(), self.ends[known].tolist())], pa.string()).take(pa.array(at))


def _count_runs(filters, length: int):
    """Hashes and counts of the distinct runs of `length` words in each block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_blocks(batches, BLOCK_BYTES):
            *_, (runs, passed) = _Words(rows).runs([f.value for f in filters], length)
            runs, counts = np.unique(runs[passed], return_counts=True)
            yield pa.record_batch({"run": runs.view(np.int64), "n": counts})
    return run


class _Runs:
    """Distinct runs met so far, with their counts."""

    def __init__(self):
        self.hashes, self.counts, self.rows, self.held = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), []

    def add(self, block: _Words, hashes: np.ndarray, length: np.ndarray) -> None:
        """Add the run from every word on, of the given hash and length."""
        hashes, first, counts = np.unique(hashes, return_index=True, return_counts=True)
        at = np.searchsorted(self.hashes, hashes)
        met = np.append(self.hashes, 0)[at] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)
        met &= at < len(self.hashes)
        self.counts[at[met]] += counts[met]
        first = first[~met]
        ends = np.cumsum(length[first])
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + length[first], length[first])
        self.held.append(pa.table({
            "lang": block.langs.take(pa.array(block.text[first])),
            "words": pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), block.words(places))}))
        self.hashes = np.concatenate([self.hashes, hashes[~met]])
        order = np.argsort(self.hashes, kind="stable")
        self.hashes, self.counts = self.hashes[order], np.concatenate([self.counts, counts[~met]])[order]
        self.rows = np.concatenate([self.rows, np.arange(len(self.rows), len(order))])[order]

    def take(self) -> list[pa.RecordBatch]:
        """(lang, words, n) of all runs, which are forgotten."""
        counts = np.empty(len(self.rows), np.int64)
        counts[self.rows] = self.counts
        found = pa.concat_tables(self.held).append_column("n", pa.array(counts)).to_batches() if self.held else []
        self.__init__()
        return found


def _longest_runs(filters, most: int):
    """The distinct longest runs that the filters let through, and their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = _Runs()
        for rows in text_blocks(batches, BLOCK_BYTES):
            block = _Words(rows)
            longest, length = block.lang_hash.copy(), np.zeros(len(block.hashes), np.int64)
            for size, (runs, passed) in enumerate(block.runs([f.value for f in filters], most), 1):
                own = np.flatnonzero(passed)
                longest[own], length[own] = runs[own], size
            met.add(block, longest, length)
            if len(met.hashes) >= HELD_RUNS:
                yield from met.take()
        yield from met.take()
    return run


def _count_prefixes(least: int):
    """Counts of everything that sorted runs begin with. Of states passed for good, those below
    `least` are left out; states on the first and the last path may go on in another range."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, path, weights, first = None, [], [0], None
        for batch in batches:
            closed = []

            def close(depth: int) -> None:
                while len(path) > depth:
                    weight = weights.pop()
                    weights[-1] += weight
                    if weight >= least or (lang == first[0] and path == first[1][:len(path)]):
                        closed.append((lang, list(path), weight))
                    path.pop()

            for new_lang, words, n in zip(*(column.to_pylist() for column in batch.columns)):
                first = first or (new_lang, words)
                if new_lang != lang:
                    close(0)
                    if lang is not None:
                        closed.append((lang, [], weights[0]))
                    lang, weights = new_lang, [0]
                common = 0
                for a, b in zip(path, words):
                    if a != b:
                        break
                    common += 1
                close(common)
                path.extend(words[common:])
                weights.extend([0] * (len(path) + 1 - len(weights)))
                weights[-1] += n
            yield _states(closed)
        if lang is not None:
            last = []
            while path:
                last.append((lang, list(path), weights.pop()))
                weights[-1] += last[-1][2]
                path.pop()
            yield _states([*last, (lang, [], weights[0])])
    return run


def _states(rows: list[tuple]) -> pa.RecordBatch:
    langs, words, counts = zip(*rows) if rows else ((), (), ())
    return pa.record_batch([pa.array(langs, pa.string()), pa.array(words, pa.list_(pa.string())), pa.array(counts, pa.int64())],
                           names=["lang", "words", "n"])


def _filter(runs: DataFrame, least: int) -> np.ndarray:
    """A bit for each run that occurs `least` times, in FILTER_BITS bits whatever their number."""
    bits = runs.groupBy("run").agg(F.sum("n").alias("n")).where(f"n >= {least}").select(
        F.expr(f"run & {FILTER_BITS - 1}L").alias("bit"))
    pages = bits.groupBy(F.expr(f"bit DIV {_BITMAP_BITS}").alias("page")).agg(
        F.expr(f"bitmap_construct_agg(bit % {_BITMAP_BITS})").alias("bits")).collect()
    found = np.zeros((FILTER_BITS // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8)
    for page, values in pages:
        found[page] = np.frombuffer(values, np.uint8)
    return found.ravel()


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most: int = 5,
                  least: int = 100) -> DataFrame:
    """(lang, words, n): how often each run of up to `most` words occurs that occurs at least
    `least` times. The run without words stands for all words of a language."""
    lang = F.coalesce(F.col(lang_col), F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_hash"), F.col(text_col).alias("text"))
    filters = []
    for length in range(1, min(most, FILTERED_WORDS) + 1):
        runs = texts.mapInArrow(_count_runs(filters, length), "run long, n long")
        filters.append(docs.sparkSession.sparkContext.broadcast(_filter(runs, least)))
    runs = written(texts.mapInArrow(_longest_runs(filters, most), "lang string, words array<string>, n long"), "word-runs")
    states = runs.repartitionByRange("lang", "words").sortWithinPartitions("lang", "words").mapInArrow(
        _count_prefixes(least), "lang string, words array<string>, n long")
    return states.groupBy("lang", "words").agg(F.sum("n").alias("n")).where(f"n >= {least} OR size(words) = 0")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most: int = 5, least: int = 100,
                 top: int = 2000) -> DataFrame:
    r"""(lang, rank, phrase, a, l, r, n, score): each language's `top` phrases of 2 to `most` words
    that occur at least `least` times.

    Texts are split at [.,;:!?\x0A-\x0D] into pieces and those at spaces and tabs into words, with
    A-Z lower-cased; phrases don't reach over the end of a piece. `a` counts all occurrences of
    the phrase and `n` all words of its language. Cut in two parts that occur `l` and `r` times,
    a phrase scores 1000 * a * n / (l * r), rounded down; its lowest-scoring cut counts, of equal
    ones the first. A phrase is left out if a longer one that holds it occurs as often.

    Higher scores come first, then higher `a`, then phrases in order of their bytes. A null
    language is `und`; null and empty texts have no words. Repeated rows count each time. Other
    columns are ignored.
    """
    counts = written(phrase_counts(docs, text_col, lang_col, most, least), "phrase-counts")
    phrases = counts.where("size(words) >= 2").withColumnRenamed("n", "a")
    # A longer phrase that occurs as often holds one of one word more that does so too.
    longer = phrases.where("size(words) >= 3").select(
        "lang", F.explode(F.expr("array(slice(words, 1, size(words) - 1), slice(words, 2, size(words) - 1))")).alias("words"),
        F.col("a").alias("held")).groupBy("lang", "words").agg(F.max("held").alias("held"))
    phrases = phrases.join(longer, ["lang", "words"], "left").where("held IS NULL OR held < a").drop("held")

    cuts = phrases.select("*", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut")).select(
        "*", F.expr("slice(words, 1, cut)").alias("left"), F.expr("slice(words, cut + 1, size(words))").alias("right"))
    for part, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("words").alias(part), F.col("n").alias(count)), ["lang", part])
    cuts = cuts.join(counts.where("size(words) = 0").select("lang", "n"), "lang")
    score = "(CAST(a AS DECIMAL(19)) * n * 1000) DIV (CAST(l AS DECIMAL(19)) * r)"
    scored = cuts.groupBy("lang", "words", "a", "n").agg(F.min(F.struct(F.expr(score).alias("score"), "cut", "l", "r")).alias("best"))
    scored = written(scored.select("lang", F.array_join("words", " ").alias("phrase"), "a", "best.l", "best.r", "n", "best.score"),
                     "scored-phrases")

    # First within parts of the table, so that no task ranks all phrases of a language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    first = scored.withColumn("part", F.spark_partition_id()).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(f"rank <= {top}")
    return first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(
        f"rank <= {top}").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
