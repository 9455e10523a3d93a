"""Documents scored by the cross-entropy difference of two word n-gram models.

A target model learns from texts of the wanted kind, a background model from the whole
corpus. Both predict each word (A-Z lower-cased) from those before it and share one
vocabulary, all words and word runs of the corpus. The difference of their losses per word
is low for documents that resemble the target more than the corpus.

The counts are never gathered in one place. Texts are read in blocks. A block sends each of
its n-grams once, in order of their hashes, to the part of the hash range that adds them up,
and gets back the totals of just these. Its texts stay out of that and are read again. So the
table of counts grows with the corpus, while a task holds one block or one part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.words import mix, text_blocks, text_buffer, word_hashes

BLOCK_BYTES = 1 << 24
PART_BYTES = 1 << 24
SMOOTHING = 5.0
# The target model's share of the background's estimate, which bounds what an unseen n-gram costs.
BACKGROUND_SHARE = 0.2
_NOTHING = np.zeros(1, np.uint64)  # the n-gram without words: it occurs before every word
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SCHEMA = "part int, block string, wanted boolean, keys binary, counts binary, target binary, texts binary, ids array<long>"
_FIELDS = pa.schema([("part", pa.int32()), ("block", pa.string()), ("wanted", pa.bool_()), ("keys", pa.binary()),
                     ("counts", pa.binary()), ("target", pa.binary()), ("texts", pa.binary()),
                     ("ids", pa.list_(pa.int64()))])


def _pack(values: np.ndarray) -> bytes:
    """Unsigned 64-bit integers, compressed byte plane by byte plane."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _grams(words: np.ndarray, bounds: np.ndarray, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each word's position in its text, and for n = 1 to `order` the hashes of the n-grams that
    end at the words from position n - 1 on."""
    place = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
    gram, found = words, [words]
    for n in range(1, order):
        longer = np.zeros_like(words)
        longer[1:] = mix(gram[:-1] * _MULTIPLIER + words[1:])
        gram = longer
        found.append(gram[place >= n])
    return place, found


def _name(number: int, words: np.ndarray) -> str:
    """A block's name, by place and content, so that different readings of changed rows never mix."""
    return f"{TaskContext.get().partitionId()}-{number}-{int(words.sum(dtype=np.uint64))}"


def _send(parts: int, order: int, wanted: bool):
    """Every block's distinct n-grams and their counts, by part."""
    step = -(-(1 << 64) // parts)
    cuts = np.array([step * k for k in range(1, parts)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, rows in enumerate(text_blocks(batches, BLOCK_BYTES)):
            words, bounds = word_hashes(*text_buffer(rows.column(1).combine_chunks()))
            keys, counts = np.unique(np.concatenate([_NOTHING, *_grams(words, bounds, order)[1]]), return_counts=True)
            counts[0] += len(words) - 1
            block, edges = _name(number, words), [0, *np.searchsorted(keys, cuts).tolist(), len(keys)]
            yield pa.RecordBatch.from_pylist(
                [{"part": k, "block": block, "wanted": wanted, "keys": _pack(np.diff(keys[a:b], prepend=_NOTHING)),
                  "counts": _pack(counts[a:b])} for k, (a, b) in enumerate(zip(edges, edges[1:])) if a < b], schema=_FIELDS)
    return run


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every block's texts, as numbers of their words."""
    for number, rows in enumerate(text_blocks(batches, BLOCK_BYTES)):
        words, bounds = word_hashes(*text_buffer(rows.column(1).combine_chunks()))
        known, place, often = np.unique(words, return_inverse=True, return_counts=True)
        common = np.argsort(-often, kind="stable")
        rank = np.empty(len(known), np.int64)
        rank[common] = np.arange(len(known))
        yield pa.RecordBatch.from_pylist([{
            "block": _name(number, words), "keys": _pack(known[common]), "counts": _pack(np.diff(bounds)),
            "texts": _pack(rank[place]), "ids": rows.column(0).to_pylist()}], schema=_FIELDS)


def _add_up(rows: pa.Table) -> pa.Table:
    """For the n-grams that each block sent to this part, their counts in the corpus and the target."""
    sent, answers = rows.to_pylist(), []
    keys = [np.cumsum(_unpack(r["keys"]), dtype=np.uint64) for r in sent]
    ends = np.cumsum([len(k) for k in keys])
    known, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.zeros((2, len(known)), np.int64)
    for r, end, k in zip(sent, ends, keys):  # a block has each n-gram once
        totals[int(r["wanted"]), place[end - len(k):end]] += _unpack(r["counts"]).astype(np.int64)
    for r, end, k in zip(sent, ends, keys):
        if not r["wanted"]:
            at = place[end - len(k):end]
            answers.append(r | {"keys": None, "counts": _pack(totals[0, at]), "target": _pack(totals[1, at])})
    return pa.Table.from_pylist(answers, schema=_FIELDS)


def _estimates(counts: np.ndarray, place: np.ndarray, grams: list[np.ndarray]) -> np.ndarray:
    """Each word's probability. An n-gram's estimate is smoothed by that of the next shorter one."""
    before = counts[grams[0]]
    chance = before / max(1.0, counts[0])
    for n in range(1, len(grams)):
        at = np.flatnonzero(place >= n)
        longer = np.zeros(len(place))
        longer[at] = counts[grams[n]]
        chance[at] = (longer[at] + SMOOTHING * chance[at]) / (before[at - 1] + SMOOTHING)
        before = longer
    return chance


def _score(order: int):
    def run(rows: pa.Table) -> pa.Table:
        own = sorted(rows.to_pylist(), key=lambda r: (r["texts"] is None, r["part"] or 0))
        texts, answers = own[0], own[1:]
        if texts["texts"] is None:
            raise RuntimeError("the texts changed while they were read")
        sizes = _unpack(texts["counts"]).astype(np.int64)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        place, grams = _grams(_unpack(texts["keys"])[_unpack(texts["texts"]).astype(np.int64)], bounds, order)
        keys, at = np.unique(np.concatenate([_NOTHING, *grams]), return_inverse=True)
        common, wanted = (np.concatenate([_unpack(r[name]) for r in answers]).astype(np.float64)
                          for name in ("counts", "target"))
        if len(common) != len(keys):
            raise RuntimeError("the texts changed while they were read")
        grams = np.split(at[1:], np.cumsum([len(g) for g in grams])[:-1])
        background = _estimates(common, place, grams)
        target = background
        if wanted[0]:
            target = BACKGROUND_SHARE * background + (1 - BACKGROUND_SHARE) * _estimates(wanted, place, grams)
        text = np.repeat(np.arange(len(sizes)), sizes)
        losses = [np.bincount(text, -np.log(p), len(sizes)) / np.maximum(sizes, 1) for p in (target, background)]
        return pa.table([pa.array(texts["ids"], pa.int64()), pa.array(sizes), *[
            pa.array(x, mask=sizes == 0) for x in (*losses, losses[0] - losses[1])]],
            names=["id", "n_words", "target_loss", "background_loss", "score"])
    return run


def cross_entropy_difference(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             order: int = 2) -> DataFrame:
    """(id_col, n_words, target_loss, background_loss, score) for every row of `docs`.

    The losses are mean nats per word under the model of `target` (text_col) and of all of
    `docs`; `score` is the first less the second. The models count runs of up to `order` words.
    Null, empty and blank texts have no loss and a null score. Repeated rows count each time and
    get the same score each. With an empty `target` both models are the same. Other columns are
    ignored. `docs` is read several times and must give the same rows in the same order, as a
    stored table does; changed rows are an error.
    """
    rows, size = docs.agg(F.count(F.lit(1)), F.sum(F.octet_length(text_col))).first()
    more = target.count() / max(1, rows)  # the target's texts are taken to be as long as the others
    parts = max(1, math.ceil((size or 0) * (1 + more) * order / 2 / PART_BYTES))
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    sent = texts.mapInArrow(_send(parts, order, False), _SCHEMA).union(
        target.select(F.lit(None).cast("long"), F.col(text_col)).mapInArrow(_send(parts, order, True), _SCHEMA))
    answers = sent.groupBy("part").applyInArrow(_add_up, _SCHEMA)
    # The texts are read again, which is cheaper than to send them along with their n-grams. They
    # come first in both unions, so that their partitions have the same numbers.
    return texts.mapInArrow(_words, _SCHEMA).union(answers).groupBy("block").applyInArrow(
        _score(order), "id long, n_words long, target_loss double, background_loss double, score double"
    ).withColumnRenamed("id", id_col)
