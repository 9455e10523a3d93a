"""Vectorised word hashing over Arrow text columns.

Words are maximal runs of bytes other than ASCII white space (0x20, 0x09-0x0D), with
A-Z lower-cased. They are hashed straight from the Arrow buffer with numpy, so no
Python string is made per word. A word's hash is a polynomial over its bytes modulo
2**64, taken as a difference of running sums, then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mixer (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    codes[ord("A"):ord("Z") + 1] += np.uint64(32)
    return mix((codes + np.uint64(1)) * np.uint64(_MULTIPLIER))


_VALUE = _byte_values()
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        factors = np.full(max(size, SEGMENT_BYTES + 4096), base, dtype=np.uint64)
        factors[0] = 1
        table = _powers[base] = np.multiply.accumulate(factors)
    return table


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n+1 offsets of its texts; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_places(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First and last-plus-one byte of all words in order, words being runs of bytes not in `gap`."""
    word = ~gap[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = word[inner]
    ends[inner - 1] = word[inner - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def hash_places(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words at the given places, which are in order."""
    out = np.empty(len(begins), np.uint64)
    i = 0
    while i < len(begins):
        j = max(i + 1, int(np.searchsorted(ends, begins[i] + SEGMENT_BYTES, "right")))
        a, b = begins[i], ends[j - 1]
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_VALUE[data[a:b]] * _power_table(_MULTIPLIER, b - a)[:b - a], out=sums[1:])
        start = begins[i:j] - a
        out[i:j] = (sums[ends[i:j] - a] - sums[start]) * _power_table(_INVERSE, b - a)[start]
        i = j
    return mix(out + (ends - begins).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray, prefix: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and n+1 bounds: text i has words bounds[i]:bounds[i+1].
    With `prefix`, only so many leading bytes of a word count; shorter words hash as before."""
    begins, ends = word_places(data, offsets)
    if prefix:
        ends = np.minimum(ends, begins + prefix)
    return hash_places(data, begins, ends), np.searchsorted(begins, offsets)


def text_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Rows whose last column is a text, in blocks of about `size` bytes; no text is divided."""
    held, filled = [], 0
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
        a = 0
        while a < batch.num_rows:
            before = int(ends[a - 1]) if a else 0
            b = max(a + 1, int(np.searchsorted(ends, before + size - filled, "right")))
            held.append(batch.slice(a, b - a))
            filled += int(ends[min(b, batch.num_rows) - 1]) - before
            a = b
            if filled >= size or a < batch.num_rows:
                yield pa.Table.from_batches(held)
                held, filled = [], 0
    if held:
        yield pa.Table.from_batches(held)


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of `size` words. A text with
    fewer words has its whole sequence as its only shingle; one without words has none."""
    whole = hashes[: max(0, len(hashes) - size + 1)].copy()
    for k in range(1, size):
        whole = mix(whole * np.uint64(_MULTIPLIER) + hashes[k:k + len(whole)])
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            run = whole[a:b - size + 1]
        elif b > a:
            run = hashes[a:a + 1]
            for k in range(a + 1, b):
                run = mix(run * np.uint64(_MULTIPLIER) + hashes[k:k + 1])
            run = mix(run + np.uint64(b - a))
        else:
            run = hashes[:0]
        yield np.unique(run)


_RAW = mix(np.arange(257, 513, dtype=np.uint64) * np.uint64(_MULTIPLIER))


def run_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` bytes, as they are, in order."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_RAW[data] * _power_table(_MULTIPLIER, len(data))[:len(data)], out=sums[1:])
    count = max(0, len(data) - size + 1)
    return mix((sums[size:] - sums[:count]) * _power_table(_INVERSE, len(data))[:count])
