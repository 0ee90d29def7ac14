"""Words, lines and shingles of whole Arrow text columns as 64-bit hashes, in numpy.

A text column in Arrow is one run of UTF-8 bytes with offsets, so words are found and hashed
for a whole slice of documents at once, without a Python string per word.  Words are runs of
bytes other than blanks (space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Texts are hashed in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 20

BLANKS = (32, 9, 10, 11, 12, 13)
_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[list(BLANKS)] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective 64-bit mixer (the finaliser of splitmix64)."""
    with np.errstate(over="ignore"):
        x = (x + np.uint64(seed + 1) * _STEP).astype(np.uint64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(256, dtype=np.uint64), 7)


@lru_cache(maxsize=4)
def _powers(n: int) -> np.ndarray:
    """Successive powers of an odd multiplier, modulo 2**64."""
    with np.errstate(over="ignore"):
        return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, _STEP)]).astype(np.uint64))


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty, non-overlapping byte run ``data[start:end]``."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    inside = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
    longest = int(sizes.max())
    power = _powers(1 << max(6, (longest - 1).bit_length()))
    with np.errstate(over="ignore"):
        terms = _BYTE[data[np.repeat(starts, sizes) + inside]] * power[inside]
        return mix(np.add.reduceat(terms, first) + sizes.astype(np.uint64))


def fold(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _FOLD[data]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset of each text (one more than there are texts).

    Null texts are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), at


def binary_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without nulls, from its first value on, and the values' offsets."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return (np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and data.size else np.zeros(0, np.uint8)), at


def int_lists(column: pa.Array) -> Iterator[np.ndarray]:
    """The values of a column of integer lists; null is empty."""
    values = column.values.to_numpy(zero_copy_only=False)
    at = column.offsets.to_numpy().tolist()
    for a, b, valid in zip(at, at[1:], column.is_valid().to_pylist()):
        yield values[a:b] if valid else values[:0]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column at document borders: ``(first row, bytes, offsets from 0)`` per slice."""
    data, at = text_bytes(column)
    row, rows = 0, len(at) - 1
    while row < rows:
        upto = int(np.searchsorted(at, at[row] + size, side="right")) - 1
        upto = min(rows, max(upto, row + 1))
        yield row, data[at[row]:at[upto]], at[row:upto + 1] - at[row]
        row = upto


def word_spans(data: np.ndarray, at: np.ndarray, blank: np.ndarray = _IS_BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, words)``: the byte span of every word, and the words of each text.

    ``blank`` tells for each byte value whether it separates words.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(at) - 1, np.int64)
    solid = ~blank[data]
    border = np.zeros(len(data) + 1, bool)
    border[at] = True
    opens = solid.copy()
    opens[1:] &= ~solid[:-1] | border[1:-1]
    closes = solid.copy()
    closes[:-1] &= ~solid[1:] | border[1:-1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.diff(np.searchsorted(starts, at))


def word_hashes(data: np.ndarray, at: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, with A-Z in lower case if ``fold``, and the words of each text."""
    starts, ends, words = word_spans(data, at)
    return hash_runs(_FOLD[data] if fold else data, starts, ends), words


def shingle_sets(data: np.ndarray, at: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words has its whole word sequence as its one shingle; a text without
    words has none.
    """
    hashes, words = word_hashes(data, at)
    runs = [hashes]  # runs[k - 1][i] is the hash of the k words from word i on
    with np.errstate(over="ignore"):
        for k in range(1, width):
            runs.append(mix(runs[-1][:-1] * _STEP + hashes[k:], k) if len(runs[-1]) else runs[-1])
    first = 0
    for n in words.tolist():
        k = min(width, n)
        yield np.unique(runs[k - 1][first:first + n - k + 1]) if k else hashes[:0]
        first += n
