"""Words of letters and their character n-grams, as numbers for linear models.

A word's features are its n-grams, with marks at its borders so that affixes differ from the
same letters inside a word, and the word itself.  All are hashed into a fixed number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from . import tokens

# Letters are a-z and every byte of a non-ASCII character.
_NO_LETTER = np.ones(256, bool)
_NO_LETTER[ord("a"):ord("z") + 1] = False
_NO_LETTER[128:] = False
# Texts are taken in slices of about this many bytes; a slice needs some sixty times as much memory.
SLICE_BYTES = 1 << 20


def features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray, sizes: Sequence[int],
             rows: int) -> tuple[np.ndarray, np.ndarray]:
    """``(feature rows, first feature of each word)`` of words given by their byte spans."""
    lengths = ends - starts
    wide = lengths + 2
    first = np.cumsum(wide) - wide
    text = np.full(int(wide.sum()), 1, np.uint64)  # a border mark on both sides of each word
    inside = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    text[np.repeat(first + 1, lengths) + inside] = data[np.repeat(starts, lengths) + inside]
    text[first + wide - 1] = 2
    room = np.repeat(first + wide, wide) - np.arange(len(text))  # bytes from here to the word's end
    owner = np.repeat(np.arange(len(starts)), wide)
    gram, found, owners = tokens.mix(text, 21), [hashes % np.uint64(rows)], [np.arange(len(starts))]
    with np.errstate(over="ignore"):
        for n in range(2, max(sizes) + 1):
            gram = tokens.mix(gram[:-1] * np.uint64(31) + text[n - 1:], n)
            if n in sizes:
                whole = room[:len(gram)] >= n
                found.append(gram[whole] % np.uint64(rows))
                owners.append(owner[:len(gram)][whole])
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return np.concatenate(found)[order].astype(np.int64), np.searchsorted(owners[order], np.arange(len(starts)))


def distinct_words(data: np.ndarray, at: np.ndarray, sizes: Sequence[int], rows: int):
    """``(word numbers in order, words of each text, feature rows, first feature of each distinct word)``."""
    data = tokens.fold(data)
    starts, ends, words = tokens.word_spans(data, at, _NO_LETTER)
    hashes = tokens.hash_runs(data, starts, ends)
    kept, first, number = np.unique(hashes, return_index=True, return_inverse=True)
    if not len(kept):
        return number, words, np.zeros(0, np.int64), np.zeros(0, np.int64)
    return number, words, *features(data, starts[first], ends[first], kept, sizes, rows)


def word_slices(column: pa.Array, sizes: Sequence[int], rows: int, whole: bool = False) -> Iterator[tuple]:
    """``(first row, *distinct_words)`` for slices of a text column, or for all of it at once."""
    for row, data, at in tokens.slices(column, 1 << 62 if whole else SLICE_BYTES):
        yield row, *distinct_words(data, at, sizes, rows)


def sums_by(values: np.ndarray, order: np.ndarray, first: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Sum the rows of ``values`` by target row: taken in ``order``, runs from ``first`` go to ``at``."""
    out = np.zeros((size, *values.shape[1:]), values.dtype)
    if len(first):
        out[at] = np.add.reduceat(values[order], first, axis=0)
    return out


def runs_of(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(order, first, at)`` for ``sums_by``: how to sum rows by ``keys``."""
    order = np.argsort(keys, kind="stable")
    at, first = np.unique(keys[order], return_index=True)
    return order, first, at


class Adam:
    """Adaptive gradient steps for one array of parameters."""

    def __init__(self, values: np.ndarray, rate: float):
        self.values, self.rate, self.steps = values, rate, 0
        self.mean, self.square = np.zeros_like(values), np.zeros_like(values)

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient * gradient - self.square)
        scale = np.sqrt(self.square / (1 - 0.99 ** self.steps)) + 1e-8
        self.values -= self.rate * (self.mean / (1 - 0.9 ** self.steps)) / scale
