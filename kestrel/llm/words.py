"""Words of many texts at once, as byte positions and 64-bit hashes in flat numpy arrays.

Tasks that look at every word of every text call these helpers on Arrow columns instead of
looping over Python strings. Hashes are over UTF-8 bytes; two different words share one with
a chance of about 1 in 10^19.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes that belong to a word when white space (space, tab to carriage return) parts words.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# Bytes that belong to a word when everything but ASCII letters, digits and non-ASCII parts words.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``firsts[t]`` to ``firsts[t+1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    hashes: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit changes about half of the output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def release_memory() -> None:
    """Hand freed memory back to the system.

    Python workers outlive their tasks. What an idle one keeps is missing in later stages.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        ctypes.CDLL(None).malloc_trim(0)


def slices(texts: pa.Array, most_bytes: int = 1 << 19) -> Iterator[pa.Array]:
    """Consecutive slices that hold up to ``most_bytes`` of text each, or one longer text.

    Null texts come out empty. Bounds the memory of flat arrays; nothing is left out.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        after = max(first + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield texts.slice(first, after - first)
        first = after


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (and the last one ends)."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), starts - starts[0]
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, for positions 0 to n-1."""
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            factors = np.full(n, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.cumprod(factors)
    return _powers["up"][:n], _powers["down"]


def find_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Every word of every text; ``lower`` turns A-Z into a-z first."""
    data, text_starts = flat_bytes(texts)
    if lower:
        data = _LOWER[data]
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(text_starts), np.int64), none.astype(np.uint64))
    inside = word_bytes[data]
    cut = np.zeros(n + 1, bool)
    cut[text_starts] = True
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | cut[1:n]
    closes = inside
    closes[:-1] &= ~inside[1:] | cut[1:n]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return hashed_words(data, text_starts, starts, ends)


def hashed_words(data: np.ndarray, text_starts: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Words:
    """Words at given places of flat texts."""
    up, down = _power_tables(max(len(data), 1))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(data, starts, ends, np.searchsorted(starts, text_starts), hashes)


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has its whole word sequence as one shingle; one without words has none.
    """
    hashes, n = words.hashes, len(words.hashes)
    folded = mix(hashes + np.uint64(size))
    rolled = folded.copy()
    for k in range(1, size):
        rolled[:max(n - k, 0)] = mix(rolled[:max(n - k, 0)] * np.uint64(3) + hashes[k:])
    for first, last in zip(words.firsts[:-1].tolist(), words.firsts[1:].tolist()):
        if last - first >= size:
            yield np.unique(rolled[first:last - size + 1])
        elif last > first:
            whole = folded[first:first + 1] + np.uint64(last - first)
            for k in range(first + 1, last):
                whole = mix(whole * np.uint64(3) + hashes[k:k + 1])
            yield whole
        else:
            yield hashes[:0]


class Ragged(NamedTuple):
    """Rows of different lengths: row ``i`` is ``values[starts[i]:starts[i] + lengths[i]]``."""

    values: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def take(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of the chosen rows in a row, and where each row ends there."""
        lengths = self.lengths[which]
        ends = np.cumsum(lengths)
        places = np.repeat(self.starts[which] - ends + lengths, lengths)
        places += np.arange(len(places))
        return self.values[places], ends


def ragged(values: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Rows that follow one another in ``values``."""
    return Ragged(values, np.cumsum(lengths) - lengths, lengths)


def word_strings(words: Words, which: np.ndarray) -> pa.Array:
    """The chosen words as an Arrow string column."""
    data, ends = Ragged(words.data, words.starts, words.ends - words.starts).take(which)
    return pa.LargeStringArray.from_buffers(
        len(which), pa.py_buffer(np.concatenate([[0], ends]).astype(np.int64)), pa.py_buffer(data))


def sum_per_text(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sum values given per word (along the first axis) over each text's words."""
    sums = np.zeros((len(values) + 1, *values.shape[1:]), np.result_type(values, np.int64))
    np.cumsum(values, axis=0, out=sums[1:])
    return sums[firsts[1:]] - sums[firsts[:-1]]


def distinct_words(words: Words) -> tuple[pa.Array, np.ndarray]:
    """The distinct words as strings, and for every word the number of its distinct one.

    Work that depends on a word alone is then done once for each distinct word.
    """
    _, which, numbers = np.unique(words.hashes, return_index=True, return_inverse=True)
    return word_strings(words, which), numbers


class WordMemo:
    """Remembers what ``encode`` made of each word, so that a task encodes most words only once.

    ``encode`` turns strings into rows of numbers. Past ``most`` words the memory starts afresh,
    which costs time but changes no result.
    """

    def __init__(self, encode: Callable[[pa.Array], Ragged], most: int = 700_000):
        self.encode, self.most = encode, most
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.rows = None

    def __call__(self, words: Words) -> tuple[Ragged, np.ndarray]:
        """All remembered rows, and for every word the number of its row."""
        hashes, which, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > self.most:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == hashes[known]
        if self.rows is None or not known.all():
            new = self.encode(word_strings(words, which[~known]))
            old = self.rows or ragged(new.values[:0], new.lengths[:0])
            self.rows = Ragged(np.concatenate([old.values, new.values]),
                               np.concatenate([old.starts, new.starts + len(old.values)]),
                               np.concatenate([old.lengths, new.lengths]))
            numbers = np.arange(len(old.lengths), len(self.rows.lengths))
            self.numbers = np.insert(self.numbers, at[~known], numbers)
            self.hashes = np.insert(self.hashes, at[~known], hashes[~known])
            at = np.searchsorted(self.hashes, hashes)
        return self.rows, self.numbers[at][inverse]
