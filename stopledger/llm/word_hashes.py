"""Split many documents into words at once and hash every word, all in numpy.

Word and span hashes are 64-bit polynomials over a random value per byte, taken from prefix
sums, so the hash of any span costs two look-ups.
"""

from functools import lru_cache
from typing import NamedTuple

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)

#: Byte classes and the ASCII lower-case map.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


class Words(NamedTuple):
    """Words of some documents: byte spans, and the first word of each row (one more at the end)."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(data: np.ndarray, starts: np.ndarray, is_word: np.ndarray) -> Words:
    """Maximal runs of bytes in the class ``is_word``; a word never crosses rows."""
    inside = is_word[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[starts] = False
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[starts] = False
    start = np.flatnonzero(inside & ~before[:-1])
    end = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(start, end, np.searchsorted(start, starts))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class SpanHasher:
    """Hashes of byte spans of ``data``; ``fold`` maps bytes first, such as to lower case."""

    def __init__(self, data: np.ndarray, fold: np.ndarray | None = None):
        values = _BYTE_VALUES if fold is None else _BYTE_VALUES[fold]
        size = max(1 << 20, 1 << len(data).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[: len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(np.uint64))


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` word hashes, rows ignored."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words[i : i + count]
    return mix(total)


def covered(size: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in any of the spans."""
    change = np.bincount(start, minlength=size + 1).astype(np.int64) - np.bincount(end, minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def row_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each row; ``starts`` has one more entry at the end."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[starts])
