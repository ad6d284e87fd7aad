"""Words, shingles and MinHash values of texts, for use inside tasks.

Texts are handled as UTF-8 bytes: ``bytes.lower`` changes A-Z only and
``bytes.split`` cuts at the six ASCII white-space characters only, which is the
definition of a word throughout this package.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
import xxhash

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_HALF = np.uint64(32)
_BLANKS = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))


class WordHashes(dict):
    """64-bit hashes of words, remembered up to ``limit`` words at a time."""

    def __init__(self, limit: int = 100_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def slices(batches: Iterator, rows: int = 500) -> Iterator:
    """A few rows at a time, so that no task holds what it makes of a whole batch.

    Python workers stay while other steps run, so memory that is free after the last
    batch goes back to the system.
    """
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)
    pa.system_memory_pool().release_unused()


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a text; none for a null text."""
    return text.lower().split() if text else []


def bare_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a text with ASCII punctuation taken as white space."""
    return text.lower().translate(_BLANKS).split() if text else []


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for every run of ``width`` words, in order.

    A text of fewer words has one shingle, its whole sequence; no words, none.
    """
    width = min(width, len(hashes))
    if not width:
        return hashes
    out = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        out = out * _PRIME + hashes[k:k + len(out)]
        out ^= out >> _HALF
    return out * _MIX


class MinHash:
    """``bands`` x ``rows`` minima of a set under random linear hash functions."""

    def __init__(self, bands: int, rows: int, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.bands, self.rows = bands, rows
        self.times = draw.integers(0, 2**63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
        self.plus = draw.integers(0, 2**63, bands * rows, np.uint64)
        self.band_no = np.arange(1, bands + 1, dtype=np.uint64)

    def minima(self, values: np.ndarray) -> np.ndarray:
        least = np.full(len(self.times), np.iinfo(np.uint64).max, np.uint64)
        for at in range(0, len(values), 1024):
            part = values[at:at + 1024, None] * self.times
            part += self.plus
            np.minimum(least, part.min(axis=0), out=least)
        return least

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """One key per band; sets that agree on all rows of a band share its key."""
        keys = self.band_no.copy()
        for column in minima.reshape(self.bands, self.rows).T:
            keys = keys * _PRIME + column
            keys ^= keys >> _HALF
        return (keys * _MIX).view(np.int64)


def low_bits(minima: np.ndarray) -> np.ndarray:
    """Two bits of each minimum, 32 minima to a long."""
    bits = ((minima >> _HALF) & np.uint64(3)).reshape(-1, 32)
    return (bits << np.arange(0, 64, 2, dtype=np.uint64)).sum(axis=1, dtype=np.uint64).view(np.int64)
