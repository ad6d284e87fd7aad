"""Byte-level BPE encoding and decoding of whole texts.

A text is split into words by the vocabulary's pattern. Each distinct word is encoded
once and remembered within a task. The words not yet known are taken together, as rows
of a byte array, and ranked merges are folded over all rows at once: each step joins in
every row the neighbouring pair whose joined bytes have the lowest rank, until no pair
has one. Ids travel as packed little-endian unsigned 32-bit integers, and decoding joins
the byte pieces they stand for. Both are narrow column functions: no text is shuffled.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from legaudit.llm.text import slices

#: How the vocabulary splits a text into words.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Runs of text remembered at a time in one task; beyond it the memory starts anew.
REMEMBERED = 150_000
#: Bytes of the words whose merges are folded together.
FOLDED = 60_000
#: Texts taken together.
TEXTS = 100
_NONE = np.int32(2**31 - 1)


def read_ranks(folder: str | None = None, name: str = VOCABULARY) -> dict[bytes, int]:
    """The ranks of a vocabulary file: a base64 token and its rank on each line.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``. The file is read
    where this is called and goes to the tasks with the column function.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """The rank of every joinable pair of ids, and the fold that applies them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {ranks[t[:k]] << 32 | ranks[t[k:]]: rank for t, rank in ranks.items()
                 for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks}
        self.keys = np.array(sorted(pairs), np.int64)
        self.found = np.array([pairs[k] for k in self.keys.tolist()], np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids when joined, or ``_NONE``; -1 joins with nothing."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (right >= 0), self.found[at], _NONE)

    def encode(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each word with its packed ids."""
        rest = []
        for word in words:
            if word in self.ranks:
                yield word, self.ranks[word].to_bytes(4, "little")
            elif word:
                rest.append(word)
        rest.sort(key=len)  # rows of one array are then about as long as each other
        while rest:
            rows = max(1, FOLDED // len(rest[-1]))
            yield from self._fold(rest[-rows:])
            del rest[-rows:]

    def _fold(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Merge in all ``words`` at once. Column 0 and the last one stand for the ends."""
        lengths = np.array([len(w) for w in words])
        width = lengths.max() + 2
        inside = np.arange(width) - 1
        inside = (inside >= 0) & (inside < lengths[:, None])
        ids = np.full((len(words), width), -1, np.int64)
        ids[inside] = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        after = np.broadcast_to(np.arange(1, width + 1), ids.shape).copy()
        before = after - 2
        ranks = np.full(ids.shape, _NONE, np.int32)
        ranks[:, :-1] = self.rank(ids[:, :-1], ids[:, 1:])
        row = np.arange(len(words))
        while len(row):
            at = ranks[row].argmin(axis=1) if len(row) < len(words) else ranks.argmin(axis=1)
            least = ranks[row, at]
            open_ = least != _NONE
            row, at, least = row[open_], at[open_], least[open_]
            joined = after[row, at]
            follows, precedes = after[row, joined], before[row, at]
            ids[row, at], ids[row, joined] = least, -1
            after[row, at], before[row, follows] = follows, at
            ranks[row, joined] = _NONE
            ranks[row, at] = self.rank(ids[row, at], ids[row, follows])
            ranks[row, precedes] = self.rank(ids[row, precedes], ids[row, at])
        left = ids >= 0
        packed = ids[left].astype("<u4").tobytes()
        ends = (4 * np.cumsum(left.sum(axis=1))).tolist()
        for word, start, end in zip(words, [0, *ends], ends):
            yield word, packed[start:end]


class Encoder:
    """Encodes texts, remembering the runs of text between two blanks.

    A word may start with a blank but never holds one further on, so a text that is cut
    before single blanks can be encoded run by run.
    """

    cut = re.compile(r"(?<=\S)(?= \S)").split

    def __init__(self, ranks: dict[bytes, int]):
        self.merges, self.words = Merges(ranks), regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Packed ids of each text."""
        cut = [self.cut(text or "") for text in texts]
        new = set(chain.from_iterable(cut))
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
        new.difference_update(self.known)
        split = {run: [w.encode() for w in self.words(run)] for run in new}
        ids = dict(self.merges.encode(set(chain.from_iterable(split.values()))))
        self.known.update((run, b"".join(map(ids.__getitem__, words)))
                          for run, words in split.items())
        return [b"".join(map(self.known.__getitem__, runs)) for runs in cut]


def encode(text: Column, ranks: dict[bytes, int]) -> Column:
    """Packed ids of a text; a null text is an empty one and has no ids."""
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(ranks)
        for texts in slices(batches, TEXTS):
            yield pa.array(encoder.encode(texts.to_pylist()), pa.binary())

    return _column(encoded, text)


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The UTF-8 bytes that packed ids stand for; null ids stand for none."""
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = {rank: token for token, rank in ranks.items()}
        for packed in slices(batches, TEXTS):
            yield pa.array([b"".join(map(pieces.__getitem__, np.frombuffer(p or b"", "<u4").tolist()))
                            for p in packed.to_pylist()], pa.binary())

    return _column(decoded, ids)


def token_count(ids: Column) -> Column:
    """How many ids a packed column value holds."""
    return F.floor(F.octet_length(ids) / 4)


def _column(function, column: Column) -> Column:
    function.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(function, BinaryType())(column)
