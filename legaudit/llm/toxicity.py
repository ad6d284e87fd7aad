"""Toxicity of texts by compression distance.

Two zstandard dictionaries are trained from labelled texts. The ordinary one is
zstandard's own training over ordinary texts. The toxic one holds the few word
beginnings that together occur in nearly all toxic texts and hardly in ordinary
ones, followed by the ordinary dictionary, so that it compresses ordinary wording
equally well. A window is one word, repeated until it is long enough to compress;
the bytes that the toxic dictionary saves on it are the window's evidence. A text's
evidence is that of the three best windows that stand near each other, so that a long text does
not gather it by chance, and calibration on held-back labelled texts turns it into the share of
toxic texts among those with as much evidence.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import nlargest

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from legaudit.llm.text import bare_words, slices

#: Labelled texts drawn for training, toxic and ordinary, and the longest text drawn.
TOXIC_SAMPLE, ORDINARY_SAMPLE, LONGEST_SAMPLED = 2_000, 6_000, 50_000
ORDINARY_DICTIONARY = 4096
WINDOW = 24
#: Most bytes that count for one window, and how many of a text's best windows count.
MOST_SAVED, BEST = 12, 3
MOST_EVIDENCE = MOST_SAVED * BEST
#: Words of a stretch; windows count together if they stand in one stretch or in two adjoining ones.
STRETCH = 120


@dataclass(frozen=True)
class Model:
    """Both dictionaries, and the score for each number of bytes saved from 0 up."""

    ordinary: bytes
    toxic: bytes
    scores: tuple[float, ...]


def _words(text: str | None) -> list[bytes]:
    return bare_words((text or "").encode())


class Windows(dict):
    """Bytes that the toxic dictionary saves on the window of a word."""

    def __init__(self, ordinary: bytes, toxic: bytes, limit: int = 500_000):
        super().__init__()
        self.limit = limit
        self.by_ordinary, self.by_toxic = _compressor(ordinary), _compressor(toxic)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        window = b" " + word + b" "
        window *= -(-WINDOW // len(window))
        saved = len(self.by_ordinary.compress(window)) - len(self.by_toxic.compress(window))
        self[word] = saved = min(max(saved, 0), MOST_SAVED)
        return saved

    def evidence(self, words: list[bytes]) -> int:
        stretches = defaultdict(set)
        for place, word in enumerate(words):
            if self[word]:
                stretches[place // STRETCH].add(word)
        return max((sum(nlargest(BEST, map(self.__getitem__, here | stretches.get(number + 1, set()))))
                    for number, here in stretches.items()), default=0)


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    how = zstandard.ZstdCompressionParameters.from_level(
        9, min_match=5, write_content_size=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=how)


def _telling(toxic: list[set[bytes]], ordinary: list[set[bytes]]) -> list[bytes]:
    """The fewest word beginnings, or words, that mark nearly all toxic texts and few others."""
    def starts(words: set[bytes]) -> set[bytes]:
        whole = {b" " + w + b" " for w in words if len(w) > 2}
        return whole | {w[:n] for w in whole for n in (5, 6, 7) if len(w) > n}

    shared: dict[bytes, bytes] = {}
    found = [{shared.setdefault(s, s) for s in starts(words)} for words in toxic]
    here = Counter(s for each in found for s in each)
    here = {s: n for s, n in here.items() if n >= 3}
    there: Counter = Counter()
    for words in ordinary:
        there.update(s for s in starts(words) if s in here)
    scale = len(toxic) / max(1, len(ordinary))
    texts = {s: set() for s, n in here.items() if n >= 5 * (there[s] + 1) * scale}
    for i, each in enumerate(found):
        for start in each & texts.keys():
            texts[start].add(i)
    chosen, least = [], max(3, len(toxic) // 250)
    left = set(range(len(toxic)))
    while texts:
        best = max(texts, key=lambda s: (len(texts[s] & left), len(texts[s]), len(s), s))
        if len(texts[best] & left) < least:
            break
        chosen.append(best)
        left -= texts.pop(best)
    # Later picks mark texts already explained by an earlier one; they still tell.
    chosen += [s for s in sorted(texts) if len(texts[s]) >= len(toxic) // 20 and s[-1:] == b" "]
    return chosen


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic") -> Model:
    """Train on a sample of the labelled texts, drawn by the hash of their ids.

    At most ``TOXIC_SAMPLE`` and ``ORDINARY_SAMPLE`` texts of up to ``LONGEST_SAMPLED``
    bytes are drawn: first their ids, so that no other text leaves its task. Rows with a
    null id, text or label are not used. Without toxic or without ordinary texts every text
    scores 0.
    """
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .where(F.octet_length("text").between(1, LONGEST_SAMPLED)))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    share = {r["label"]: r["count"] for r in known.where("label in (0, 1)")
             .groupBy("label").count().collect()}
    shared: dict[bytes, bytes] = {}  # one copy of each word for all texts
    words = {}
    for label, most in ((1, TOXIC_SAMPLE), (0, ORDINARY_SAMPLE)):
        ids = known.where(F.col("label") == label).select("id", F.xxhash64("id").alias("draw"))
        drawn = ids.join(texts.select("id"), "id").distinct().orderBy("draw", "id").limit(most)
        rows = texts.join(F.broadcast(drawn), "id").orderBy("draw", "text").limit(most)
        words[label] = [[shared.setdefault(w, w) for w in _words(r["text"])]
                        for r in rows.select("text").toLocalIterator()]
    if min(map(len, words.values())) < 2:
        return Model(b"", b"", (0.0,) * (MOST_EVIDENCE + 1))
    taught = {label: [set(w) for w in words[label][::2]] for label in (0, 1)}
    telling = _telling(taught[1], taught[0])
    pieces = [b" " + b" ".join(sorted(w)) for w in taught[0]]
    pieces = [p[at:at + 200] for p in pieces for at in range(0, len(p), 200)]
    try:
        ordinary = zstandard.train_dictionary(ORDINARY_DICTIONARY, pieces).as_bytes()
    except zstandard.ZstdError:  # too few texts to train on: take them as they are
        ordinary = b"".join(pieces)[-ORDINARY_DICTIONARY:].rjust(8)
    toxic = b"".join(reversed(telling)) + b" " * 8 + ordinary
    windows = Windows(ordinary, toxic)
    counts = {label: np.bincount([windows.evidence(w) for w in words[label][1::2]],
                                 minlength=MOST_EVIDENCE + 1) for label in (0, 1)}
    weight = {label: share[label] / max(1, counts[label].sum()) for label in (0, 1)}
    return Model(ordinary, toxic, _rising(weight[1] * counts[1], weight[0] * counts[0]))


def _rising(toxic: np.ndarray, ordinary: np.ndarray) -> tuple[float, ...]:
    """Share of toxic texts by evidence, pooled so that it never falls as evidence grows."""
    pools: list[list[float]] = []
    prior = toxic.sum() / (toxic.sum() + ordinary.sum())
    for t, o in zip(toxic + 0.01 * prior, toxic + ordinary + 0.01):
        pools.append([t, o, 1])
        while len(pools) > 1 and pools[-2][0] / pools[-2][1] > pools[-1][0] / pools[-1][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return tuple(float(t / o) for t, o, n in pools for _ in range(int(n)))


def score(text: Column, model: Model) -> Column:
    """The chance, 0 to 1, that a text is toxic; a null or empty text has no evidence."""
    if not model.toxic:
        return F.lit(0.0)

    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        windows = Windows(model.ordinary, model.toxic)
        for texts in slices(batches):
            yield pa.array([model.scores[windows.evidence(_words(t))] for t in texts.to_pylist()], pa.float64())

    scored.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(scored, DoubleType())(text)
