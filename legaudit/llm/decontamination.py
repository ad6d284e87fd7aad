"""Documents that contain passages of a benchmark, also reworded ones.

Passages are overlapping runs of words, described by TF-IDF weights of the rarest
words of each benchmark item; a long item is searched for by the rarest words of each of
its parts, so that a quote from anywhere in it is found. A randomised singular value decomposition of the
passages' matrix gives a latent space: Spark adds up a small random sketch of the
matrix over all passages, whose right singular vectors span its rows. Passages whose
latent vector is close to an item's are candidates. A candidate counts if the longest
common subsequence of words covers most of the item, or a lesser part together with the
item's answer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legaudit.llm.text import bare_words, slices
from legaudit.session import ensure_checkpoint_dir

#: Passages start every ``STRIDE`` words and are twice as long, so that any ``STRIDE``
#: words in a row lie whole in one of them.
STRIDE = 48
#: Benchmark items searched for at once; with more, the corpus is read once per block.
BLOCK = 250
LATENT, SKETCH = 300, 512
RAREST = 12
MIN_COSINE = 0.4
#: Share of an item's words that must recur in order, without and with its answer.
SHARE, SHARE_WITH_ANSWER = 0.8, 0.6
SHORTEST_ITEM = 5
#: Words of each part of a long item, and from one part to the next: whatever is long
#: enough to count holds a whole part.
PART = STRIDE // 3
LEAST_QUOTE = int(SHARE_WITH_ANSWER * STRIDE)
PART_STEP = LEAST_QUOTE - PART + 1


@dataclass
class Item:
    """A benchmark item, or a part of a long one with the words around it.

    ``part`` are the words of which the ``rarest`` are searched for.
    """

    item_id: object
    words: list[bytes]
    answer: list[bytes]
    part: list[bytes]
    rarest: list[bytes]


def _items(benchmark: DataFrame) -> list[Item]:
    out = []
    for item_id, text, answer in benchmark.collect():
        words = bare_words(text)
        if len(words) > STRIDE:
            for at in range(PART_STEP - 1, len(words) - LEAST_QUOTE + PART_STEP, PART_STEP):
                first = max(0, min(at + PART // 2 - STRIDE, len(words) - 2 * STRIDE))
                out.append(Item(item_id, words[first:first + 2 * STRIDE], bare_words(answer),
                                words[at:at + PART], []))
        elif len(words) >= SHORTEST_ITEM:
            out.append(Item(item_id, words, bare_words(answer), words, []))
    return out


def _frequencies(docs: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """In how many documents each of ``words`` occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = dict.fromkeys(words, 0)
        for batch in batches:
            for text in batch.column("text"):
                for word in words.intersection(bare_words(text.as_py())):
                    found[word] += 1
        seen = {w: n for w, n in found.items() if n}
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()),
                                          pa.array(seen.values(), pa.int64())], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word binary, n bigint")
    return {bytes(r["word"]): r["n"] for r in counts.groupBy("word").agg(F.sum("n").alias("n"))
            .collect()}


def _passages(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Passages with two or more of ``terms``: id, start, term numbers and words."""
    kind = docs.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, starts, numbers, texts = [], [], [], []
            for row, text in enumerate(batch.column("text")):
                words = bare_words(text.as_py())
                at: dict[int, set[int]] = {}
                for place, term in enumerate(map(terms.get, words)):
                    if term is not None:
                        block = place // STRIDE
                        at.setdefault(block, set()).add(term)
                        if block:
                            at.setdefault(block - 1, set()).add(term)
                for block, found in at.items():
                    if len(found) > 1:
                        start = block * STRIDE
                        rows.append(row), starts.append(start), numbers.append(sorted(found))
                        texts.append(b" ".join(words[start:start + 2 * STRIDE]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                 pa.array(numbers, pa.list_(pa.int32())), pa.array(texts, pa.binary())],
                ["id", "start", "terms", "words"])

    ensure_checkpoint_dir(docs.sparkSession)
    return docs.mapInArrow(cut, f"id {kind}, start bigint, terms array<int>, words binary").checkpoint()


def _latent_space(passages: DataFrame, items: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """A basis (terms x dimensions) of the TF-IDF rows of all passages and items.

    Each passage is added with a random sign to one random row of the sketch. The
    sketch has ``SKETCH`` rows however many passages there are.
    """
    draw = F.xxhash64("id", "start")
    sketch = (passages.select(F.pmod(draw, F.lit(SKETCH)).cast("int").alias("row"),
                              F.when(F.getbit(draw, F.lit(40)) == 1, 1).otherwise(-1).alias("sign"),
                              F.explode("terms").alias("term"))
              .groupBy("row", "term").agg(F.sum("sign").alias("value")).toArrow())
    rows = np.zeros((SKETCH, len(idf)))
    rows[sketch["row"].to_numpy(), sketch["term"].to_numpy()] = sketch["value"].to_numpy()
    rows *= idf
    # The items' own rows weigh as much as any, so that a rarely copied item keeps its place.
    weight = max(1.0, np.linalg.norm(rows, axis=1).max())
    _, _, axes = np.linalg.svd(np.vstack([rows, weight * items]), full_matrices=False)
    return axes[:LATENT].T


def common_subsequence(one: list[bytes], other: list[bytes]) -> int:
    """Length of the longest common subsequence, with one bit per word of ``one``."""
    places: dict[bytes, int] = {}
    for at, word in enumerate(one):
        places[word] = places.get(word, 0) | 1 << at
    full = (1 << len(one)) - 1
    row = full
    for word in other:
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(one) - row.bit_count()


def _leaked(item: Item, words: list[bytes]) -> float:
    """Share of the item found in a passage; 0 if that is too little to count."""
    share = min(1.0, common_subsequence(item.words, words) / min(len(item.words), STRIDE))
    answer = item.answer
    answered = bool(answer) and any(words[k:k + len(answer)] == answer for k in range(len(words)))
    return share if share >= (SHARE_WITH_ANSWER if answered else SHARE) else 0.0


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _search(docs: DataFrame, items: list[Item], item_type: pa.DataType) -> DataFrame:
    """``id``, ``item``, ``start`` and ``share`` of passages that contain one of ``items``."""
    seen = _frequencies(docs, {w for item in items for w in item.part})
    for item in items:
        own = sorted(set(item.part), key=lambda w: (seen.get(w, 0), w))
        item.rarest = own[:min(RAREST, max(4, len(own) // 2))]
    terms = {w: k for k, w in enumerate(sorted({w for item in items for w in item.rarest}))}
    most = max(seen.values(), default=0)
    idf = np.array([1 + math.log((1 + most) / (1 + seen.get(w, 0))) for w in terms])
    rows = np.zeros((len(items), len(terms)))
    for k, item in enumerate(items):
        rows[k, [terms[w] for w in item.rarest]] = 1
    rows = _unit(rows * idf)
    passages = _passages(docs, terms)
    space = _latent_space(passages, rows, idf)
    wanted = _unit(rows @ space).T.astype(np.float32)
    space = (space * idf[:, None]).astype(np.float32)
    kind = docs.schema["id"].dataType.simpleString()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(at, 1000) for at in range(0, len(whole), 1000)):
                terms = batch.column("terms")
                starts = terms.offsets.to_numpy()
                flat = terms.values.to_numpy()[starts[0]:starts[-1]]
                vectors = np.add.reduceat(space[flat], starts[:-1] - starts[0])
                near = np.nonzero(_unit(vectors) @ wanted >= MIN_COSINE)
                found = []
                for row, k in zip(*near):
                    share = _leaked(items[k], batch.column("words")[int(row)].as_py().split())
                    if share:
                        found.append((int(row), items[k].item_id, share))
                picked, ids, shares = zip(*found) if found else ((), (), ())
                picked = pa.array(picked, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(picked), pa.array(ids, item_type),
                     batch.column("start").take(picked), pa.array(shares, pa.float64())],
                    ["id", "item", "start", "share"])

    item_kind = {pa.int64(): "bigint", pa.int32(): "int"}.get(item_type, "string")
    return passages.mapInArrow(match, f"id {kind}, item {item_kind}, start bigint, share double")


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", item_col: str = "item_id", item_text: str = "text",
                 answer_col: str | None = None) -> DataFrame:
    """Which documents contain which benchmark items.

    Returns one row per document and item: the id, the item's id, ``start_word`` (of the
    first matching passage) and ``share`` (of the item's words found in order). Without an
    ``answer_col`` the item's last sentence is its answer. Items of fewer than five words
    cannot be told from chance and are not searched. Null texts contain nothing; rows with a
    null id are reported under a null id. The benchmark is searched for in blocks, so
    it may be of any size.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    last = F.element_at(F.split(F.trim(F.col(item_text)), r"(?<=[.!?])\s+"), -1)
    known = benchmark.select(
        F.col(item_col).alias("item"), F.col(item_text).cast("binary").alias("text"),
        (F.col(answer_col) if answer_col else last).cast("binary").alias("answer"))
    kind = known.schema["item"].dataType.simpleString()
    item_type = {"bigint": pa.int64(), "int": pa.int32()}.get(kind, pa.string())
    known = known.distinct()
    blocks = max(1, math.ceil(known.count() / BLOCK * 1.2)) if known.count() > BLOCK else 1
    found = []
    for block in range(blocks):
        items = _items(known.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block))
        for at in range(0, len(items), LATENT):
            found.append(_search(docs, items[at:at + LATENT], item_type))
    if not found:
        found = [docs.limit(0).select("id", F.lit(None).cast(kind).alias("item"),
                                      F.lit(0).cast("bigint").alias("start"), F.lit(0.0).alias("share"))]
    return (reduce(DataFrame.union, found).groupBy("id", "item")
            .agg(F.min("start").alias("start_word"), F.max("share").alias("share"))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "start_word", "share"))
