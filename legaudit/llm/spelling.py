"""Spelling variants: words one letter apart, and the form each of them stands for.

Two words are near if they differ by one inserted, deleted or replaced code point. A word
whose most frequent near word is much more frequent counts as a variant of it.

Comparing all words is out of the question, and so is comparing all words that share some
letters. Each word is therefore cut into grams of variable length: a letter that few words
have is a gram by itself, a letter that many have is taken together with its neighbour. The
letter alone decides this, so an edit changes only the gram it falls into, counted from the
left, and the one it falls into, counted from the right. All other grams of the two words are
equal and stand in the same places. For each place that an edit can have, a word is listed
under the grams that such an edit leaves alone; near words meet in such a list, and an edit
distance confirms them. Lists stay short, as their words differ in three letters at most.

The very long runs of letters that corpora hold would stand in as many lists as they have
letters. They are listed by their first and last half only, one of which an edit leaves alone.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legaudit.session import ensure_checkpoint_dir

#: A word is a maximal run of these letters.
WORD = re.compile("[A-Za-zÀ-ÿ]+")

#: A letter is common if it occurs more often than this share of the number of words.
COMMON = 0.3

#: Letters from which on a word is listed by its halves.
LONG = 64

#: Distinct words that a task counts before it hands the counts on.
WORDS_AT_ONCE = 200_000


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` (A-Z lower-cased) and ``n``, its occurrences in the column ``text`` of all rows.

    Words of fewer than ``min_length`` code points or ``min_count`` occurrences are left out.
    Null and empty texts have no words; repeated rows count as often as they stand there.
    Other columns are not read. A task's memory grows with its longest text and with
    ``WORDS_AT_ONCE``, not with the number of texts.
    """
    def rows(counts: Counter) -> pa.RecordBatch:
        long = {word: n for word, n in counts.items() if len(word) >= min_length}
        return pa.RecordBatch.from_arrays(
            [pa.array(long.keys(), pa.string()), pa.array(long.values(), pa.int64())], ["word", "n"])

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                # Lower-casing bytes changes A-Z only.
                text = (text.as_py() or "").encode().lower().decode()
                counts.update(map(itemgetter(0), WORD.finditer(text)))
                if len(counts) >= WORDS_AT_ONCE:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    words = docs.select("text").mapInArrow(counted, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def common_letters(words: DataFrame, share: float = COMMON) -> frozenset[str]:
    """Letters with more than ``share`` occurrences per word: the grams to lengthen.

    There are at most (mean length of a word) / ``share`` of them, whatever the words.
    """
    letters = words.select(F.explode(F.regexp_extract_all("word", F.lit("(?s)."), F.lit(0))).alias("letter"))
    counts = letters.groupBy("letter").agg(F.count(F.lit(1)).alias("n"))
    return frozenset(r["letter"] for r in counts.where(F.col("n") > share * words.count()).collect())


def gram_ends(word: str, common: frozenset[str]) -> list[int]:
    """For every place in a word, from 0 to its length, where the last whole gram before it ends."""
    ends, end, following = [], 0, 0
    for place in range(len(word) + 1):
        if place == following:
            end = place
            following += 2 if word[place:place + 1] in common else 1
        ends.append(end)
    return ends


def _named(names: Iterable[str]) -> list[int]:
    return [xxhash.xxh3_64_intdigest(name) - 2**63 for name in names]


def edit_lists(word: str, common: frozenset[str]) -> tuple[list[int], list[int]]:
    """The lists a word stands in: for a letter replaced or deleted, and for one inserted.

    A list is named by the grams before and after the edit and by the letters in between,
    as the longer of two near words counts them.
    """
    size = len(word)
    left = gram_ends(word, common)
    right = [size - end for end in reversed(gram_ends(word[::-1], common))]
    changed = {(left[at], right[at + 1], right[at + 1] - left[at]) for at in range(size)}
    grown = {(left[at], right[at], right[at] - left[at] + 1) for at in range(size + 1)}
    return tuple(_named(f"{word[:a]}\0{width}\0{word[b:]}" for a, b, width in places)
                 for places in (changed, grown))


def half_lists(word: str) -> list[int]:
    """The lists of a long word: its first and its last half, for each length a near word may have.

    A half is the largest power of two that fits twice into the longer of two near words.
    """
    halves = {1 << size.bit_length() - 2 for size in (len(word), len(word) + 1)}
    return _named(name for half in halves for name in (f"{half}<{word[:half]}", f"{half}>{word[-half:]}"))


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced code point turns ``a`` into ``b``, in linear time."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    low, high = 0, min(len(a), len(b))
    while low < high:  # the length of the common beginning
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return a[low + (len(a) >= len(b)):] == b[low + (len(b) >= len(a)):]


def _listed(words: DataFrame, lists_of: Callable[[str], tuple[list[int], list[int]]]) -> DataFrame:
    """Every pair of ``a < b`` that meet in a list, with their counts; two ``grown`` words don't meet."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part, places, lists, changed = batch.slice(at, 1000), [], [], []
                for place, word in enumerate(part.column(0).to_pylist()):
                    for kind, names in zip((True, False), lists_of(word)):
                        places += [place] * len(names)
                        lists += names
                        changed += [kind] * len(names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lists, pa.int64()), *part.take(pa.array(places, pa.int32())).columns,
                     pa.array(changed, pa.bool_())], ["list", "word", "n", "changed"])

    lists = words.select("word", "n").mapInArrow(rows, "list long, word string, n long, changed boolean")
    a, b = (lists.select("list", F.col("word").alias(x), F.col("n").alias(f"{x}_n"),
                         F.col("changed").alias(f"{x}_changed")) for x in "ab")
    met = a.join(b, "list").where((F.col("a") < F.col("b")) & (F.col("a_changed") | F.col("b_changed")))
    return met.select("a", "b", "a_n", "b_n")


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of near words, once: ``a`` and ``b`` with their counts ``a_n`` and ``b_n``.

    ``words`` has one row per ``word`` with its count ``n``.
    """
    common, size = common_letters(words), F.char_length("word")
    pairs = _listed(words.where(size <= LONG), lambda word: edit_lists(word, common)).where(
        F.levenshtein("a", "b", 1) == 1)

    def confirmed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([one_edit_apart(a.as_py(), b.as_py()) for a, b in zip(
                batch.column(0), batch.column(1))], pa.bool_()))

    long = _listed(words.where(size >= LONG), lambda word: (half_lists(word), []))
    pairs = pairs.unionByName(long.mapInArrow(confirmed, long.schema))
    return pairs.groupBy("a", "b").agg(F.first("a_n").alias("a_n"), F.first("b_n").alias("b_n"))


def roots(forms: DataFrame, ratio: int) -> DataFrame:
    """``word`` and ``root``, the last of its forms, for every word that has a form.

    Counts grow by ``ratio`` from each form to the next, so the largest count bounds the
    steps; each turn doubles the steps that a word has taken.
    """
    hops = forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    most = forms.agg(F.max("form_n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, ratio)) + 1))):
        ahead = hops.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        hops = hops.join(ahead, "root", "left").select("word", F.coalesce("ahead", "root").alias("root"))
    return hops


def variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Each word's number of near words, the form it stands for, and that form's root.

    ``words`` has one row per ``word`` with its count ``n``, as :func:`count_words` gives them.
    ``form`` is the near word with the largest count (of several, the first in code-point
    order) if that count is at least ``ratio`` times the word's own; else null, as is
    ``form_n``. ``root`` is the last form reached from word to form; the word itself if it
    has none. No words give no rows.
    """
    if ratio < 2:
        raise ValueError("forms must be at least twice as frequent as their variants")
    ensure_checkpoint_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    both = near_words(words).select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("n"), F.col("b").alias("word")).alias("near")),
        F.struct(F.col("b").alias("word"), F.struct((-F.col("a_n")).alias("n"), F.col("a").alias("word")).alias("near")),
    )).alias("row")).select("row.*")
    near = both.groupBy("word").agg(F.count("near").alias("n_near"), F.min("near").alias("top"))
    known = -F.col("top.n") >= ratio * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(known, F.col("top.word")).alias("form"),
        F.when(known, -F.col("top.n")).alias("form_n")).checkpoint()
    return forms.join(roots(forms, ratio), "word", "left").withColumn("root", F.coalesce("root", "word"))
