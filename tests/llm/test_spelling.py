"""Near words and their forms against a comparison of all words. All words are made up for the tests."""

from __future__ import annotations

import random

import pytest

from legaudit.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced code point turns ``a`` into ``b``."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words: dict[str, int], ratio: int) -> set[tuple]:
    forms, counts = {}, {}
    for word, n in words.items():
        others = [w for w in words if near(word, w)]
        counts[word] = len(others)
        best = min(others, key=lambda w: (-words[w], w), default=None)
        if best is not None and words[best] >= ratio * n:
            forms[word] = best
    out = set()
    for word, n in words.items():
        last = word
        while last in forms:
            last = forms[last]
        out.add((word, n, counts[word], forms.get(word), words.get(forms.get(word)), last))
    return out


def drawn_words(letters: str, seed: int) -> dict[str, int]:
    """Random words, most of them a few edits from another one."""
    draw = random.Random(seed)
    words = ["".join(draw.choices(letters, k=draw.randint(1, 9))) for _ in range(40)]
    for _ in range(400):
        word = draw.choice(words)
        at = draw.randrange(len(word) + 1)
        words.append(word[:at] + draw.choice(["", draw.choice(letters)]) + word[at + draw.randint(0, 1):])
    return {word: draw.choice([1, 2, 10, 25, 100, 1000, 5000]) for word in words if word}


@pytest.mark.parametrize("letters,seed", [("ab", 1), ("aeinst", 2), ("abcdefghijklmnopqrstuvwxyzéü", 3), ("a😀é", 4)])
def test_variants_match_a_comparison_of_all_words(spark, letters, seed):
    words = drawn_words(letters, seed)
    rows = spark.createDataFrame([(w, n, "x") for w, n in words.items()], "word string, n long, form string")
    found = spelling.variants(rows.repartition(3))
    assert set(map(tuple, found.select("word", "n", "n_near", "form", "form_n", "root").collect())) \
        == expected(words, 10)


def test_words_of_odd_texts(spark):
    texts = [None, "", "Étranger étranger ÉTRANGER", "don't spellings-spellings SPELLINGS×x", "short " * 3,
             "longword " * 30_000, "q" * 300_000, "q" * 300_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    counts = dict(map(tuple, spelling.count_words(docs).collect()))
    assert counts == {"Étranger": 2, "spellings": 2, "longword": 30_000, "q" * 300_000: 2}


def test_long_words_meet_by_their_halves(spark):
    words = {}
    for size in (62, 63, 64, 65, 126, 127, 128, 300_000):
        word = "".join(random.Random(size).choices("abcde", k=size))
        for at in (0, size // 2 - 1, size // 2, size - 1):
            words |= {word: 100, word[:at] + word[at + 1:]: 2, word[:at] + "x" + word[at + 1:]: 3,
                      word[:at] + "y" + word[at:]: 4}
    found = spelling.near_words(spark.createDataFrame(list(words.items()), "word string, n long"))
    short = [w for w in words if len(w) < 1000]
    pairs = {(r["a"], r["b"]) for r in found.collect()}
    assert {p for p in pairs if len(p[0]) < 1000} == {(a, b) for a in short for b in short if a < b and near(a, b)}
    assert sum(len(a) > 1000 for a, _ in pairs) >= 12


def test_no_words(spark):
    docs = spark.createDataFrame([(None,)], "text string")
    assert spelling.variants(spelling.count_words(docs)).count() == 0
