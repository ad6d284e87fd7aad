"""Corpus operators over documents, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from legaudit.llm import (byte_pairs, decontamination, line_dedup, near_duplicates, passages, secrets,
                          token_counts, toxicity)

SCHEMA = "doc_id bigint, text string, source string, id string, row_key int, lines int, key string"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghiklmnoprstu", k=draw.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def frame(spark):
    """Makes documents of (id, text) pairs, with columns whose names operators use inside."""
    def make(rows):
        return spark.createDataFrame([(i, t, None, "x", 1, 2, None) for i, t in rows], SCHEMA)
    return make


ODD = [(None, "a null id"), (900, None), (901, ""), (902, "word"), (903, " \n\t "), (903, " \n\t "),
       (904, "x" * 30_000)]


def test_near_duplicates_agree_with_comparing_all_pairs(frame):
    rows = list(ODD)
    for group in range(12):
        base = prose(group, 60).split()
        for copy in range(4):
            edited = base.copy()
            for k in range(copy):
                edited[(7 * k + group) % 60] = f"edit{copy}{k}"
            rows.append((group * 10 + copy, " ".join(edited)))
    rows += [(200, prose(1, 60).upper()), (201, "word")]
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(frame(rows), width=2).collect()}

    def pairs(text):
        words = (text or "").lower().split()
        return set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} if words else set()

    sets = {i: pairs(t) for i, t in rows if i is not None}
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    assert {i: found[i]["component_id"] for i in sets} == least
    assert {i: found[i]["n_shingles"] for i in sets} == {i: len(s) for i, s in sets.items()}
    assert found[None]["component_id"] is None and found[None]["kept"]


def test_a_large_group_of_near_copies_is_joined_by_few_pairs(frame, monkeypatch):
    base, draw, compared = prose(5, 120).split(), random.Random(5), []
    rows = [(0, " ".join(base))]
    for copy in range(1, 400):
        edited = base.copy()
        for place in draw.sample(range(120), 6):
            edited[place] = f"edit{copy}x{place}"
        rows.append((copy, " ".join(edited)))
    confirmed = near_duplicates._confirmed

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "_confirmed", counted)
    found = near_duplicates.near_duplicates(frame(rows), width=2).collect()
    assert {r["component_id"] for r in found} == {0}
    assert sum(compared) < 2 * len(rows)


def test_one_document_leads_all_buckets_of_a_group(spark):
    draw = random.Random(6)
    rows = [(i, band if i == 100 or draw.random() < 0.5 else 1000 * band + i)
            for i in range(200) for band in range(1, 25)]
    led = near_duplicates._led(spark.createDataFrame(rows, "id bigint, band bigint"))
    assert {r["leader"] for r in led.collect()} == {100}


def test_estimated_similarity_follows_the_true_one(spark):
    import numpy as np

    from legaudit.llm.text import MinHash, low_bits
    draw, minhash, off = np.random.default_rng(3), MinHash(24, 4), []
    for share in (0.2, 0.5, 0.8, 1.0):
        for _ in range(20):
            union = draw.integers(0, 2**63, 1000, np.uint64)
            cut = int(500 * (1 + share))
            a, b = union[:cut], union[1000 - cut:]
            off.append((low_bits(minhash.minima(a)).tolist(), low_bits(minhash.minima(b)).tolist(),
                        len(np.intersect1d(a, b)) / 1000))
    rows = spark.createDataFrame(off, "a array<bigint>, b array<bigint>, true double")
    error = near_duplicates.estimated_similarity(F.col("a"), F.col("b")) - F.col("true")
    low, high, mean = rows.select(F.min(error), F.max(error), F.avg(error)).first()
    assert -near_duplicates.MARGIN < low and high < near_duplicates.MARGIN and abs(mean) < 0.03


def test_sketches_allow_every_link_and_few_pairs_below_it(spark):
    import numpy as np

    from legaudit.llm.text import MinHash, low_bits
    draw, minhash, pairs = np.random.default_rng(5), MinHash(24, 4), []

    def sketch(values):
        return len(values), low_bits(minhash.minima(values)).tolist(), near_duplicates.odd_bits(values).tolist()

    for size in (1, 5, 60, 900, 9000):
        for share in (0.6, 0.8, 0.81, 1.0):
            for _ in range(10):
                union = draw.integers(0, 2**63, size, np.uint64)
                common = int(np.ceil(size * share))
                cut = common + int(draw.integers(0, size - common + 1))
                a, b = union[:cut], np.concatenate([union[:common], union[cut:]])
                pairs.append((sketch(a), sketch(b), size, common))
    kind = "struct<n_shingles bigint, bits array<bigint>, odd array<bigint>>"
    rows = spark.createDataFrame(pairs, f"u {kind}, v {kind}, size int, common int")
    for side in "uv":
        rows = rows.select("*", f"{side}.*").select(
            *rows.columns, F.array(*near_duplicates.sketch_columns()).alias(f"longs_{side}"))
    u, v = ([F.col(f"longs_{side}")[k] for k in range(4 + near_duplicates.MAP_LONGS)] for side in "uv")
    rows = rows.select("size", "common", near_duplicates.may_link(u, v, 80).alias("passes")).toPandas()
    linked = 100 * rows["common"] >= 80 * rows["size"]
    assert rows["passes"][linked].all()
    assert not rows["passes"][~linked & rows["size"].between(60, 900)].any()


def test_sketching_many_distinct_words_takes_little_memory():
    texts = pa.array([" ".join(f"word{row}x{k}" for k in range(100)) for row in range(4_000)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(4_000)), texts], ["id", "text"])
    tracemalloc.start()
    try:
        rows = sum(map(len, near_duplicates._sketches(2)(iter([batch]))))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 4_000
    assert peak < 25e6


def test_lines_that_repeat_are_dropped_in_every_document(frame):
    rows = ODD + [(i, f"line {i}\n  Shared LINE\t\n\nlast {i}\n" + "\n".join(prose(i * 99 + k, 3) for k in range(i * 9)))
                  for i in range(15)]
    rows += [(50, "shared line"), (51, "\n" * 200 + "SHARED line\nend")]
    docs = frame(rows).drop("lines")
    out = line_dedup.without_dropped(docs, line_dedup.dropped_lines(docs)).select("doc_id", "text", "lines", "kept")
    for _, text, lines, kept in out.collect():
        assert lines == (text or "").split("\n")
        assert kept == [x for x in lines if x.strip(line_dedup.WHITE).lower() != "shared line"]
    firsts = line_dedup.without_dropped(docs, line_dedup.dropped_lines(docs, keep_first=True))
    assert firsts.where(F.array_contains("kept", "  Shared LINE\t")).select("doc_id").collect() == [(0,)]


def test_encoding_is_tiktokens_and_decodes_to_the_text(frame):
    import tiktoken
    ranks = byte_pairs.read_ranks()
    known = tiktoken.Encoding("known", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(5)
    rows = ODD + [(i, "".join(draw.choices(" \n\t ab'stré1²½_.,\x1c\x85\xa0é😀", k=80))) for i in range(300)]
    rows += [(400, prose(1, 2000)), (401, "it's <|endoftext|>  we'll")]
    ids = frame(rows).select("text", byte_pairs.encode(F.col("text"), ranks).alias("ids"))
    for text, packed, n, back in ids.select("*", byte_pairs.token_count(F.col("ids")),
                                            byte_pairs.decode(F.col("ids"), ranks)).collect():
        wanted = known.encode_ordinary(text or "")
        assert bytes(packed) == b"".join(i.to_bytes(4, "little") for i in wanted) and n == len(wanted)
        assert bytes(back) == (text or "").encode()


def test_token_totals_for_every_limit(spark):
    lengths = [0, None, 5, 5, 7, 3000, 2049, 1024, 1023]
    docs = spark.createDataFrame([(n,) for n in lengths], "n int")
    whole = [n or 0 for n in lengths]
    rows = token_counts.length_histogram(docs, F.col("n")).collect()
    assert sorted(r["length"] for r in rows) == sorted(set(whole))
    for r in rows:
        assert r["docs_up_to"] == sum(n <= r["length"] for n in whole)
        assert r["tokens_up_to"] == sum(n for n in whole if n <= r["length"])
        assert r["tokens_if_cut"] == sum(min(n, r["length"]) for n in whole)
        assert r["share_up_to"] == pytest.approx(r["docs_up_to"] / len(whole))
    assert token_counts.length_histogram(docs.limit(0), F.col("n")).count() == 0


def test_benchmark_items_are_found_whole_and_reworded(frame, spark):
    items = [(k, prose(1000 + k, 30 + k)) for k in range(20)] + [(90, None), (91, "too short")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    reworded = items[3][1].split()
    reworded[4] = reworded[20] = "changed"
    rows = ODD + [(i, prose(i, 200)) for i in range(40)]
    rows += [(100 + k, f"{prose(k, 75)} {items[k][1]} {prose(k + 50, 30)}") for k in range(12)]
    rows += [(None, items[0][1]), (200, f"{prose(7, 20)} {' '.join(reworded)}")]
    found = decontamination.contaminated(frame(rows), benchmark).select("doc_id", "item_id").collect()
    assert {tuple(r) for r in found} == {(100 + k, k) for k in range(12)} | {(None, 0), (200, 3)}
    assert decontamination.contaminated(frame(rows), benchmark.limit(0)).count() == 0


def test_a_quote_from_a_long_benchmark_item_is_found(frame, spark):
    item = prose(2000, 600)
    rows = [(i, prose(i, 200)) for i in range(20)]
    rows += [(100 + at, f"{prose(at, 30)} {' '.join(item.split()[at:at + 60])} {prose(at + 1, 40)}") for at in (0, 307, 540)]
    found = decontamination.contaminated(frame(rows), spark.createDataFrame([(7, item)], "item_id bigint, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(100, 7), (407, 7), (640, 7)}


def test_common_subsequence():
    assert decontamination.common_subsequence(list("abcbdab"), list("bdcaba")) == 4
    assert decontamination.common_subsequence(list("abc"), []) == 0


def test_repeated_passages_are_found_inside_texts(frame):
    shared, other = prose(70, 60), prose(71, 70)
    rows = ODD + [(i, prose(i, 150)) for i in range(20)]
    rows += [(30, f"{prose(31, 40)} {shared} {prose(32, 9)}"), (33, f"{shared}\n{prose(34, 90)}"),
             (35, f"{prose(36, 9)} {other}"), (37, f"{other} {prose(38, 50)}"), (39, prose(70, 20))]
    found = passages.repeated_passages(frame(rows)).collect()
    assert {(r["doc_id"], r["kept"]) for r in found} == {(30, True), (33, False), (35, True), (37, False)}
    assert len({r["component_id"] for r in found}) == 2
    assert {(r["start_word"], r["stop_word"]) for r in found if r["doc_id"] in (30, 33)} == {(40, 100), (0, 60)}
    assert passages.repeated_passages(frame(rows).limit(0)).count() == 0


def test_words_around_common_passages_are_shared_out_and_not_saved(frame, monkeypatch):
    common = prose(70, 60)
    rows = ODD + [(i, f"{prose(i, 20 + i)} {common} {prose(100 + i, 30)}") for i in range(12)]
    found = sorted(map(tuple, passages.repeated_passages(frame(rows)).collect()))
    assert len({row[0] for row in found}) == 12
    saved, columns = passages._saved, set()

    def watched(df):
        columns.update(df.columns)
        return saved(df)

    monkeypatch.setattr(passages, "_saved", watched)
    monkeypatch.setattr(passages, "SHARE", 3, raising=False)
    assert sorted(map(tuple, passages.repeated_passages(frame(rows)).collect())) == found
    assert "key" in columns and "around" not in columns


def test_every_removable_passage_is_kept_in_another_document(frame):
    one, two = prose(80, 60), prose(81, 60)
    rows = [(1, f"{one} {prose(82, 20)}"), (2, f"{prose(83, 20)} {one} {two}"), (3, f"{two} {prose(84, 20)}"),
            (4, f"{prose(85, 9)} {one} {two}")]
    left = {i: text.split() for i, text in rows}
    for r in passages.repeated_passages(frame(rows)).where("not kept").collect():
        left[r["doc_id"]][r["start_word"]:r["stop_word"]] = [""] * (r["stop_word"] - r["start_word"])
    left = [" ".join(words) for words in left.values()]
    assert [sum(passage in text for text in left) for passage in (one, two)] == [1, 1]


def test_text_between_two_copies_in_one_document_is_not_repeated(frame):
    header = prose(90, 50)
    rows = [(1, f"{header} {prose(91, 20)}"), (2, f"{header} {prose(92, 300)} {header}")]
    found = passages.repeated_passages(frame(rows)).where("doc_id = 2").collect()
    assert {(r["start_word"], r["stop_word"]) for r in found} == {(0, 50), (350, 400)}


def test_copies_are_found_when_an_earlier_text_shares_only_a_few_of_their_words(frame):
    shared = prose(95, 50)
    words = shared.split()
    rows = [(k, f"{prose(100 + k, 60)} {' '.join(words[k:k + 5])} {prose(200 + k, 60)}") for k in range(46)]
    rows += [(50, f"{prose(96, 16)} {shared} {prose(97, 40)}"), (51, f"{shared} {prose(98, 70)}")]
    found = passages.repeated_passages(frame(rows)).collect()
    assert {(r["doc_id"], r["start_word"], r["stop_word"], r["kept"]) for r in found} == {
        (50, 16, 66, True), (51, 0, 50, False)}


def test_toxic_texts_score_higher_on_texts_not_trained_on(frame):
    insults = ["wretched", "numbskull", "vermin", "dimwit"]  # made up for the test
    draw, rows = random.Random(4), []
    for i in range(600):
        words = prose(i, 60).split()
        if toxic := i % 3 == 0:
            for at in draw.sample(range(60), 4):
                words[at] = draw.choice(insults)
        rows.append((i, " ".join(words), int(toxic)))
    docs = frame([r[:2] for r in rows]).withColumn("toxic", (F.col("doc_id") % 3 == 0).cast("int"))
    model = toxicity.fit(docs, docs.where("doc_id < 450"))
    judged = docs.where("doc_id >= 450").withColumn("right", (toxicity.score(F.col("text"), model) >= 0.5) == (F.col("toxic") == 1))
    assert judged.where("right").count() >= 0.95 * judged.count()
    odd = frame(ODD).select(toxicity.score(F.col("text"), model)).collect()
    assert all(0 <= s < 0.5 for s, in odd)
    assert toxicity.fit(docs, docs.limit(0)).scores[0] == 0


def test_secrets_are_told_from_look_alikes(frame):
    def case(i):  # made-up credentials and look-alikes
        key = hashlib.sha1(str(i).encode()).hexdigest()
        return f"{prose(i, 5)} {f'token = {key}' if i % 2 else f'commit {key}'} {prose(i + 1000, 5)}"
    cases = frame([(i, case(i)) for i in range(300)]).withColumn("secret", (F.col("doc_id") % 2).cast("int"))
    model = secrets.fit(cases.where("doc_id < 200"))
    found = {r["doc_id"] for r in secrets.scan(cases.where("doc_id >= 200").drop("secret"), model).collect()}
    assert found == set(range(201, 300, 2))
    assert secrets.scan(frame(ODD), model).count() == 0


def test_secrets_without_labelled_cases(frame):
    nothing = frame([]).withColumn("secret", F.lit(1))
    model = secrets.fit(nothing)
    key = hashlib.sha1(b"made up").hexdigest()
    assert secrets.scan(frame([]), model).count() == 0
    assert [(r["found"], r["chance"]) for r in secrets.scan(frame([(1, f"token = {key}")]), model).collect()] == [(key, None)]


def test_every_key_in_a_word_without_blanks_is_a_candidate(frame):
    one, two = (hashlib.sha1(text).hexdigest() for text in (b"one", b"two"))  # made-up credentials
    text = f'see {{"session_identifier":"v1","token":"{one}","private_access_key":"{two}"}} end'
    rows = secrets.candidates(frame([(1, text)])).select("found", "word_no", F.col("near")[0]).collect()
    assert {tuple(r) for r in rows} == {(one, 1, '"token"'), (two, 1, 'private_access_key"')}


def test_clean_texts_stay_clean_when_joined(frame):
    # Made-up words stand for what marks toxic texts.
    marks = ["grumbold", "snarvik", "blortish", "vexnard"]
    clean = [prose(seed, 150) for seed in range(300)]
    # Every twentieth clean text has one of the words, alone.
    clean = [f"{t} {marks[i % 4]}" if i % 20 == 0 else t for i, t in enumerate(clean)]
    toxic = [f"{prose(1000 + i, 60)} {' '.join(marks)} {prose(2000 + i, 60)}" for i in range(100)]
    docs = frame(list(enumerate(clean + toxic)))
    labels = docs.selectExpr("doc_id", "cast(doc_id >= 300 as int) as toxic")
    model = toxicity.fit(docs, labels)
    long = frame([(1, " ".join(clean)), (2, " ".join(clean[:150] + toxic[:1] + clean[150:])), (3, None), (4, "")])
    scores = {r["doc_id"]: r["score"] for r in
              long.select("doc_id", toxicity.score(F.col("text"), model).alias("score")).collect()}
    assert scores[2] >= 0.5 and max(scores[1], scores[3], scores[4]) < 0.5
