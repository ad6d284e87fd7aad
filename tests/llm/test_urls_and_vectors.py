"""Url verdicts and near-duplicate vectors, on small rows made up for these tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from legaudit.llm import urls, vectors


def test_urls_follow_the_longest_rule_and_then_mined_words(spark):
    rows = [(f"http://site{i}.{'bad-bets' if i % 4 == 0 else 'good'}.org/en/{i}", i % 4 == 0) for i in range(200)]
    labelled = spark.createDataFrame(rows + [(None, True), ("http://x.org/", None)], "url string, unwanted boolean")
    mined = urls.mine_rules(labelled, min_support=0.05)
    assert [r["words"] for r in mined.collect()] == [["host bad-bets"]]
    given = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow")]
    cases = {
        "https://m.EXAMPLE.com/en/1?q#x": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "https://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://bad-bets.com/x": ("bad-bets.com", "/x", "com/", "allow"),
        "http://m.bad-bets.org/x": ("m.bad-bets.org", "/x", None, "block"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "no url": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in cases] * 2, "url string, words string")
    out = urls.judge(pages, mined, given).select("url", "host", "path", "rule", "verdict").collect()
    assert len(out) == 2 * len(cases)
    assert {r[0]: tuple(r[1:]) for r in out} == cases


def test_vector_links_agree_with_comparing_all_pairs(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(20, 16))
    found = [(i, (centres[i % 20] + draw.normal(size=16) * 0.12).tolist(), i % 20 % 3) for i in range(900)]
    found += [(1000 + i, [2 * x for x in found[i][1]], found[i][2]) for i in range(5)] + [
        (2000 + i, found[9][1], found[9][2]) for i in range(5)]
    odd = [(3000, None, 1), (3001, [], 1), (3002, [0.0] * 16, 1), (3003, [None] + [1.0] * 15, 1),
           (3004, [float("nan")] * 16, 1), (3005, found[0][1], None), (None, found[0][1], 0)]
    table = spark.createDataFrame(found + odd, "vec_id bigint, embedding array<double>, label int")
    out = {r["vec_id"]: r for r in vectors.near_vectors(table.withColumn("copies", F.lit("x"))).collect()}
    units = np.array([v for _, v, _ in found])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    ids, labels = np.array([i for i, _, _ in found]), np.array([k for _, _, k in found])
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    least = ids.copy()
    for _ in range(30):
        least = np.minimum(least, np.where(linked, least, 10**9).min(axis=1))
    assert [out[i]["n_links"] for i in ids.tolist()] == linked.sum(axis=1).tolist()
    assert [out[i]["component_id"] for i in ids.tolist()] == least.tolist()
    assert all(out[i]["n_links"] == 0 and out[i]["kept"] for i, _, _ in odd)
