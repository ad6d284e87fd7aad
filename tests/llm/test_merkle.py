"""Manifests against trees built in plain Python. All rows are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest

from legaudit.llm import merkle

COLUMNS = ["doc_id", "lang", "text"]
SCHEMA = "doc_id long, lang string, text string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


def expected_root(rows) -> str:
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(leaf(row))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    return root([root(groups[name]) for name in names])


@pytest.mark.parametrize("counts", [{"en": 1}, {"en": 8, None: 9}, {"en": 65, "é": 1, "": 7, None: 2}])
def test_every_leaf_leads_to_the_root(spark, counts):
    rows = [(i, lang, f"text {i}") for lang, n in counts.items() for i in range(n)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = merkle.proofs(merkle.manifest(docs, COLUMNS)).withColumn("folded", merkle.fold("leaf")).collect()
    assert sorted(r["leaf"] for r in found) == sorted(map(leaf, rows))
    assert {r["root"] for r in found} == {r["folded"] for r in found} == {expected_root(rows)}


def test_changed_and_missing_rows_fail_the_check(spark):
    rows = [(i, "en", f"text {i}") for i in range(20)] + [(None, None, None), (3, "en", "text 3"), (4, "en", "")]
    # Columns with the names of the operator's own do no harm.
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA + ", tree string, place int")
    saved = merkle.manifest(docs, COLUMNS)
    assert merkle.verify(saved, docs, COLUMNS).where("verified").count() == len(rows)
    now = spark.createDataFrame([(5, "en", "TEXT 5") if r[0] == 5 else r for r in rows if r[0] != 6], SCHEMA)
    failed = merkle.verify(saved, now, COLUMNS).where("not verified").collect()
    assert sorted((r["doc_id"], r["folded_root"] is None) for r in failed) == [(5, False), (6, True)]


def test_no_rows_no_leaves(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert merkle.proofs(merkle.manifest(empty, COLUMNS)).count() == 0
