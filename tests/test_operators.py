"""Operators against brute-force versions on small rows built here."""

from __future__ import annotations

import datetime as dt
import heapq
import random

import pytest

from legaudit.operators.graph import connected_components, shortest_paths
from legaudit.operators.sequence import day_bucket, next_in_sequence, prefix_aggregate
from legaudit.operators.sketches import frequent_items


def _sequence_rows(seed: int, n: int = 600):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        # One hot key holds about a third of the rows; some keys are NULL.
        key = "HOT" if rnd.random() < 0.33 else (None if rnd.random() < 0.05
                                                 else f"K{rnd.randint(0, 20)}")
        # Times on the hour over ten days, so ties are common.
        ts = base + dt.timedelta(hours=rnd.randint(0, 240))
        rows.append((i, key, ts, rnd.randint(0, 9)))
    return rows


def _brute_next(rows):
    out = {}
    for leg, key, ts, val in rows:
        later = [(t, l, v) for l, k, t, v in rows
                 if key is not None and k == key and (t, l) > (ts, leg)]
        out[leg] = min(later) if later else None
    return out


@pytest.mark.parametrize("bucketed", ["none", "day", "range"])
def test_next_in_sequence_matches_brute_force(spark, bucketed):
    rows = _sequence_rows(7)
    df = spark.createDataFrame(rows, "leg long, key string, ts timestamp_ntz, val int")
    bucket = {"none": None, "day": day_bucket("ts"), "range": "range"}[bucketed]
    got = next_in_sequence(df.repartition(5), ["key"], ["ts", "leg"],
                           {"next_leg": "leg", "next_val": "val"}, bucket=bucket)
    got = {r["leg"]: (r["next_leg"], r["next_val"]) for r in got.collect()}
    want = {leg: (None, None) if nxt is None else (nxt[1], nxt[2])
            for leg, nxt in _brute_next(rows).items()}
    assert got == want


@pytest.mark.parametrize("bucketed", ["none", "day", "range"])
def test_rows_of_several_sequences_pair_in_each(spark, bucketed):
    rows = _sequence_rows(7)
    runs = {leg: [run for run in range(4) if (leg + run) % 3] for leg, *_ in rows}
    df = spark.createDataFrame([(*r, runs[r[0]]) for r in rows],
                               "leg long, key string, ts timestamp_ntz, val int, run array<int>")
    bucket = {"none": None, "day": day_bucket("ts"), "range": "range"}[bucketed]
    got = next_in_sequence(df.repartition(5), ["key"], ["ts", "leg"], {"next_leg": "leg"}, bucket, each="run")
    want = {(leg, run): nxt and nxt[1] for run in range(4)
            for leg, nxt in _brute_next([r for r in rows if run in runs[r[0]]]).items()}
    assert {(r["leg"], r["run"]): r["next_leg"] for r in got.collect()} == want


@pytest.mark.parametrize("bucketed", ["none", "day", "range"])
def test_prefix_aggregates_match_brute_force(spark, bucketed):
    rows = _sequence_rows(13)
    df = spark.createDataFrame(rows, "leg long, key string, ts timestamp_ntz, val int")
    bucket = {"none": None, "day": day_bucket("ts"), "range": "range"}[bucketed]
    summed = prefix_aggregate(df, ["key"], ["ts", "leg"], "val", "run_sum", "sum", True, bucket)
    peaked = prefix_aggregate(summed, ["key"], ["ts", "leg"], "val", "run_max", "max", False,
                              bucket)
    got = {r["leg"]: (r["run_sum"], r["run_max"]) for r in peaked.collect()}
    for leg_id, key, ts, val in rows:
        earlier = [v for l, k, t, v in rows
                   if key is not None and k == key and (t, l) < (ts, leg_id)]
        want_sum = val + sum(earlier)
        want_max = max(earlier) if earlier else None
        assert got[leg_id] == (want_sum, want_max)


def test_frequent_items_bounds(spark):
    rnd = random.Random(11)
    rows = []
    for _ in range(20000):
        r = rnd.random()
        if r < 0.3:
            rows.append(("a", "b"))
        elif r < 0.32:
            rows.append(("c", "d"))
        elif r < 0.326:
            rows.append(("e", "f"))
        else:
            rows.append((f"x{rnd.randint(0, 4000)}", "y"))
    df = spark.createDataFrame(rows, "o string, d string").repartition(8)
    found = {(r["o"], r["d"]): r["est"]
             for r in frequent_items(df, ["o", "d"], support=0.01, error=0.0025).collect()}
    n = len(rows)
    exact = {}
    for key in rows:
        exact[key] = exact.get(key, 0) + 1
    for key, count in exact.items():
        if count > n / 100:
            assert key in found
        if count < n / 200:
            assert key not in found
    for key, est in found.items():
        assert abs(exact[key] - est) <= 0.0025 * n


def _dijkstra(edges, source):
    graph = {}
    for s, d, w in edges:
        graph.setdefault(s, []).append((d, w))
    best = {source: (0, 0)}
    heap = [(0, 0, source)]
    while heap:
        dist, hops, node = heapq.heappop(heap)
        if (dist, hops) > best.get(node, (dist, hops)):
            continue
        for nxt, w in graph.get(node, []):
            cand = (dist + w, hops + 1)
            if cand < best.get(nxt, (float("inf"), 0)):
                best[nxt] = cand
                heapq.heappush(heap, (cand[0], cand[1], nxt))
    return best


def test_shortest_paths_match_dijkstra(spark):
    rnd = random.Random(5)
    edges = [(f"n{rnd.randint(0, 40)}", f"n{rnd.randint(0, 40)}", rnd.randint(1, 50))
             for _ in range(160)]
    edges = [e for e in edges if e[0] != e[1]]
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    sources = ["n1", "n2", "n3"]
    got = shortest_paths(df, spark.createDataFrame([(s,) for s in sources], "source string"))
    got = {(r["source"], r["node"]): (r["dist"], r["hops"]) for r in got.collect()}
    # Repeated edges keep their least weight, as the operator does.
    least = {}
    for s, d, w in edges:
        least[(s, d)] = min(w, least.get((s, d), w))
    want = {}
    for s in sources:
        for node, value in _dijkstra([(a, b, w) for (a, b), w in least.items()], s).items():
            want[(s, node)] = value
    assert got == want


def test_connected_components_match_union_find(spark):
    rnd = random.Random(9)
    nodes = [f"p{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(groups[find(n)]) for n in nodes}
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "u string, v string"))
    assert {r["node"]: r["component"] for r in got.collect()} == want


def test_range_split_audit_equals_day_split(spark, odd):
    import datetime as dt

    from legaudit.plans.weekly import annotate
    from legaudit.sources.tables import load_tables

    tables = load_tables(spark, odd)
    span = (dt.date(2025, 1, 5), dt.date(2025, 2, 1))
    cols = ["leg_id", "next_leg_id", "is_gap", "missing_order", "missing_start", "missing_end"]
    by_range = annotate(tables, span, split="range").select(*cols).collect()
    by_day = annotate(tables, span, split="day").select(*cols).collect()
    assert sorted(by_range) == sorted(by_day)
