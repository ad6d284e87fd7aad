"""Drivers of legs, loads for empty trips, derived changes and the nightly job."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fleet import golden_tables
from legaudit.operators.changes import extract_differences, merge_changes
from legaudit.plans import assignments, loads, nightly
from legaudit.plans.changes import merged_tables
from legaudit.plans.weekly import actionable, annotate, annotate_week
from legaudit.sources.tables import load_tables


def test_hidden_drivers_are_found_again(spark, sf01):
    tables = load_tables(spark, sf01)
    hidden = assignments.is_completed() & assignments._assigned() & (F.crc32(
        F.col("leg_id").cast("string").cast("binary")) % 50 == 0)
    truth = tables.legs.where(hidden).select("leg_id", F.col("driver_id").alias("actual"))
    legs = tables.legs.withColumn("driver_id", F.when(~hidden, F.col("driver_id")))
    rows = assignments.likely_drivers(tables.replace(legs=legs)).join(truth, "leg_id").collect()
    right = [r["likely_driver"] == r["actual"] for r in rows]
    sure = [r["likely_driver"] == r["actual"] for r in rows if (r["confidence"] or 0) >= 0.9]
    assert len(rows) >= 100 and sum(right) >= 0.85 * len(rows)
    assert len(sure) >= 50 and sum(sure) >= 0.9 * len(sure)


def test_every_unassigned_leg_has_one_row(spark, odd):
    tables = load_tables(spark, odd)
    found = assignments.likely_drivers(tables)
    asked = tables.legs.where("lower(rtrim(status)) = 'cmp' and coalesce(driver_id, 'UNKNOWN') = 'UNKNOWN'")
    assert sorted(r["leg_id"] for r in found.collect()) == sorted(r["leg_id"] for r in asked.select("leg_id").collect())
    assert found.where("likely_driver = 'UNKNOWN' or (likely_driver is null) <> (confidence is null)").count() == 0


@pytest.mark.parametrize("sample", ["odd", "sf01"])
def test_misassigned_legs_match_a_search_of_all_chains(spark, request, sample):
    tables = merged_tables(load_tables(spark, request.getfixturevalue(sample)))
    chains = {}
    for r in sorted(assignments._completed(tables).where(assignments._assigned()).collect(),
                    key=lambda r: (r["start_ts"], r["leg_id"])):
        chains.setdefault(r["driver_id"], []).append(r)

    def differ(a, b):
        return a is not None and b is not None and a != b

    steps = [(d, a, b) for d, chain in chains.items() for a, b in zip(chain, chain[1:]) if differ(a["end"], b["start"])]
    expected = set()
    for driver, chain in chains.items():
        for a, x, b in zip(chain, chain[1:], chain[2:]):
            if differ(a["end"], x["start"]) and differ(x["end"], b["start"]) and a["end"] == b["start"]:
                expected |= {(x["leg_id"], driver, d, p["leg_id"], q["leg_id"]) for d, p, q in steps
                             if d != driver and p["end"] == x["start"] and x["end"] == q["start"]
                             and (p["start_ts"], p["leg_id"]) < (x["start_ts"], x["leg_id"]) < (q["start_ts"], q["leg_id"])}
    assert expected and set(map(tuple, assignments.misassigned(tables).collect())) == expected


def test_best_loads_match_a_search_of_all_loads(spark, sf01):
    tables = load_tables(spark, sf01)
    where = {r["city_id"]: (math.radians(r["latitude"]), math.radians(r["longitude"])) for r in
             tables.cities.where("latitude is not null and longitude is not null").collect()}

    def miles(a, b):
        half = math.sin((b[0] - a[0]) / 2) ** 2 + math.cos(a[0]) * math.cos(b[0]) * math.sin((b[1] - a[1]) / 2) ** 2
        return 2 * 3959 * math.asin(min(1, math.sqrt(half)))

    orders = {r["order_number"]: r for r in tables.freight_orders.collect()}
    hauled = {}
    for r in tables.legs.where("lower(rtrim(status)) = 'cmp' and order_id <> 0").collect():
        hauled.setdefault(r["order_id"], []).append(r)
    spans = [(n, min(r["start_ts"] for r in legs), max(r["end_ts"] for r in legs), {r["driver_id"] for r in legs},
              where[orders[n]["origin_city_id"]], where[orders[n]["dest_city_id"]])
             for n, legs in hauled.items() if all(r["end_ts"] for r in legs) and n in orders
             and orders[n]["origin_city_id"] in where and orders[n]["dest_city_id"] in where]
    expected = {}
    gaps = annotate(tables, carry={"to_ts": "start_ts", "to_city": "start_city_id"}).where(actionable())
    for g in gaps.where("end_ts is not null").collect():
        if g["end_city_id"] in where and g["to_city"] in where:
            a, b = where[g["end_city_id"]], where[g["to_city"]]
            found = [(miles(a, o) + miles(d, b), n) for n, lo, hi, drivers, o, d in spans
                     if lo >= g["end_ts"] and hi <= g["to_ts"] and g["driver_id"] not in drivers]
            if found and miles(a, b) - min(found)[0] >= 1:
                expected[g["leg_id"]] = (round(miles(a, b), 6), round(min(found)[0], 6))
    got = {r["leg_id"]: (round(r["empty_before"], 6), round(r["empty_after"], 6))
           for r in loads.best_loads(tables).collect()}
    assert expected and got == expected


def test_only_gaps_without_a_near_load_are_searched_farther(spark, sf01, monkeypatch):
    searched, within = {}, loads._loads_within

    def search(gaps, hauled, reach, level):
        searched[reach] = {r["leg_id"] for r in gaps.select("leg_id").collect()}
        return within(gaps, hauled, reach, level)

    monkeypatch.setattr(loads, "_loads_within", search)
    best = {r["leg_id"]: r["empty_after"] for r in loads.best_loads(load_tables(spark, sf01)).collect()}
    reaches = sorted(searched)
    assert len(reaches) > 3 and min(best.values()) <= reaches[1]
    for nearer, reach in zip(reaches, reaches[1:]):
        assert all(best.get(leg, math.inf) > nearer for leg in searched[reach])


def test_derived_changes_turn_the_old_extract_into_the_new(spark, odd):
    tables = load_tables(spark, odd)
    later = merge_changes(tables.legs, tables.leg_changes)
    feed = extract_differences(tables.legs, later)
    assert {r["op"] for r in feed.select("op").distinct().collect()} == {"U", "I", "D"}
    applied = merge_changes(tables.legs, feed.drop("changed_columns").withColumn("change_id", F.lit(1).cast("long")))
    assert sorted(map(repr, applied.collect())) == sorted(map(repr, later.collect()))
    assert extract_differences(later, later).count() == 0


def test_golden_legs_have_no_better_load(spark):
    # No city of these tables has coordinates.
    assert loads.best_loads(golden_tables(spark)).count() == 0
