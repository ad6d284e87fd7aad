"""Queries without one exact answer: error bounds, held-out accuracy, consistency."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from conftest import duck_rows
from legaudit.functions.expressions import match_key
from legaudit.plans import changes, history, models, network, profiles, sequences, weekly
from legaudit.sources.tables import load_tables


def _rank_ok(values: list[float], estimate: float, q: float) -> bool:
    """Whether ``estimate``'s rank lies within 1% of n of the exact ``q`` rank."""
    n = len(values)
    target = q * n
    below = sum(v < estimate for v in values)
    at_most = sum(v <= estimate for v in values)
    return below - 0.01 * n <= target <= at_most + 0.01 * n + 1


def test_idle_quantiles_rank_error(spark, sf01):
    idle = sequences.idle_times(load_tables(spark, sf01).legs).select("tractor_id", "idle_hours")
    tractors = load_tables(spark, sf01).tractors.select("tractor_id", "branch")
    exact = {}
    for r in idle.join(tractors, "tractor_id", "left").collect():
        exact.setdefault(r["branch"], []).append(r["idle_hours"])
    for r in sequences.approx_idle_quantiles(spark, sf01).collect():
        values = exact[r["branch"]]
        assert r["n"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, r[col], q)


def test_leg_miles_quantiles_rank_error(spark, sf01):
    got = profiles.approx_leg_miles_quantiles(spark, sf01).collect()
    _, rows = duck_rows(sf01, """
        SELECT t.branch, CAST(l.start_ts AS DATE) - CAST(dayofweek(l.start_ts) AS INTEGER),
               l.leg_miles
        FROM legs l LEFT JOIN tractors t ON t.tractor_id = l.tractor_id
        WHERE lower(rtrim(l.status)) = 'cmp' AND l.leg_miles IS NOT NULL""")
    exact = {}
    for branch, week, miles in rows:
        exact.setdefault((branch, week), []).append(float(miles))
    assert len(got) == len(exact)
    for r in got:
        values = exact[(r["branch"], r["week_start"])]
        assert r["n"] == len(values)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_ok(values, r[col], q)


def test_places_per_driver_within_five_percent(spark, sf01):
    got = {(r["driver_id"], r["week_start"]): (r["legs"], r["places"])
           for r in profiles.approx_cities_per_driver(spark, sf01).collect()}
    _, rows = duck_rows(sf01, """
        WITH k AS (SELECT city_id, lower(rtrim(city_name || ', ' || state)) AS p FROM cities),
        l AS (SELECT driver_id, CAST(start_ts AS DATE) - CAST(dayofweek(start_ts) AS INTEGER) AS w,
                     start_city_id, end_city_id FROM legs WHERE driver_id IS NOT NULL),
        u AS (SELECT driver_id, w, k.p FROM l JOIN k ON k.city_id = l.start_city_id
              UNION ALL SELECT driver_id, w, k.p FROM l JOIN k ON k.city_id = l.end_city_id)
        SELECT l.driver_id, l.w, count(*) AS legs,
               (SELECT count(DISTINCT p) FROM u WHERE u.driver_id = l.driver_id AND u.w = l.w)
        FROM l GROUP BY l.driver_id, l.w""")
    assert len(got) == len(rows)
    close = 0
    for driver, week, legs, places in rows:
        g_legs, g_places = got[(driver, week)]
        assert g_legs == legs
        close += abs(g_places - places) <= 0.05 * max(places, 1)
    assert close >= 0.95 * len(rows)


def test_lane_model_held_out_accuracy(spark, sf01):
    tables = load_tables(spark, sf01)
    coords = models.label_coordinates(tables.cities)
    lanes = tables.lanes.withColumn("_r", F.rand(17))
    train, held = lanes.where("_r >= 0.1"), lanes.where("_r < 0.1")
    model = models.fit_lane_model(train, coords)
    est = models.estimate_lane_miles(held, model, coords).collect()
    assert len(est) > 100
    good = sum(abs(r["est_miles"] - r["miles"]) <= 0.15 * r["miles"] for r in est)
    assert good >= 0.9 * len(est)


def test_lane_estimates_are_positive_and_unpriced(spark, sf01):
    got = models.lane_miles_estimates(spark, sf01).collect()
    assert got and all(r["est_miles"] > 0 for r in got)
    summary = weekly.weekly_gap_summary(spark, sf01).where(F.col("miles").isNull())
    pairs = {(r["missing_start"], r["missing_end"]) for r in summary.collect()}
    assert {(r["origin"], r["destination"]) for r in got} <= pairs


def test_gap_risk_beats_chance_on_a_held_out_week(spark, sf01):
    assert models.evaluate_gap_risk(spark, sf01) > 0.6
    scores = models.gap_risk_scores(spark, sf01).collect()
    assert scores and all(0.0 <= r["risk"] <= 1.0 for r in scores)


@pytest.mark.parametrize("seed", [history.SAMPLE_SEED, 1, 2])
def test_sampled_rate_close_to_full_rate(spark, data_root, seed):
    location = os.path.join(data_root, "sf0.1")
    sample = {r["week_start"]: r for r in history.sampled_gap_rate(spark, location, seed=seed).collect()}
    full = (history.weekly_gaps(load_tables(spark, location)).where("driver_id IS NOT NULL")
            .groupBy("week_start")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("is_gap").cast("double")).alias("r"))
            .collect())
    assert full
    for week in full:
        drawn = sample[week["week_start"]]
        if week["n"] >= 1000:
            allowed = max(0.02, 2 / drawn["sampled_legs"] ** 0.5)
            assert abs(drawn["gap_rate"] - week["r"]) <= allowed
    legs = sum(r["n"] for r in full)
    off = sum((sample[r["week_start"]]["gap_rate"] - r["r"]) * r["n"] for r in full) / legs
    assert abs(off) <= 0.02


def test_driver_check_equals_summary_rows_of_those_drivers(spark, sf01):
    got = weekly.driver_gap_check(spark, sf01)
    drivers = weekly.top_drivers(load_tables(spark, sf01), weekly.DEFAULT_AS_OF)
    assert len(drivers) == 3 and "UNKNOWN" not in drivers
    want = (weekly.weekly_gap_summary(spark, sf01).where(F.col("driver_id").isin(drivers))
            .select(*got.columns))
    assert sorted(got.collect()) == sorted(want.collect())


def test_current_summary_is_the_summary_of_merged_legs(spark, sf001, tmp_path):
    merged = tmp_path / "merged"
    merged.mkdir()
    for name in ["freight_orders", "tractors", "drivers", "cities", "lanes", "leg_changes"]:
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), merged / f"{name}.parquet")
    legs = changes.merge_leg_changes(spark, sf001, output=str(tmp_path / "legs_out"))
    legs.write.parquet(str(merged / "legs.parquet"))
    want = weekly.weekly_gap_summary(spark, str(merged)).select(
        "row_no", "leg_id", "branch", "driver_id", "order_number", "missing_order",
        "missing_start", "missing_end", "miles")
    got = changes.current_gap_summary(spark, sf001)
    assert sorted(got.collect()) == sorted(want.collect())


def test_repair_status_and_week_diff_are_consistent(spark, sf001):
    status = changes.gap_repair_status(spark, sf001).collect()
    tables = load_tables(spark, sf001)
    before = {(r["leg_id"], r["next_leg_id"]) for r in
              weekly.annotate_week(tables).where("is_gap").collect()}
    fixed_or_open = {(r["leg_id"], r["next_leg_id"]) for r in status if r["state"] != "new"}
    assert fixed_or_open == before
    diff = {r["leg_id"]: r["state"] for r in changes.report_week_diff(spark, sf001).collect()}
    new = {r["leg_id"] for r in weekly.weekly_gap_summary(spark, sf001).collect()}
    assert {k for k, v in diff.items() if v != "gone"} == new


def test_frequent_pairs_within_bounds(spark, sf01):
    tables = load_tables(spark, sf01)
    gaps = history.weekly_gaps(tables).where("is_gap")
    exact = {(r["o"], r["d"]): r["n"] for r in
             gaps.groupBy(match_key("missing_start").alias("o"),
                          match_key("missing_end").alias("d")).count()
             .withColumnRenamed("count", "n").collect()}
    n = sum(exact.values())
    got = {(r["origin"], r["destination"]): r["est_gaps"]
           for r in history.approx_frequent_gap_pairs(spark, sf01).collect()}
    for key, count in exact.items():
        if count > n / 100:
            assert key in got
    for key, est in got.items():
        assert exact[key] >= n / 200 and abs(exact[key] - est) <= n / 200


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_shortest_lane_chains_are_no_longer_than_direct_lanes(spark, data_root, sample):
    location = os.path.join(data_root, sample)
    network_rows = network.lane_shortest_miles(spark, location).collect()
    lanes = {}
    for r in load_tables(spark, location).lanes.collect():
        key = (r["origin"].rstrip(" ").lower(), r["destination"].rstrip(" ").lower())
        lanes[key] = min(r["miles"], lanes.get(key, r["miles"]))
    for r in network_rows:
        direct = lanes.get((r["origin"], r["destination"]))
        if direct is not None:
            assert r["miles"] is not None and r["miles"] <= direct
        if r["miles"] is None:
            assert r["hops"] is None
