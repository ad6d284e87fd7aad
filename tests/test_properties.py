"""Properties of the weekly audit on generated legs (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fleet import frame, golden_tables, leg
from legaudit.plans.weekly import annotate_week, detail_report, summary_report

AS_OF = dt.date(2024, 1, 17)
WEEK_START = dt.datetime(2024, 1, 14)


def _random_legs(seed: int, chained: bool) -> list[dict]:
    rnd = random.Random(seed)
    rows, leg_id = [], 1
    for driver in ["A", "B", "C", "D"]:
        city = rnd.randint(1, 6)
        t = WEEK_START + dt.timedelta(hours=rnd.randint(0, 10))
        for _ in range(rnd.randint(2, 9)):
            nxt = rnd.randint(1, 6)
            start = city if chained else rnd.randint(1, 6)
            tractor = rnd.choice(["T1", "T2"])
            rows.append(leg(leg_id, driver, tractor, 100 + leg_id % 25, "CMP", t, start, nxt))
            city, leg_id = nxt, leg_id + 1
            t += dt.timedelta(hours=rnd.randint(1, 20))
            if t >= WEEK_START + dt.timedelta(days=7):
                break
    return rows


@pytest.fixture(scope="module")
def base(spark):
    return golden_tables(spark)


@pytest.mark.parametrize("seed", range(3))
def test_a_continuous_chain_has_no_gaps(spark, base, seed):
    # Each leg starts at the city code where the same driver's previous leg ended.
    tables = base.replace(legs=frame(spark, "legs", _random_legs(seed, chained=True)))
    assert annotate_week(tables, AS_OF).where("is_gap").count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_summary_rows_are_detail_rows(spark, base, seed):
    tables = base.replace(legs=frame(spark, "legs", _random_legs(seed, chained=False)))
    annotated = annotate_week(tables, AS_OF)
    summary = {r["leg_id"] for r in summary_report(annotated, tables).collect()}
    detail = {r["leg_id"] for r in detail_report(annotated, tables).collect()}
    assert summary <= detail


@pytest.mark.parametrize("seed", range(3))
def test_a_bridging_leg_removes_its_gap(spark, base, seed):
    rows = _random_legs(seed, chained=False)
    tables = base.replace(legs=frame(spark, "legs", rows))
    gaps = annotate_week(tables, AS_OF).where("is_gap").collect()
    if not gaps:
        pytest.skip("no gap drawn")
    gap = gaps[0]
    by_id = {r["leg_id"]: r for r in rows}
    this, nxt = by_id[gap["leg_id"]], by_id[gap["next_leg_id"]]
    middle = this["start_ts"] + (nxt["start_ts"] - this["start_ts"]) / 2
    if not this["start_ts"] < middle < nxt["start_ts"]:
        pytest.skip("no room between the two starts")
    bridge = leg(999, this["driver_id"], "T1", 124, "CMP", middle,
                 this["end_city_id"], nxt["start_city_id"])
    fixed = base.replace(legs=frame(spark, "legs", rows + [bridge]))
    after = {(r["leg_id"], r["next_leg_id"]) for r in
             annotate_week(fixed, AS_OF).where("is_gap").collect()}
    assert (gap["leg_id"], gap["next_leg_id"]) not in after
    assert (gap["leg_id"], 999) not in after and (999, gap["next_leg_id"]) not in after
