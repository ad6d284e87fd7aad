"""Alerts from a stream, replayed runs, refreshed summaries and drafted legs."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import same_rows
from fleet import frame, golden_tables
from legaudit.operators.changes import merge_changes
from legaudit.plans import drafts, refresh, replay
from legaudit.plans.weekly import actionable, annotate_week, weekly_gap_summary
from legaudit.schema import LEGS
from legaudit.sources.tables import load_tables
from legaudit.streaming import alerts


def _files(folder: str) -> set[tuple[str, float]]:
    return {(os.path.join(at, name), os.path.getmtime(os.path.join(at, name)))
            for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def _copy_without_legs(source: str, target) -> None:
    target.mkdir()
    for name in set(os.listdir(source)) - {"legs.parquet"}:
        os.symlink(os.path.join(source, name), target / name)


@pytest.mark.parametrize("latest_first", [False, True])
def test_alerts_do_not_depend_on_arrival_or_restarts(spark, odd, tmp_path, latest_first):
    source, out = tmp_path / "source", str(tmp_path / "alerts")
    _copy_without_legs(odd, source)
    legs = pq.read_table(f"{odd}/legs.parquet")
    # Every third leg comes in one file, so most late legs fall between two earlier ones.
    parts = [legs.take(list(range(k, len(legs), 3))) for k in range(3)]
    (source / "legs.parquet").mkdir()
    for k, part in enumerate(reversed(parts) if latest_first else parts[:2]):
        pq.write_table(part, source / "legs.parquet" / f"{k}.parquet")
    first = {r["leg_id"]: r["next_leg_id"] for r in
             alerts.stream_gap_alerts(spark, str(source), output=out, files_per_batch=1).collect()}
    if not latest_first:
        pq.write_table(parts[2], source / "legs.parquet" / "2.parquet")
    found = alerts.stream_gap_alerts(spark, str(source), output=out)
    same_rows(found, odd, alerts.STREAM_GAP_ALERTS_SQL)
    last = {r["leg_id"]: r["next_leg_id"] for r in found.collect()}
    # Late legs withdrew some alerts and corrected others.
    assert latest_first or (first.keys() - last.keys() and any(last.get(k, v) != v for k, v in first.items()))


def test_alerts_of_a_replayed_batch_count_once(spark, tmp_path):
    tables, root = golden_tables(spark), str(tmp_path)
    update = alerts.alert_batch(tables, root)
    for number, legs in enumerate([tables.legs.where("leg_id % 2 = 0"), tables.legs.where("leg_id % 2 = 1")]):
        update(legs, number)
        update(legs, number)
    expected = {r["leg_id"] for day in ("2024-01-10", "2024-01-17", "2024-01-24")
                for r in annotate_week(tables, day).where(actionable()).collect()}
    assert sorted(r["leg_id"] for r in alerts.current_alerts(spark, root).collect()) == sorted(expected)


def test_replayed_runs_equal_separate_merges(spark, odd):
    tables = load_tables(spark, odd)
    replayed = {r["run_date"]: r for r in replay.replay_daily_runs(spark, odd).collect()}
    assert len(replayed) == 7 * 12

    def gaps(day: dt.date) -> set:
        known = tables.leg_changes.where(F.col("changed_at") < F.lit(day))
        legs = merge_changes(tables.legs, known).where(F.col("start_ts") < F.lit(day))
        rows = annotate_week(tables.replace(legs=legs), day).where(actionable())
        return {tuple(r) for r in rows.select("leg_id", "next_leg_id").collect()}

    before = gaps(dt.date(2025, 2, 26))  # a Wednesday
    row = replayed[dt.date(2025, 2, 26)]
    assert (row["gaps"], row["appeared"], row["closed"]) == (len(before), len(before), 0)
    for day in (dt.date(2025, 2, 27), dt.date(2025, 2, 28)):
        now, row = gaps(day), replayed[day]
        assert (row["week_start"], row["gaps"], row["appeared"], row["closed"]) == (
            dt.date(2025, 2, 23), len(now), len(now - before), len(before - now))
        before = now


def test_refresh_rewrites_only_weeks_that_differ(spark, sf001, tmp_path):
    root, tables = str(tmp_path / "weeks"), load_tables(spark, sf001)
    # Only one leg's changes arrive, then all of them.
    gap = weekly_gap_summary(spark, sf001).orderBy("leg_id").first()["leg_id"]
    feed = tables.leg_changes.where(F.col("op") == "D").limit(1).withColumn("leg_id", F.lit(gap))
    refresh.save_weeks(refresh.weekly_summaries(tables, [
        r["week_start"] for r in refresh._weeks(tables.legs).collect()]).checkpoint(), [], root)
    before = _files(root)
    changed = [r["week_start"] for r in refresh.refresh_weeks(tables.replace(leg_changes=feed), root)
               .where("changed").collect()]
    assert changed == [dt.date(2025, 2, 16)]
    assert {path for path, _ in before ^ _files(root) if "2025-02-16" not in path} == set()

    report = {r["week_start"]: r for r in refresh.refresh_changed_weeks(spark, sf001, output=root).collect()}
    merged = tables.replace(legs=merge_changes(tables.legs, tables.leg_changes))
    saved = refresh.saved_weeks(spark, root)
    for week in (dt.date(2025, 2, 16), dt.date(2025, 3, 2)):
        rows = saved.where(F.col("week_start") == F.lit(week))
        now = annotate_week(merged, week + dt.timedelta(days=3)).where(actionable())
        assert {r["leg_id"] for r in rows.collect()} == {r["leg_id"] for r in now.collect()}
        assert report[week]["new_rows"] == rows.count()
    again = refresh.refresh_changed_weeks(spark, sf001, output=root)
    assert again.where("changed or gone > 0 or added > 0").count() == 0


def test_refresh_empties_a_week_without_gaps(spark, tmp_path):
    tables, root = golden_tables(spark), str(tmp_path / "weeks")
    week = dt.date(2024, 1, 14)
    refresh.save_weeks(refresh.weekly_summaries(tables, [week]).checkpoint(), [week], root)
    assert refresh.saved_weeks(spark, root).count() > 0
    at = dt.datetime(2024, 2, 1)
    feed = frame(spark, "leg_changes", [
        {"change_id": r["leg_id"], "leg_id": r["leg_id"], "op": "D", "changed_at": at}
        for r in tables.legs.collect()])
    report = refresh.refresh_weeks(tables.replace(leg_changes=feed), root).where("changed").collect()
    assert [(r["week_start"], r["new_rows"], r["added"]) for r in report] == [(week, 0, 0)]
    assert refresh.saved_weeks(spark, root).count() == 0


def test_drafts_close_their_gaps_and_open_none(spark, odd, tmp_path):
    tables = load_tables(spark, odd)
    rows = drafts.empty_leg_drafts(spark, odd, output=str(tmp_path / "drafts"))
    ids = [r["leg_id"] for r in rows.collect()]
    used = tables.legs.select("leg_id").unionByName(tables.leg_changes.select("leg_id"))
    assert len(ids) == len(set(ids)) > 0 and rows.join(used, "leg_id").count() == 0

    def gaps(legs) -> set:
        found = annotate_week(tables.replace(legs=legs)).where("is_gap").select("leg_id", "next_leg_id")
        return set(map(tuple, found.collect()))

    added = rows.where("start_ts is not null")
    full = added.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in LEGS.fields])
    closed = set(map(tuple, added.select("after_leg_id", "before_leg_id").collect()))
    assert closed and gaps(tables.legs.unionByName(full)) == gaps(tables.legs) - closed


def test_drafts_where_no_time_lies_between(spark):
    rows = {r["after_leg_id"]: r for r in drafts.draft_legs(golden_tables(spark), "2024-01-17").collect()}
    start = {r["leg_id"]: r["start_ts"] for r in golden_tables(spark).legs.collect()}
    for row in rows.values():
        a, b = start[row["after_leg_id"]], start[row["before_leg_id"]]
        assert row["start_ts"] is None if a == b else a < row["start_ts"] < b
    assert any(r["start_ts"] is None for r in rows.values())
