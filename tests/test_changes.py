"""The change-feed merge, batch and streaming, against a row-by-row replay."""

from __future__ import annotations

import os
import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

from legaudit.operators.changes import OPS, merge_changes
from legaudit.plans.changes import merge_leg_changes, valid_rows, validate_leg_changes
from legaudit.schema import CHANGE_COLUMNS, LEGS, TABLES
from legaudit.sources.tables import read_table
from legaudit.streaming.changes import stream_leg_changes_merge, STREAM_LEGS_COLUMNS


def replay(legs: pd.DataFrame, changes: pd.DataFrame) -> dict:
    """Apply changes one at a time in (changed_at, change_id) order."""
    state = {int(r["leg_id"]): dict(r) for r in legs.to_dict("records")}
    rows = changes.drop_duplicates()
    rows = rows[rows["op"].isin(OPS)].sort_values(["changed_at", "change_id"], kind="stable")
    for ch in rows.to_dict("records"):
        key = int(ch["leg_id"])
        if ch["op"] == "D":
            state.pop(key, None)
            continue
        if ch["op"] == "U" and key in state:
            row = state[key]
        else:
            row = {f.name: None for f in LEGS.fields}
            row["leg_id"] = key
        for c in CHANGE_COLUMNS:
            row[c] = ch[c]
        row["updated_at"] = ch["changed_at"]
        state[key] = row
    return state


def _norm(v):
    if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records),
                  key=lambda t: t[0])


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_merge_matches_replay(spark, data_root, tmp_path, sample):
    location = os.path.join(data_root, sample)
    legs = read_table(spark, location, "legs")
    changes = read_table(spark, location, "leg_changes")
    expected = replay(legs.toPandas(), changes.toPandas())
    columns = [f.name for f in LEGS.fields]
    got = merge_leg_changes(spark, location, output=str(tmp_path / "merged"))
    assert _rows([r.asDict() for r in got.collect()], columns) == \
        _rows(list(expected.values()), columns)


def test_merge_ignores_arrival_order_and_repeats(spark, sf001):
    legs = read_table(spark, sf001, "legs")
    changes = read_table(spark, sf001, "leg_changes")
    once = merge_changes(legs, changes)
    twice = merge_changes(legs, changes.unionByName(changes).repartition(5))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_quarantine_reasons(spark, odd, tmp_path):
    rejected = validate_leg_changes(spark, odd, output=str(tmp_path / "checked"))
    reasons = {r["reason"] for r in rejected.collect()}
    assert reasons <= {"bad_op", "end_before_start", "unknown_leg"}
    valid = valid_rows(spark, str(tmp_path / "checked"), TABLES["leg_changes"])
    changes = read_table(spark, odd, "leg_changes").dropDuplicates(["change_id"])
    assert valid.count() + rejected.count() == changes.count()
    assert not {r["change_id"] for r in valid.collect()} & {r["change_id"] for r in rejected.collect()}


def test_only_valid_changes_are_merged(spark, sf001, tmp_path):
    # Made up for the test: a feed with one change that ends before it starts.
    source, checked = tmp_path / "source", str(tmp_path / "checked")
    shutil.copytree(sf001, source, ignore=shutil.ignore_patterns("leg_changes*"))
    source.chmod(0o755)  # the copy takes over the sample's mode, which may be read-only
    feed = (read_table(spark, sf001, "leg_changes").where("op = 'U' and end_ts >= start_ts")
            .join(read_table(spark, sf001, "legs").select("leg_id"), "leg_id", "left_semi")
            .select(*[f.name for f in TABLES["leg_changes"]]).orderBy("change_id").limit(50))
    bad = feed.orderBy("change_id").limit(1).withColumn("end_ts", F.expr("start_ts - interval 1 day"))
    good = feed.join(bad.select("change_id"), "change_id", "left_anti").select(feed.columns)
    good.unionByName(bad).write.parquet(str(source / "leg_changes.parquet"))
    rejected = validate_leg_changes(spark, str(source), output=checked).collect()
    assert [r["reason"] for r in rejected] == ["end_before_start"]
    merged = merge_leg_changes(spark, str(source), output=str(tmp_path / "merged"), checked=checked)
    expected = merge_changes(read_table(spark, sf001, "legs"), good)
    assert sorted(merged.collect(), key=repr) == sorted(expected.collect(), key=repr)


def test_stream_merge_resumes_and_matches_batch(spark, sf001, tmp_path):
    # A copy of the sample whose change feed arrives as two files, the second later.
    source = tmp_path / "source"
    source.mkdir()
    for name in ["legs", "leg_changes", "freight_orders", "tractors", "drivers",
                 "cities", "lanes"]:
        if name != "leg_changes":
            shutil.copy(os.path.join(sf001, f"{name}.parquet"), source / f"{name}.parquet")
    changes = read_table(spark, sf001, "leg_changes").orderBy("change_id").toPandas()
    feed = source / "leg_changes.parquet"
    feed.mkdir()
    half = len(changes) // 2
    # The later file also repeats a few rows of the first one (a re-delivery).
    changes.iloc[:half].to_parquet(feed / "part-1.parquet", index=False, coerce_timestamps="us")
    out = str(tmp_path / "state")
    first = stream_leg_changes_merge(spark, str(source), output=out)
    assert first.count() > 0
    pd.concat([changes.iloc[half:], changes.iloc[:5]]).to_parquet(
        feed / "part-2.parquet", index=False, coerce_timestamps="us")
    # A run that stopped while it saved its legs leaves a folder without them.
    (tmp_path / "state" / "legs" / "run=stopped" / "_temporary").mkdir(parents=True)
    final = stream_leg_changes_merge(spark, str(source), output=out)
    again = stream_leg_changes_merge(spark, str(source), output=out)
    batch = merge_changes(read_table(spark, sf001, "legs"),
                          read_table(spark, sf001, "leg_changes")).select(*STREAM_LEGS_COLUMNS)
    assert sorted(final.collect()) == sorted(batch.collect())
    assert sorted(again.collect()) == sorted(batch.collect())


@pytest.mark.parametrize("as_of", ["2025-01-08", "2025-03-26"])
def test_period_merge_audits_like_the_full_merge(spark, odd, as_of):
    from legaudit.functions.expressions import reporting_week
    from legaudit.plans.changes import merged_tables
    from legaudit.plans.weekly import annotate_week
    from legaudit.sources.tables import load_tables

    tables = load_tables(spark, odd)
    cols = ["leg_id", "next_leg_id", "is_gap", "missing_order", "missing_start", "missing_end"]
    narrow = annotate_week(merged_tables(tables, reporting_week(as_of)), as_of).select(*cols)
    full = annotate_week(merged_tables(tables), as_of).select(*cols)
    assert sorted(narrow.collect()) == sorted(full.collect())
