"""Saved outputs of the jobs: replacement, resumption and exact read-back."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from legaudit.plans import weekly
from legaudit.sources.tables import load_tables


def _files(folder: str) -> dict[str, float]:
    found = {}
    for root, _, names in os.walk(folder):
        for name in names:
            if name.endswith(".parquet"):
                path = os.path.join(root, name)
                found[path] = os.path.getmtime(path)
    return found


def test_reports_of_a_saved_period_read_legs_and_orders_no_more(spark, sf001):
    week = (dt.date(2025, 2, 16), dt.date(2025, 2, 22))
    tables = load_tables(spark, sf001)
    saved = weekly.saved_period(tables, week)
    rows = weekly.annotate(saved, week)
    assert not [f for f in rows.inputFiles() if "legs" in f or "freight_orders" in f]
    assert sorted(rows.collect(), key=repr) == sorted(weekly.annotate(tables, week).collect(), key=repr)
