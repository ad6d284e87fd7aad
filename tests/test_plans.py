"""Physical plans: filters reach the scan, no single-partition steps, no Python rows."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from legaudit.functions.expressions import reporting_week
from legaudit.plans import history, weekly
from legaudit.plans.changes import merged_tables
from legaudit.sources.tables import load_tables


def _explain(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def summary_plan(spark, sf001):
    return _explain(weekly.weekly_gap_summary(spark, sf001))


def test_both_date_bounds_reach_the_legs_scan(spark, sf001):
    text = _explain(weekly.annotated_legs(spark, sf001))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line
              and "start_ts" in line]
    assert pushed
    assert any("GreaterThanOrEqual(start_ts" in p and "LessThan(start_ts" in p for p in pushed)


def test_no_single_partition_exchange_in_the_look_ahead(spark, sf001):
    text = _explain(weekly.annotated_legs(spark, sf001))
    assert "SinglePartition" not in text
    assert re.search(r"hashpartitioning\(driver_id#\d+, week_start#\d+, _bucket", text)


def test_no_python_in_report_plans(summary_plan, spark, sf001):
    detail = _explain(weekly.weekly_gap_detail(spark, sf001))
    for text in (summary_plan, detail):
        for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert node not in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = _explain(history.weekly_gaps_by_branch(spark, sf001))
    schemas = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")]
    legs = [s for s in schemas if "leg_id" in s and "start_ts" in s]
    assert legs
    for s in legs:
        assert "pickup_ts" not in s and "shipper" not in s and "updated_by" not in s


def test_audit_of_merged_legs_reads_only_its_week(spark, sf001):
    tables = load_tables(spark, sf001)
    merged = merged_tables(tables, reporting_week(weekly.DEFAULT_AS_OF)).legs
    scans = [part for part in _explain(merged).split("\n\n") if "/legs.parquet" in part]
    assert scans
    for scan in scans:
        assert "GreaterThanOrEqual(start_ts" in scan and "LessThan(start_ts" in scan


def test_legs_without_an_order_are_split_among_tasks(spark, tmp_path):
    """Half of the made-up legs carry order 0; the join with all orders must not give them to one task."""
    from legaudit.operators.enrich import join_orders, settled_orders

    spark.range(200_000).selectExpr("id as leg_id", "if(id % 2 = 0, 0, id) as order_id", "uuid() as note").write.parquet(
        str(tmp_path / "legs"))
    spark.range(100_000).selectExpr("id as order_number", "uuid() as bill_to").write.parquet(str(tmp_path / "orders"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        orders = settled_orders(spark.read.parquet(str(tmp_path / "orders")))
        joined = join_orders(spark.read.parquet(str(tmp_path / "legs")), orders, ["bill_to"])
        assert len(joined.collect()) == 200_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_replayed_legs_are_shuffled_before_they_are_repeated(spark, sf001):
    """A leg takes part in up to seven runs; only its one row may travel with all its columns."""
    from legaudit.plans.replay import gaps_by_run

    plan = gaps_by_run(load_tables(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    repeated = plan.index("explode(run_date")
    assert "RepartitionByExpression" in plan[repeated:] and "RepartitionByExpression" not in plan[:repeated]
