"""Hand-made legs with one case per rule, and the calendar rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleet import golden_tables
from legaudit.functions.expressions import (
    audit_week_start,
    city_label,
    day_key,
    format_minute,
    match_key,
    reporting_week,
    weekday_name,
)
from legaudit.plans.weekly import annotate, annotate_week, detail_report, flagged, summary_report

AS_OF = dt.date(2024, 1, 17)

CALENDAR = [
    ("2024-01-02", "Tue", "2023-12-24"),
    ("2024-01-03", "Wed", "2023-12-31"),
    ("2024-01-14", "Sun", "2024-01-07"),
    ("2024-01-15", "Mon", "2024-01-07"),
    ("2024-01-16", "Tue", "2024-01-07"),
    ("2024-01-17", "Wed", "2024-01-14"),
    ("2024-01-19", "Fri", "2024-01-14"),
    ("2024-01-20", "Sat", "2024-01-14"),
    ("2024-02-29", "Thu", "2024-02-25"),
]


@pytest.mark.parametrize("as_of,day,start", CALENDAR)
def test_reporting_week_in_python(as_of, day, start):
    first, last = reporting_week(as_of)
    assert first.isoformat() == start
    assert last - first == dt.timedelta(days=6)


def test_reporting_week_as_column(spark):
    df = spark.createDataFrame([(dt.date.fromisoformat(a),) for a, _, _ in CALENDAR], "d date")
    got = df.select(weekday_name("d").alias("w"), audit_week_start("d").alias("s")).collect()
    assert [(r["w"], r["s"].isoformat()) for r in got] == [(d, s) for _, d, s in CALENDAR]


def test_closed_form_week_matches_rule_over_many_days(spark):
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(800)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r["s"] for r in df.select(audit_week_start("d").alias("s")).collect()]
    assert got == [reporting_week(d)[0] for d in days]


def test_scalar_formats(spark):
    rows = spark.createDataFrame(
        [(dt.datetime(2024, 3, 10, 2, 30, 59), "Avon", "SC "), (None, None, "SC")],
        "ts timestamp_ntz, name string, state string")
    got = rows.select(format_minute("ts").alias("f"), day_key("ts").alias("k"),
                      city_label("name", "state").alias("l"),
                      match_key(city_label("name", "state")).alias("m")).collect()
    assert tuple(got[0]) == ("03/10/2024 02:30", "2024.03.10", "Avon, SC ", "avon, sc")
    assert tuple(got[1]) == (None, None, None, None)


def test_format_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30),)], "ts timestamp_ntz")
        assert df.select(format_minute("ts")).first()[0] == "03/10/2024 02:30"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.fixture(scope="module")
def golden(spark):
    tables = golden_tables(spark)
    return tables, annotate_week(tables, AS_OF)


def test_missing_orders(golden):
    _, annotated = golden
    got = {r["leg_id"]: r["missing_order"] for r in annotated.collect()}
    expected = {1: 0, 2: 103, 3: 0, 5: 0, 6: 0, 7: 108, 8: 0, 9: 0, 10: None, 11: 0, 12: 0,
                13: 0, 14: 0, 15: 0, 16: 120, 20: 0, 21: 121, 22: 0, 24: 125, 25: 0}
    assert got == expected


def test_hidden_gap_keeps_labels(golden):
    _, annotated = golden
    row = annotated.where("leg_id = 11").first()
    assert row["is_gap"] and row["missing_order"] == 0
    assert (row["missing_start"], row["missing_end"]) == ("Avon, SC", "Bath, NC")


def test_summary(golden):
    tables, annotated = golden
    got = [(r["leg_id"], r["branch"], r["driver_id"], r["order_number"], r["missing_order"],
            r["missing_start"], r["missing_end"], r["miles"], r["row_no"])
           for r in summary_report(annotated, tables).orderBy("row_no").collect()]
    assert got == [
        (2, "570", "A", 102, 103, "Cary, GA", "Avon, SC", 120, 1),
        (16, "570", "D", 116, 120, "Bath, NC", "Cary, GA", 75, 2),
        (24, "570", "F", None, 125, "Bath, NC", "Cary, GA", 75, 3),
        (7, "581", "B", 107, 108, "Avon, SC", "Avon, NC", None, 4),
        (21, "581", "E", 121, 121, "Bath, NC", "Cary, GA", 75, 5),
    ]


def test_detail_and_flagged(golden):
    tables, annotated = golden
    detail = detail_report(annotated, tables)
    legs = sorted(r["leg_id"] for r in detail.collect())
    assert legs == [2, 3, 5, 7, 8, 10, 16, 20, 21, 22, 24, 25]
    assert len(detail.columns) == 29
    orders = {r["order_number"]: r["gaps"] for r in flagged(annotated).collect()}
    assert orders == {103: 1, 108: 1, 120: 1, 121: 1, 125: 1}
    row = detail.where("leg_id = 2").first()
    assert row["start_date"] == "01/15/2024 08:00" and row["stop_count"] == 2
    assert row["shipper_city"] == "Avon, SC" and row["fleet_manager"] == "FM0"


def test_order_of_input_changes_nothing(spark, golden):
    tables, annotated = golden
    shuffled = tables.replace(legs=tables.legs.repartition(7, F.rand(3)))
    again = summary_report(annotate_week(shuffled, AS_OF), tables)
    assert again.orderBy("row_no").collect() == \
        summary_report(annotated, tables).orderBy("row_no").collect()


def test_longer_span_pairs_across_weeks(spark):
    tables = golden_tables(spark)
    span = annotate(tables, (dt.date(2024, 1, 14), dt.date(2024, 1, 27)), per_week=False)
    row = span.where("leg_id = 3").first()
    # Leg 3 ends in Bath and leg 4 starts in Cary the next Sunday.
    assert row["next_leg_id"] == 4 and row["is_gap"] and row["missing_order"] == 104
    weekly_only = annotate(tables, (dt.date(2024, 1, 14), dt.date(2024, 1, 27)))
    assert weekly_only.where("leg_id = 3").first()["next_leg_id"] is None
