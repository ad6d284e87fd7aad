"""Small hand-made fleet tables for tests.

Everything here is made up for the tests: ids, names, places and times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from legaudit.schema import TABLES
from legaudit.sources.tables import FleetTables

_DAY = dt.datetime(2024, 1, 1)


def at(month_day: str, hm: str = "08:00") -> dt.datetime:
    """A 2024 wall-clock time from ``MM-DD`` and ``HH:MM``."""
    return dt.datetime.fromisoformat(f"2024-{month_day}T{hm}:00")


def leg(leg_id, driver, tractor, order, status, start, from_city, to_city, **extra) -> dict:
    """One legs row with sensible defaults for the columns a test does not care about."""
    row = {f.name: None for f in TABLES["legs"].fields}
    row.update(
        leg_id=leg_id, move_id=1000 + leg_id, order_id=order, driver_id=driver,
        tractor_id=tractor, trailer_id=f"R{leg_id}", status=status, start_ts=start,
        pickup_ts=start + dt.timedelta(minutes=30), delivery_ts=start + dt.timedelta(hours=3),
        end_ts=start + dt.timedelta(hours=4), start_location="F1", shipper="F2",
        consignee="F3", end_location="F4", start_city_id=from_city, end_city_id=to_city,
        leg_miles=100, updated_by="U1", updated_at=start + dt.timedelta(hours=5),
    )
    row.update(extra)
    return row


def frame(spark: SparkSession, name: str, rows: list[dict]):
    """A DataFrame of table ``name`` with its declared schema."""
    fields = [f.name for f in TABLES[name].fields]
    full = [tuple(r.get(c) for c in fields) for r in rows]
    return spark.createDataFrame(full, TABLES[name])


def golden_tables(spark: SparkSession) -> FleetTables:
    """Twenty-five legs around the week of 2024-01-14, one case per rule."""
    cities = [
        {"city_id": 1, "city_name": "Avon", "state": "SC"},
        {"city_id": 2, "city_name": "Bath", "state": "NC"},
        {"city_id": 3, "city_name": "Cary", "state": "GA"},
        {"city_id": 4, "city_name": "Avon", "state": "SC"},
        {"city_id": 5, "city_name": "AVON", "state": "sc "},
        {"city_id": 6, "city_name": "Avon", "state": "NC"},
        {"city_id": 7, "city_name": "Dale", "state": None},
    ]
    for c in cities:
        c.update(region_code="R1", latitude=None, longitude=None, zip=None)
    tractors = [
        {"tractor_id": "T1", "branch": "570", "tractor_status": "ACT"},
        {"tractor_id": "T2", "branch": "581", "tractor_status": "ACT"},
        {"tractor_id": "T9", "branch": "600", "tractor_status": "ACT"},
    ]
    orders = [{"order_number": n, "bill_to": f"C{n}", "order_status": "CMP", "stop_count": 2,
               "ref_number": f"REF{n}", "origin_city_id": 1, "dest_city_id": 3}
              for n in [0, *range(101, 126)]]
    drivers = [{"driver_id": d, "fleet_manager": f"FM{i}", "home_branch": "570",
                "hire_date": dt.date(2020, 1, 1), "driver_status": "ACT"}
               for i, d in enumerate("ABCDEF")]
    lanes = [
        {"origin": "Cary, GA", "destination": "Avon, SC", "miles": 120},
        {"origin": "Bath, NC", "destination": "Cary, GA", "miles": 75},
        {"origin": "Avon, NC", "destination": "Avon, SC", "miles": 30},
    ]
    legs = [
        leg(1, "A", "T1", 101, "CMP", at("01-14", "00:00"), 1, 2),
        leg(2, "A", "T1", 102, "CMP", at("01-15"), 2, 3),
        leg(3, "A", "T1", 103, "CMP", at("01-20", "23:59"), 1, 2),
        leg(4, "A", "T1", 104, "CMP", at("01-21", "00:00"), 3, 1),
        leg(5, "B", "T2", 103, "CMP", at("01-16"), 3, 1),
        leg(6, "B", "T2", 106, "CMP", at("01-17"), 4, 1),
        leg(7, "B", "T2", 107, "CMP", at("01-18"), 5, 1),
        leg(8, "B", "T2", 108, "CMP", at("01-19"), 6, 7),
        leg(9, "B", "T2", 109, "CMP", at("01-20"), 2, 3),
        leg(10, "C", "T1", 108, "CMP", at("01-15"), 1, 2),
        leg(11, "C", "T1", 999, "CMP", at("01-16"), 3, 1),
        leg(12, "C", "T1", 0, "CMP", at("01-17"), 2, 3),
        leg(13, "C", "T1", 113, "CMP", at("01-18"), 88, 1),
        leg(14, None, "T1", 114, "CMP", at("01-15"), 1, 2),
        leg(15, None, "T1", 115, "CMP", at("01-16"), 3, 1),
        leg(16, "D", "T1", 116, "CMP", at("01-15"), 1, 2),
        leg(17, "D", "T9", 117, "CMP", at("01-16"), 2, 1),
        leg(18, "D", "T1", 118, "STD", at("01-17"), 1, 2),
        leg(19, "D", "TX", 119, "CMP", at("01-18"), 2, 3),
        leg(20, "D", "T1", 120, "CMP", at("01-19"), 3, 1),
        leg(21, "E", "T2", 121, "CMP", at("01-15"), 1, 2),
        leg(22, "E", "T2", 121, "CMP", at("01-15"), 3, 1),
        leg(23, "E", "T2", 123, "CMP", at("01-13", "23:59"), 1, 3),
        leg(24, "F", "T1", 999, "CMP", at("01-15"), 1, 2),
        leg(25, "F", "T1", 125, "cmp", at("01-16"), 3, 1),
    ]
    return FleetTables(
        legs=frame(spark, "legs", legs),
        leg_changes=frame(spark, "leg_changes", []),
        freight_orders=frame(spark, "freight_orders", orders),
        tractors=frame(spark, "tractors", tractors),
        drivers=frame(spark, "drivers", drivers),
        cities=frame(spark, "cities", cities),
        lanes=frame(spark, "lanes", lanes),
    )
