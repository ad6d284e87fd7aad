"""Declared schemas of the fleet extracts and the report layouts.

Every table is read with these schemas, never by inference: ids are
``bigint``, codes are text (a branch such as ``570`` stays the string
``'570'``), and all times are wall-clock timestamps without a zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()
_DATE = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


LEGS = _struct(
    ("leg_id", _L), ("move_id", _L), ("order_id", _L), ("driver_id", _S),
    ("tractor_id", _S), ("trailer_id", _S), ("status", _S), ("start_ts", _TS),
    ("pickup_ts", _TS), ("delivery_ts", _TS), ("end_ts", _TS),
    ("start_location", _S), ("shipper", _S), ("consignee", _S), ("end_location", _S),
    ("start_city_id", _L), ("end_city_id", _L), ("leg_miles", _I),
    ("updated_by", _S), ("updated_at", _TS),
)

LEG_CHANGES = _struct(
    ("change_id", _L), ("leg_id", _L), ("op", _S), ("changed_at", _TS),
    ("driver_id", _S), ("tractor_id", _S), ("order_id", _L), ("status", _S),
    ("start_ts", _TS), ("end_ts", _TS), ("start_city_id", _L), ("end_city_id", _L),
    ("leg_miles", _I), ("updated_by", _S),
)

FREIGHT_ORDERS = _struct(
    ("order_number", _L), ("bill_to", _S), ("order_status", _S), ("stop_count", _I),
    ("ref_number", _S), ("origin_city_id", _L), ("dest_city_id", _L),
    ("booked_at", _TS), ("total_charge", _D),
)

TRACTORS = _struct(
    ("tractor_id", _S), ("branch", _S), ("make", _S), ("model_year", _I),
    ("tractor_status", _S),
)

DRIVERS = _struct(
    ("driver_id", _S), ("fleet_manager", _S), ("home_branch", _S),
    ("license_state", _S), ("hire_date", _DATE), ("driver_status", _S),
)

CITIES = _struct(
    ("city_id", _L), ("city_name", _S), ("state", _S), ("zip", _S),
    ("region_code", _S), ("latitude", _D), ("longitude", _D),
)

LANES = _struct(("origin", _S), ("destination", _S), ("miles", _I))

#: Table name -> declared schema, in the order the extracts are listed.
TABLES: dict[str, T.StructType] = {
    "legs": LEGS,
    "leg_changes": LEG_CHANGES,
    "freight_orders": FREIGHT_ORDERS,
    "tractors": TRACTORS,
    "drivers": DRIVERS,
    "cities": CITIES,
    "lanes": LANES,
}

#: Columns that a change row carries and that an update or insert writes onto a leg.
CHANGE_COLUMNS = [
    "driver_id", "tractor_id", "order_id", "status", "start_ts", "end_ts",
    "start_city_id", "end_city_id", "leg_miles", "updated_by",
]

#: The 29 detail-report columns, in report order.
DETAIL_COLUMNS = [
    "branch", "tractor_id", "driver_id", "trailer_id", "bill_to", "order_number",
    "leg_id", "move_id", "stop_count", "start_date", "start_location", "start_city",
    "pickup_date", "shipper", "shipper_city", "delivery_date", "consignee",
    "delivery_city", "end_date", "end_location", "end_city", "leg_miles",
    "ref_number", "updated_by", "updated_at", "fleet_manager", "missing_order",
    "missing_start", "missing_end",
]

#: Report headers as operations know them, for each detail column.
DETAIL_HEADERS = {
    "branch": "Tractor Branch",
    "tractor_id": "Tractor",
    "driver_id": "Driver Name",
    "trailer_id": "Trailer",
    "bill_to": "Bill To",
    "order_number": "OrderNumber",
    "leg_id": "Leg Number",
    "move_id": "Move Number",
    "stop_count": "Stop Count",
    "start_date": "Start Date",
    "start_location": "Start Location",
    "start_city": "Start City State",
    "pickup_date": "P/U Date",
    "shipper": "Shipper",
    "shipper_city": "Shipper City State",
    "delivery_date": "Delivery Date",
    "consignee": "Consignee",
    "delivery_city": "Delivery City State",
    "end_date": "End Date",
    "end_location": "End Location",
    "end_city": "End City State",
    "leg_miles": "Leg Miles",
    "ref_number": "Ref#",
    "updated_by": "Update User",
    "updated_at": "Last Update",
    "fleet_manager": "Fleet Manager",
    "missing_order": "MissingOrder",
    "missing_start": "MissingStart",
    "missing_end": "MissingEnd",
    "miles": "Miles",
}

#: Summary-report columns, in report order.
SUMMARY_COLUMNS = [
    "row_no", "branch", "fleet_manager", "tractor_id", "driver_id", "order_number",
    "missing_order", "start_date", "missing_start", "missing_end", "miles", "leg_id",
]


def r_style_header(header: str) -> str:
    """A header as R's ``data.frame`` names it: every space or symbol becomes a dot."""
    return "".join(ch if ch.isalnum() or ch in "._" else "." for ch in header)
