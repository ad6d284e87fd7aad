"""Loads that would have saved drivers empty miles.

A load leaves a driver the empty miles to its origin and from its destination. Loads are listed by
day and by the cells of a grid in which they begin and end, and each gap looks into the few cells
around its own two ends: first for loads that leave few empty miles, then, if there is none, for
loads that leave up to twice as many, and so on. The more loads there are, the sooner a gap has
its best one, so a gap meets about as many loads in a large fleet as in a small one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legaudit.functions.expressions import is_completed
from legaudit.operators.enrich import dedup_orders
from legaudit.plans.weekly import actionable, annotate
from legaudit.session import ensure_checkpoint_dir
from legaudit.sources.tables import FleetTables, load_tables

#: Radius of the earth in miles.
RADIUS = 3959.0

#: Cells are 2 ** level miles high; a search reaches a quarter as far, the last one around the globe.
LEVELS = (6, 16)

#: Miles to save at least.
LEAST_SAVED = 1.0


def great_circle(a: str, b: str) -> Column:
    """Miles between two places given as structs with ``latitude`` and ``longitude`` in degrees."""
    lat_a, lat_b = F.radians(f"{a}.latitude"), F.radians(f"{b}.latitude")
    turn = F.radians(f"{b}.longitude") - F.radians(f"{a}.longitude")
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(turn / 2), 2)
    return 2 * RADIUS * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _join_place(df: DataFrame, cities: DataFrame, city_id: str, out: str) -> DataFrame:
    """Add a city's coordinates; rows without both are left out."""
    places = cities.where("latitude is not null and longitude is not null").select(
        F.col("city_id").alias(city_id), F.struct("latitude", "longitude").alias(out))
    return df.join(places, city_id)


def _cell(degrees: Column, level: Column) -> Column:
    return F.floor(degrees / (F.pow(F.lit(2.0), level) / F.lit(RADIUS * 3.141592653589793 / 180)))


def hauled_loads(tables: FleetTables) -> DataFrame:
    """Orders with completed legs, all of which have an end: their span, drivers and places."""
    legs = tables.legs.where(is_completed() & (F.col("order_id") != 0))
    hauled = legs.groupBy(F.col("order_id").alias("order_number")).agg(
        F.min("start_ts").alias("load_start"), F.max("end_ts").alias("load_end"),
        F.collect_set("driver_id").alias("drivers"), F.count_if(F.col("end_ts").isNull()).alias("open"))
    orders = dedup_orders(tables.freight_orders).select("order_number", "origin_city_id", "dest_city_id")
    loads = hauled.where("open = 0").drop("open").join(orders, "order_number")
    return _join_place(_join_place(loads, tables.cities, "origin_city_id", "origin"),
                       tables.cities, "dest_city_id", "dest")


def _cells_around(df: DataFrame, place: str, reach: float, level: int, names: tuple[str, str]) -> DataFrame:
    """A row for every cell that the circle of ``reach`` miles around ``place`` may touch."""
    turn = reach / RADIUS
    lat, lon = F.col(f"{place}.latitude"), F.col(f"{place}.longitude")
    # The circle's span of latitudes, and of longitudes at its widest.
    beside_pole = F.abs(F.radians(lat)) + turn >= 1.57
    wide = F.when(beside_pole, 360.0).otherwise(
        F.degrees(F.asin(F.least(F.sin(F.lit(turn)) / F.cos(F.radians(lat)), F.lit(1.0)))))
    around = F.abs(lon) + wide > 180  # crosses the date line: look all around
    west, east = (F.when(around, edge).otherwise(lon + sign * wide) for edge, sign in ((-180.0, -1), (180.0, 1)))
    y, x = names
    tall = F.degrees(F.lit(turn))
    return (df.withColumn(y, F.explode(F.sequence(_cell(lat - tall, F.lit(level)), _cell(lat + tall, F.lit(level)))))
            .withColumn(x, F.explode(F.sequence(_cell(west, F.lit(level)), _cell(east, F.lit(level))))))


def _loads_within(gaps: DataFrame, loads: DataFrame, reach: float, level: int) -> DataFrame:
    """The best load of each gap among those that leave at most ``reach`` empty miles."""
    days = F.sequence(F.to_date("free_from"), F.to_date("free_to"))
    probes = _cells_around(gaps.withColumn("day", F.explode(days)), "a", reach, level, ("from_y", "from_x"))
    probes = _cells_around(probes, "b", reach, level, ("to_y", "to_x"))
    cells = {f"{side}_{axis}": _cell(F.col(f"{place}.{degrees}"), F.lit(level))
             for side, place in (("from", "origin"), ("to", "dest"))
             for axis, degrees in (("y", "latitude"), ("x", "longitude"))}
    # One short key for day and cells: should two share it, what fits is still checked below.
    key = F.xxhash64("day", *cells).alias("key")
    probes = probes.select("leg_id", "driver_id", "free_from", "free_to", "a", "b", "empty_before", key)
    listed = loads.withColumns({"day": F.to_date("load_start"), **cells}).select(*loads.columns, key)
    fits = ((F.col("load_start") >= F.col("free_from")) & (F.col("load_end") <= F.col("free_to"))
            & ~F.array_contains("drivers", F.col("driver_id")))
    after = great_circle("a", "origin") + great_circle("dest", "b")
    found = (probes.join(listed, "key").where(fits).withColumn("empty_after", after)
             .where((F.col("empty_after") <= reach) & (F.col("empty_before") - F.col("empty_after") >= LEAST_SAVED)))
    return found.groupBy("leg_id").agg(F.min(F.struct("empty_after", "order_number")).alias("best"))


def best_loads(tables: FleetTables) -> DataFrame:
    """For each actionable gap of every week, the load that would have saved the most empty miles."""
    ensure_checkpoint_dir(tables.legs.sparkSession)
    gaps = annotate(tables, carry={"next_ts": "start_ts", "next_city_id": "start_city_id"}).where(actionable())
    gaps = gaps.select("leg_id", "driver_id", F.col("end_ts").alias("free_from"), F.col("next_ts").alias("free_to"),
                       "end_city_id", "next_city_id").where(F.col("free_from") <= F.col("free_to"))
    gaps = _join_place(_join_place(gaps, tables.cities, "end_city_id", "a"), tables.cities, "next_city_id", "b")
    gaps = gaps.withColumn("empty_before", great_circle("a", "b")).where(F.col("empty_before") > LEAST_SAVED)
    left = gaps.drop("end_city_id", "next_city_id").checkpoint()
    loads = hauled_loads(tables).drop("origin_city_id", "dest_city_id").checkpoint()

    found = []
    for level in range(LEVELS[0], LEVELS[1] + 1):
        reach = 2.0 ** (level - 2)
        searched = left.join(_loads_within(left, loads, reach, level), "leg_id", "left").checkpoint()
        found.append(searched.where("best is not null").select(
            "leg_id", "best.order_number", "empty_before", "best.empty_after"))
        # A gap no longer than the reach has no better load farther away.
        left = searched.where(F.col("best").isNull() & (F.col("empty_before") > reach)).drop("best")
        if left.isEmpty():
            break
    return reduce(DataFrame.unionByName, found)


def empty_trip_loads(spark: SparkSession, location: str) -> DataFrame:
    """For each missing empty trip, the load of others that would have saved its driver the most."""
    return best_loads(load_tables(spark, location))
