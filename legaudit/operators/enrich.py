"""Lookups that add orders, branches, city labels, managers and lane miles.

All are left equi-joins on keys that are unique on the lookup side, so they
never repeat a leg. Join strategies are left to the optimizer: small
dimensions are broadcast when their measured size is under the broadcast
threshold, and adaptive execution falls back to a shuffle join beyond it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legaudit.functions.expressions import city_label, match_key
from legaudit.session import ensure_checkpoint_dir


def dedup_orders(orders: DataFrame) -> DataFrame:
    """One row per order_number; re-sent rows are identical copies."""
    return orders.dropDuplicates(["order_number"])


def settled_orders(orders: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """:func:`dedup_orders`, saved, for joins with legs of the whole history.

    With ``columns``, only these and ``order_number`` are read and saved.

    Many legs carry one order id (0 stands for none). Adaptive execution splits such a key, but
    not while an aggregate stands between the shuffle and the join.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    if columns is not None:
        orders = orders.select("order_number", *columns)
    return dedup_orders(orders).checkpoint()


def city_labels(cities: DataFrame) -> DataFrame:
    """``city_id`` with its label ``name, state`` (NULL if a part is NULL)."""
    return cities.select("city_id", city_label("city_name", "state").alias("label"))


def join_city(df: DataFrame, labels: DataFrame, id_col: str, out: str) -> DataFrame:
    """Add the label of city code ``id_col`` as ``out``; unknown codes give NULL."""
    side = labels.select(F.col("city_id").alias(f"_{out}_id"), F.col("label").alias(out))
    return df.join(side, df[id_col] == side[f"_{out}_id"], "left").drop(f"_{out}_id")


def join_tractor_branch(legs: DataFrame, tractors: DataFrame,
                        branches: Iterable[str] | None = None, how: str = "left") -> DataFrame:
    """Add the tractor's ``branch``; with ``branches``, keep only those branches."""
    side = tractors.select("tractor_id", "branch")
    if branches is not None:
        side = side.where(F.col("branch").isin(list(branches)))
        how = "inner"
    return legs.join(side, "tractor_id", how)


def join_orders(legs: DataFrame, orders: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add ``order_number`` and the listed columns of ``orders``, which has one row per order."""
    side = orders.select("order_number", *columns)
    return legs.join(side, legs["order_id"] == side["order_number"], "left")


def join_fleet_manager(df: DataFrame, drivers: DataFrame) -> DataFrame:
    """Add the driver's ``fleet_manager`` (NULL for unknown or NULL drivers)."""
    return df.join(drivers.select("driver_id", "fleet_manager"), "driver_id", "left")


def lane_lookup(lanes: DataFrame) -> DataFrame:
    """Directed lane miles keyed by the match forms of both labels.

    Keys are unique; should a pair still repeat, the shorter distance wins.
    """
    return (lanes.groupBy(match_key("origin").alias("lane_origin"),
                          match_key("destination").alias("lane_destination"))
            .agg(F.min("miles").alias("lane_miles")))


def join_lane_miles(df: DataFrame, lanes: DataFrame, origin: str, destination: str,
                    out: str = "miles") -> DataFrame:
    """Add the lane distance from ``origin`` to ``destination`` labels as ``out``."""
    side = lane_lookup(lanes)
    cond = ((match_key(df[origin]) == side["lane_origin"])
            & (match_key(df[destination]) == side["lane_destination"]))
    return (df.join(side, cond, "left")
            .withColumnRenamed("lane_miles", out)
            .drop("lane_origin", "lane_destination"))
