"""Drafts of the empty legs that close reported gaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legaudit.functions.expressions import COMPLETED
from legaudit.operators.enrich import join_lane_miles
from legaudit.operators.ordering import number_rows
from legaudit.plans.weekly import DEFAULT_AS_OF, actionable, annotate_week
from legaudit.sources.report_io import output_path, read_table, write_table
from legaudit.sources.tables import FleetTables, load_tables


def draft_legs(tables: FleetTables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """A completed empty leg for each actionable gap of the week, between its two legs.

    It starts when the first leg ended if that lies between the starts of both legs, else
    halfway between them; ``start_ts`` is NULL where no time lies between. Ids follow on the
    largest one in legs and their change feed.
    """
    gaps = annotate_week(tables, as_of, carry={
        "next_tractor_id": "tractor_id", "next_city_id": "start_city_id", "next_start_ts": "start_ts",
    }).where(actionable())
    gaps = join_lane_miles(gaps, tables.lanes, "missing_start", "missing_end", out="lane_miles")
    used = tables.legs.select("leg_id").unionByName(tables.leg_changes.select("leg_id"))
    last_id = used.agg(F.max("leg_id")).first()[0]
    start, following = F.col("start_ts"), F.col("next_start_ts")
    halfway = start + (following - start) / 2

    def between(ts):
        return F.when((ts > start) & (ts < following), ts)

    gaps = gaps.withColumn("draft_ts", F.coalesce(between(F.col("end_ts")), between(halfway)))
    rows = number_rows(gaps.select(
        F.col("leg_id").alias("after_leg_id"), F.col("next_leg_id").alias("before_leg_id"), "driver_id",
        F.col("next_tractor_id").alias("tractor_id"), F.col("missing_order").alias("order_id"),
        F.lit(COMPLETED).alias("status"), F.col("draft_ts").alias("start_ts"),
        F.col("end_city_id").alias("start_city_id"), F.col("next_city_id").alias("end_city_id"),
        F.col("lane_miles").alias("leg_miles")), ["after_leg_id"], "_no")
    return rows.select(
        "after_leg_id", "before_leg_id", (F.lit(last_id) + F.col("_no")).alias("leg_id"), "driver_id",
        "tractor_id", "order_id", "status", "start_ts", "start_city_id", "end_city_id", "leg_miles")


def empty_leg_drafts(spark: SparkSession, location: str, as_of: dt.date | str = DEFAULT_AS_OF,
                     output: str | None = None) -> DataFrame:
    """Save the drafts of a week apart from the legs, and return them as saved."""
    path = output_path(spark, "empty_leg_drafts", output, location)
    write_table(draft_legs(load_tables(spark, location), as_of), path)
    return read_table(spark, path)
