"""What past daily runs would have reported with the changes known by then.

Merging the change feed anew for every past run would repeat most of the work. Here each leg
has a short history instead: its stored row, then one version for each change, valid until the
next one. A version is looked up, labelled and shuffled once, then repeated for the runs that saw
it, at most seven, and all runs are audited together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from legaudit.functions.expressions import week_start_of
from legaudit.operators.changes import applicable
from legaudit.plans.weekly import actionable, in_scope, mark_gaps
from legaudit.operators.enrich import settled_orders
from legaudit.sources.tables import FleetTables, load_tables

#: Days from a week's Sunday to the first and the last run that audit it.
FIRST_RUN, LAST_RUN = 3, 9

_AUDITED = ["driver_id", "tractor_id", "order_id", "status", "start_ts", "start_city_id", "end_city_id"]


def leg_versions(legs: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state of each leg with the first and last day on whose morning it was the current one.

    ``first_day`` is NULL for a stored leg's first state, ``last_day`` for the latest one.
    Deleted states are left out. Only the columns that an audit reads are kept.
    """
    stored = legs.select("leg_id", *_AUDITED, F.lit("U").alias("op"),
                         F.lit(None).cast("timestamp_ntz").alias("changed_at"),
                         F.lit(None).cast("long").alias("change_id"))
    states = stored.unionByName(applicable(changes).select(
        "leg_id", *_AUDITED, "op", "changed_at", "change_id"))
    order = Window.partitionBy("leg_id").orderBy("changed_at", "change_id")  # the stored row first
    return (states.withColumn("last_day", F.to_date(F.lead("changed_at").over(order)))
            .withColumn("first_day", F.date_add(F.to_date("changed_at"), 1))
            .where(F.col("op") != "D").drop("op", "changed_at", "change_id"))


def gaps_by_run(tables: FleetTables) -> DataFrame:
    """The actionable gaps of every past run: ``run_date``, ``week_start``, ``leg_id``, ``next_leg_id``."""
    versions = in_scope(tables, leg_versions(tables.legs, tables.leg_changes),
                        settled_orders(tables.freight_orders, []), order_columns=[])
    first = F.greatest(F.date_add("week_start", FIRST_RUN), F.date_add(F.to_date("start_ts"), 1), "first_day")
    last = F.least(F.date_add("week_start", LAST_RUN), "last_day")
    seen = (versions.withColumns({"_first": first, "_last": last}).where(F.col("_first") <= F.col("_last"))
            .withColumn("run_date", F.sequence("_first", "_last")).drop("_first", "_last", "last_day", "first_day"))
    return (mark_gaps(seen, ["driver_id", "week_start"], each="run_date").where(actionable())
            .select("run_date", "week_start", "leg_id", "next_leg_id"))


def replay_daily_runs(spark: SparkSession, location: str) -> DataFrame:
    """Gaps of every past daily run, and how many appeared and closed since the day before."""
    tables = load_tables(spark, location)
    day = F.datediff("run_date", "week_start")
    # The days on which each gap was reported; at most seven.
    gaps = gaps_by_run(tables).groupBy("week_start", "leg_id", "next_leg_id").agg(
        F.collect_set(day).alias("days"))
    days = F.explode(F.sequence(F.lit(FIRST_RUN), F.lit(LAST_RUN))).alias("day")
    now = F.array_contains("days", F.col("day"))
    before = F.array_contains("days", F.col("day") - 1)
    counts = (gaps.select("week_start", "days", days).groupBy("week_start", "day")
              .agg(F.count_if(now).alias("gaps"), F.count_if(now & ~before).alias("appeared"),
                   F.count_if(~now & before).alias("closed")))
    weeks = tables.legs.select(week_start_of("start_ts").alias("week_start")).distinct()
    runs = weeks.select("week_start", days).join(counts, ["week_start", "day"], "left")
    return runs.select(F.expr("date_add(week_start, day)").alias("run_date"), "week_start",
                       *[F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "appeared", "closed")])
