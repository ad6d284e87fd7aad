"""Who drove a leg that is recorded without a driver, or under the wrong one.

A leg belongs into one driver's chain: it starts where their leg before it ended and ends where
the one after it starts, mostly with the same tractor and often within the same move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from legaudit.functions.expressions import PLACEHOLDER, is_completed, match_key, week_start_of
from legaudit.operators.changes import merge_changes
from legaudit.operators.enrich import city_labels, join_city
from legaudit.session import ensure_checkpoint_dir
from legaudit.sources.tables import FleetTables, load_tables

#: One in so many legs with a driver teaches how far each kind of evidence can be trusted.
TAUGHT_BY = 8

#: What speaks for a driver: chain ends that fit, legs beside it of the same move and tractor.
EVIDENCE = ["fits", "moves", "tractors"]

_LEG = ["leg_id", "start_ts", "start", "end", "move_id", "tractor_id"]


def _completed(tables: FleetTables) -> DataFrame:
    """Completed legs with the match forms of their places as ``start`` and ``end``."""
    labels = city_labels(tables.cities)
    legs = join_city(tables.legs.where(is_completed()), labels, "start_city_id", "start")
    legs = join_city(legs, labels, "end_city_id", "end")
    return legs.withColumns({"start": match_key("start"), "end": match_key("end")}).select("driver_id", *_LEG)


def _assigned() -> Column:
    return F.coalesce(F.col("driver_id") != PLACEHOLDER, F.lit(False))


def beside(known: DataFrame, probes: DataFrame) -> DataFrame:
    """Each probe with the legs of ``driver_id`` just before and after it, ``prev`` and ``next``.

    A probe never meets its own leg. Drivers' legs are ordered by start time, then id; a task
    holds one real driver's legs, the placeholder has no chain and must not be passed.
    """
    rows = known.withColumn("probe", F.lit(False)).unionByName(
        probes.withColumn("probe", F.lit(True)), allowMissingColumns=True)
    leg = F.when(~F.col("probe"), F.struct(*_LEG))
    driver = Window.partitionBy("driver_id").rowsBetween(Window.unboundedPreceding, -1)
    # Both ways, a probe stands before the leg that it is about.
    rows = rows.withColumn("prev", F.last(leg, ignorenulls=True).over(
        driver.orderBy("start_ts", "leg_id", F.desc("probe"))))
    rows = rows.withColumn("next", F.last(leg, ignorenulls=True).over(
        driver.orderBy(F.desc("start_ts"), F.desc("leg_id"), F.desc("probe"))))
    return rows.where("probe").drop("probe")


def _evidence(probes: DataFrame) -> DataFrame:
    def count(*tests: Column) -> Column:
        return sum((F.coalesce(test.cast("int"), F.lit(0)) for test in tests), F.lit(0))

    return probes.select(
        "leg_id", "driver_id", "actual",
        count(F.col("prev.end") == F.col("start"), F.col("next.start") == F.col("end")).alias("fits"),
        count(F.col("prev.move_id") == F.col("move_id"), F.col("next.move_id") == F.col("move_id")).alias("moves"),
        count(F.col("prev.tractor_id") == F.col("tractor_id"),
              F.col("next.tractor_id") == F.col("tractor_id")).alias("tractors"))


def likely_drivers(tables: FleetTables) -> DataFrame:
    """The likely driver of every completed leg without one, with the chance that it is right.

    Candidates are the drivers of other legs of the same tractor or move. How much each kind of
    evidence is worth is counted on every eighth leg with a driver, as if it had none.
    """
    ensure_checkpoint_dir(tables.legs.sparkSession)
    legs = _completed(tables)
    known = legs.where(_assigned())
    taught = F.xxhash64("leg_id") % TAUGHT_BY == 0
    asked = legs.withColumn("actual", F.when(_assigned(), F.col("driver_id"))).where(
        F.col("actual").isNull() | taught).drop("driver_id")
    pairs = None
    for name in ("tractor_id", "move_id"):
        drivers = known.where(F.col(name) != PLACEHOLDER if name == "tractor_id" else F.col(name).isNotNull())
        found = asked.join(drivers.select(name, "driver_id").distinct(), name)
        pairs = found if pairs is None else pairs.unionByName(found)
    found = _evidence(beside(known, pairs.dropDuplicates(["leg_id", "driver_id"]))).checkpoint()

    # At most 27 kinds of evidence.
    right = F.coalesce((F.col("driver_id") == F.col("actual")).cast("int"), F.lit(0))
    worth = found.where(F.col("actual").isNotNull()).groupBy(*EVIDENCE).agg(
        (F.sum(right) / (F.count(F.lit(1)) + 1)).alias("rate"))
    best = Window.partitionBy("leg_id")
    rated = (found.where(F.col("actual").isNull()).join(F.broadcast(worth), EVIDENCE)
             .where(F.col("rate") > 0).withColumn("top", F.max("rate").over(best))
             .where(F.col("rate") == F.col("top")))
    # Candidates that nothing tells apart share the chance.
    chosen = rated.groupBy("leg_id").agg(
        F.min("driver_id").alias("likely_driver"),
        (F.first("rate") / F.count(F.lit(1))).alias("confidence"))
    return legs.where(~_assigned()).select("leg_id").join(chosen, "leg_id", "left")


def unassigned_leg_drivers(spark: SparkSession, location: str) -> DataFrame:
    """The likely driver of each completed leg recorded without one."""
    return likely_drivers(load_tables(spark, location))


def misassigned(tables: FleetTables) -> DataFrame:
    """Legs that break their driver's chain and close a gap in another driver's.

    A leg is out of place if its driver's chain is whole without it. It is matched with the
    gaps of other drivers by both places and by week, then by the exact order of the legs.
    """
    chain = Window.partitionBy("driver_id").orderBy("start_ts", "leg_id")
    legs = _completed(tables).where(_assigned()).withColumns({
        "prev_end": F.lag("end").over(chain), "next_start": F.lead("start").over(chain),
        "next_ts": F.lead("start_ts").over(chain), "next_id": F.lead("leg_id").over(chain)})
    breaks = (F.col("end") != F.col("next_start"))
    strays = legs.where(breaks & (F.col("prev_end") != F.col("start")) & (F.col("prev_end") == F.col("next_start")))
    strays = strays.select("leg_id", "driver_id", "start_ts", "start", "end", week_start_of("start_ts").alias("week"))
    weeks = F.sequence(week_start_of("start_ts"), week_start_of("next_ts"), F.expr("interval 7 days"))
    gaps = legs.where(breaks).select(
        F.col("driver_id").alias("likely_driver"), F.col("leg_id").alias("after_leg_id"),
        F.col("next_id").alias("before_leg_id"), F.col("start_ts").alias("after_ts"),
        F.col("next_ts").alias("before_ts"), F.col("end").alias("start"), F.col("next_start").alias("end"),
        F.explode(weeks).alias("week"))
    here = F.struct("start_ts", "leg_id")

    def place(ts: str, leg: str) -> Column:
        return F.struct(F.col(ts).alias("start_ts"), F.col(leg).alias("leg_id"))

    return (strays.join(gaps, ["start", "end", "week"])
            .where((F.col("driver_id") != F.col("likely_driver"))
                   & (place("after_ts", "after_leg_id") < here) & (here < place("before_ts", "before_leg_id")))
            .select("leg_id", "driver_id", "likely_driver", "after_leg_id", "before_leg_id"))


def misassigned_legs(spark: SparkSession, location: str) -> DataFrame:
    """Legs recorded under the wrong driver, after the change feed, with the drivers they fit."""
    tables = load_tables(spark, location)
    return misassigned(tables.replace(legs=merge_changes(tables.legs, tables.leg_changes)))
