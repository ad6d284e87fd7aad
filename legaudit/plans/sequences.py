"""Whole-history sequence checks: next legs, idle time, overlaps, duty periods,
and the continuity audit keyed by tractor or trailer instead of driver.

All look-aheads use :func:`legaudit.operators.sequence.next_in_sequence`
with day buckets, so an entity with very many legs is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legaudit.functions.expressions import PLACEHOLDER, is_completed
from legaudit.operators.enrich import city_labels, join_city
from legaudit.operators.sequence import (
    continuity_gaps,
    day_bucket,
    next_in_sequence,
    prefix_aggregate,
)
from legaudit.sources.tables import load_tables

#: A rest this long or longer between legs starts a new duty period.
DUTY_BREAK_HOURS = 10

_SEQ = ["start_ts", "leg_id"]


def _real_driver() -> Column:
    return F.col("driver_id").isNotNull() & (F.col("driver_id") != PLACEHOLDER)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Hours from ``start`` to ``end`` (negative if ``end`` is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / 3.6e9


def driver_next_legs(legs: DataFrame) -> DataFrame:
    """Each leg with its driver's next leg (id, start and end time), any filters applied first."""
    return next_in_sequence(
        legs, ["driver_id"], _SEQ,
        {"next_leg_id": "leg_id", "next_start_ts": "start_ts"},
        bucket=day_bucket("start_ts"))


def next_leg_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Every leg with its driver's following leg over the whole history."""
    legs = load_tables(spark, location).legs
    paired = next_in_sequence(
        legs, ["driver_id"], _SEQ,
        {"next_leg_id": "leg_id", "next_start_city_id": "start_city_id",
         "next_order_id": "order_id"},
        bucket=day_bucket("start_ts"))
    return paired.select("leg_id", "driver_id", "end_city_id", "next_leg_id",
                         "next_start_city_id", "next_order_id")


def idle_times(legs: DataFrame) -> DataFrame:
    """Waits between a real driver's consecutive completed legs, in hours."""
    done = legs.where(is_completed() & _real_driver())
    paired = driver_next_legs(done)
    return (paired.where(F.col("next_leg_id").isNotNull() & F.col("end_ts").isNotNull())
            .withColumn("idle_hours", hours_between("end_ts", "next_start_ts")))


def driver_idle_hours(spark: SparkSession, location: str) -> DataFrame:
    """Time each driver waits between consecutive completed legs."""
    idle = idle_times(load_tables(spark, location).legs)
    return idle.select("leg_id", "driver_id", "next_leg_id", "idle_hours")


def approx_idle_quantiles(spark: SparkSession, location: str,
                          accuracy: int = 10_000) -> DataFrame:
    """Median and tail of idle time per tractor branch, from mergeable sketches.

    ``percentile_approx`` keeps a bounded summary per group and task; its rank
    error is at most ``n / accuracy``.
    """
    tables = load_tables(spark, location)
    idle = idle_times(tables.legs).select("tractor_id", "idle_hours")
    idle = idle.join(tables.tractors.select("tractor_id", "branch"), "tractor_id", "left")
    q = F.percentile_approx("idle_hours", [0.5, 0.9, 0.99], accuracy)
    return (idle.groupBy("branch")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("branch", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def driver_leg_overlaps(spark: SparkSession, location: str) -> DataFrame:
    """Legs whose driver starts the next leg before this one ends."""
    legs = load_tables(spark, location).legs.where(_real_driver())
    paired = driver_next_legs(legs)
    over = paired.where(F.col("end_ts").isNotNull() & F.col("next_start_ts").isNotNull()
                        & (F.col("next_start_ts") < F.col("end_ts")))
    return over.select("leg_id", "driver_id", "next_leg_id",
                       F.timestamp_diff("MINUTE", "next_start_ts", "end_ts")
                       .cast("long").alias("overlap_minutes"))


def driver_duty_periods(spark: SparkSession, location: str,
                        break_hours: int = DUTY_BREAK_HOURS) -> DataFrame:
    """Each driver's completed legs grouped into duty periods split by long rests.

    A leg opens a new period when it starts ``break_hours`` or more after the
    latest end of all the driver's earlier legs (the latest end within the
    period is the same value, since earlier periods ended before that rest).
    Both running values are computed per driver and day, then carried across
    days, so a driver with very many legs is not one task.
    """
    legs = load_tables(spark, location).legs
    done = legs.where(is_completed() & _real_driver() & F.col("end_ts").isNotNull())
    bucket = day_bucket("start_ts")
    marked = prefix_aggregate(done, ["driver_id"], _SEQ, "end_ts", "_latest", how="max",
                              inclusive=False, bucket=bucket)
    rest = F.make_dt_interval(F.lit(0), F.lit(break_hours))
    opens = F.col("_latest").isNull() | (F.col("start_ts") >= F.col("_latest") + rest)
    marked = marked.withColumn("_opens", opens.cast("long"))
    marked = prefix_aggregate(marked, ["driver_id"], _SEQ, "_opens", "_period", how="sum",
                              inclusive=True, bucket=bucket)
    return (marked.groupBy("driver_id", "_period")
            .agg(F.min(F.struct(*_SEQ)).alias("_first"),
                 F.max("end_ts").alias("period_end"),
                 F.count(F.lit(1)).alias("legs"),
                 F.coalesce(F.sum("leg_miles"), F.lit(0)).cast("long").alias("miles"))
            .select("driver_id", F.col("_first.leg_id").alias("first_leg_id"),
                    F.col("_first.start_ts").alias("period_start"), "period_end",
                    "legs", "miles"))


def _labelled(location_legs: DataFrame, cities: DataFrame) -> DataFrame:
    labels = city_labels(cities)
    legs = join_city(location_legs, labels, "start_city_id", "start_city")
    return join_city(legs, labels, "end_city_id", "end_city")


def entity_gaps(legs: DataFrame, cities: DataFrame, entity: str) -> DataFrame:
    """Legs whose entity's next leg starts elsewhere, with both labels."""
    labelled = _labelled(legs, cities)
    found = continuity_gaps(labelled, [entity], _SEQ, "leg_id", "start_city", "end_city",
                            bucket=day_bucket("start_ts"))
    return found.where("gap").select(
        "leg_id", entity, F.col("next_id").alias("next_leg_id"),
        F.col("end_city").alias("from_city"), F.col("next_start_label").alias("to_city"))


def tractor_continuity_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Places a tractor moved between completed legs with no recorded trip."""
    tables = load_tables(spark, location)
    legs = tables.legs.where(is_completed() & (F.col("tractor_id") != PLACEHOLDER))
    return entity_gaps(legs, tables.cities, "tractor_id")


def trailer_continuity_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Trailers that reappeared elsewhere without a recorded move."""
    tables = load_tables(spark, location)
    legs = tables.legs.where(is_completed() & F.col("trailer_id").isNotNull())
    return entity_gaps(legs, tables.cities, "trailer_id")


# Reference SQL (DuckDB): global windows with a same-entity check.

_CMP = "lower(rtrim(status)) = 'cmp'"
_REAL = "driver_id IS NOT NULL AND driver_id <> 'UNKNOWN'"


def _next_sql(where: str, key: str = "driver_id") -> str:
    return f"""
WITH base AS (SELECT * FROM legs WHERE {where}),
seq AS (
  SELECT *, LEAD({key}) OVER w AS n_key, LEAD(leg_id) OVER w AS n_leg,
         LEAD(start_ts) OVER w AS n_start, LEAD(start_city_id) OVER w AS n_city,
         LEAD(order_id) OVER w AS n_order
  FROM base WINDOW w AS (ORDER BY {key} NULLS LAST, start_ts, leg_id)
),
nxt AS (
  SELECT *, ({key} IS NOT NULL AND n_key = {key}) AS has_next FROM seq
)
"""


NEXT_LEG_PAIRS_SQL = _next_sql("TRUE") + """
SELECT leg_id, driver_id, end_city_id,
       CASE WHEN has_next THEN n_leg END AS next_leg_id,
       CASE WHEN has_next THEN n_city END AS next_start_city_id,
       CASE WHEN has_next THEN n_order END AS next_order_id
FROM nxt
"""

DRIVER_IDLE_HOURS_SQL = _next_sql(f"{_CMP} AND {_REAL}") + """
SELECT leg_id, driver_id, n_leg AS next_leg_id,
       CAST(epoch_us(n_start) - epoch_us(end_ts) AS DOUBLE) / 3.6e9 AS idle_hours
FROM nxt WHERE has_next AND end_ts IS NOT NULL
"""

DRIVER_LEG_OVERLAPS_SQL = _next_sql(_REAL) + """
SELECT leg_id, driver_id, n_leg AS next_leg_id,
       CAST(floor((epoch_us(end_ts) - epoch_us(n_start)) / 60000000) AS BIGINT) AS overlap_minutes
FROM nxt WHERE has_next AND end_ts IS NOT NULL AND n_start < end_ts
"""

DRIVER_DUTY_PERIODS_SQL = f"""
WITH base AS (SELECT * FROM legs WHERE {_CMP} AND {_REAL} AND end_ts IS NOT NULL),
m AS (
  SELECT *, max(end_ts) OVER (PARTITION BY driver_id ORDER BY start_ts, leg_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM base
),
p AS (
  SELECT *, sum(CASE WHEN latest IS NULL OR start_ts >= latest + INTERVAL 10 HOUR THEN 1 ELSE 0 END)
              OVER (PARTITION BY driver_id ORDER BY start_ts, leg_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
  FROM m
)
SELECT driver_id, arg_min(leg_id, (start_ts, leg_id)) AS first_leg_id,
       min(start_ts) AS period_start, max(end_ts) AS period_end, count(*) AS legs,
       CAST(COALESCE(sum(leg_miles), 0) AS BIGINT) AS miles
FROM p GROUP BY driver_id, period
"""


def _entity_gaps_sql(key: str, where: str) -> str:
    return f"""
WITH base AS (
  SELECT l.*, cs.city_name || ', ' || cs.state AS start_city,
         ce.city_name || ', ' || ce.state AS end_city
  FROM legs l LEFT JOIN cities cs ON cs.city_id = l.start_city_id
  LEFT JOIN cities ce ON ce.city_id = l.end_city_id
  WHERE {where}
),
seq AS (
  SELECT *, LEAD({key}) OVER w AS n_key, LEAD(leg_id) OVER w AS n_leg,
         LEAD(start_city) OVER w AS n_city
  FROM base WINDOW w AS (ORDER BY {key}, start_ts, leg_id)
)
SELECT leg_id, {key}, n_leg AS next_leg_id, end_city AS from_city, n_city AS to_city
FROM seq
WHERE n_key = {key} AND end_city IS NOT NULL AND n_city IS NOT NULL
  AND lower(rtrim(end_city)) <> lower(rtrim(n_city))
"""


TRACTOR_CONTINUITY_GAPS_SQL = _entity_gaps_sql(
    "tractor_id", "lower(rtrim(l.status)) = 'cmp' AND l.tractor_id <> 'UNKNOWN'")

TRAILER_CONTINUITY_GAPS_SQL = _entity_gaps_sql(
    "trailer_id", "lower(rtrim(l.status)) = 'cmp' AND l.trailer_id IS NOT NULL")
