"""Profiles and data-quality checks of the extracts behind the audit.

Each is one or two aggregations or anti-joins over whole tables; nothing is
collected, and skewed keys (a placeholder driver, a dominant bill-to) are
handled by Spark's partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legaudit.functions.expressions import (
    DEFAULT_BRANCHES,
    PLACEHOLDER,
    audit_week_start,
    city_label,
    day_key,
    default_count,
    is_completed,
    match_key,
    week_start_of,
    weekday_name,
)
from legaudit.operators.enrich import city_labels, dedup_orders, join_city, lane_lookup
from legaudit.operators.changes import distinct_changes
from legaudit.sources.tables import load_tables


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def _with_branch(legs: DataFrame, tractors: DataFrame) -> DataFrame:
    return legs.join(tractors.select("tractor_id", "branch"), "tractor_id", "left")


def leg_status_values(spark: SparkSession, location: str) -> DataFrame:
    """Each raw status code, how often it occurs and whether it reads as completed."""
    legs = load_tables(spark, location).legs
    return (legs.groupBy("status").agg(F.count(F.lit(1)).alias("legs"))
            .select("status", match_key("status").alias("status_key"), "legs",
                    (match_key("status") == "cmp").alias("completed")))


def legs_per_day_key(spark: SparkSession, location: str) -> DataFrame:
    """Legs per start day under the dotted day text, with completed and in-scope counts."""
    tables = load_tables(spark, location)
    legs = _with_branch(tables.legs.select("tractor_id", "start_ts", "status"),
                        tables.tractors)
    done = is_completed()
    return (legs.groupBy(F.to_date("start_ts").alias("_day"))
            .agg(F.count(F.lit(1)).alias("legs"), _count_if(done).alias("completed"),
                 _count_if(done & F.col("branch").isin(list(DEFAULT_BRANCHES)))
                 .alias("in_scope"))
            .select(day_key("_day").alias("day_key"), "legs", "completed", "in_scope"))


def reporting_weeks(spark: SparkSession, location: str) -> DataFrame:
    """The audit week a run on each day of the legs' span would choose."""
    legs = load_tables(spark, location).legs
    days = legs.select(F.to_date("start_ts").alias("as_of")).distinct()
    start = audit_week_start("as_of")
    return days.select("as_of", weekday_name("as_of").alias("weekday"),
                       start.alias("week_start"), F.date_add(start, 6).alias("week_end"))


def unassigned_driver_legs(spark: SparkSession, location: str) -> DataFrame:
    """Completed legs per branch and week carrying the placeholder or no driver."""
    tables = load_tables(spark, location)
    legs = _with_branch(tables.legs.where(is_completed()), tables.tractors)
    return (legs.groupBy("branch", week_start_of("start_ts").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("legs"),
                 _count_if(F.col("driver_id") == PLACEHOLDER).alias("placeholder"),
                 _count_if(F.col("driver_id").isNull()).alias("no_driver")))


def driver_branch_mismatch(spark: SparkSession, location: str) -> DataFrame:
    """Completed legs where the driver's home branch is not the tractor's branch."""
    tables = load_tables(spark, location)
    legs = tables.legs.where(is_completed()).select("driver_id", "tractor_id")
    legs = legs.join(tables.drivers.select("driver_id", "home_branch"), "driver_id")
    legs = legs.join(tables.tractors.where(F.col("branch").isNotNull())
                     .select("tractor_id", F.col("branch").alias("tractor_branch")),
                     "tractor_id")
    return (legs.where(F.col("home_branch") != F.col("tractor_branch"))
            .groupBy("driver_id", "home_branch", "tractor_branch")
            .agg(F.count(F.lit(1)).alias("legs")))


def approx_leg_miles_quantiles(spark: SparkSession, location: str,
                               accuracy: int = 10_000) -> DataFrame:
    """Quartiles of recorded leg miles per branch and week from bounded sketches."""
    tables = load_tables(spark, location)
    legs = tables.legs.where(is_completed() & F.col("leg_miles").isNotNull())
    legs = _with_branch(legs.select("tractor_id", "start_ts", "leg_miles"), tables.tractors)
    q = F.percentile_approx(F.col("leg_miles").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (legs.groupBy("branch", week_start_of("start_ts").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("branch", "week_start", "n", F.col("_q")[0].alias("p25"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")))


def approx_cities_per_driver(spark: SparkSession, location: str, lg_k: int = 12) -> DataFrame:
    """Legs and approximate distinct places per driver and week.

    Start and end places are sketched separately with HyperLogLog and the two
    sketches are united, so no per-group set of places is ever held.
    """
    tables = load_tables(spark, location)
    keys = tables.cities.select(
        "city_id", match_key(city_label("city_name", "state")).alias("place"))
    legs = tables.legs.where(F.col("driver_id").isNotNull()).select(
        "driver_id", "start_ts", "start_city_id", "end_city_id")
    legs = join_city(legs, keys.withColumnRenamed("place", "label"), "start_city_id", "_from")
    legs = join_city(legs, keys.withColumnRenamed("place", "label"), "end_city_id", "_to")
    grouped = legs.groupBy("driver_id", week_start_of("start_ts").alias("week_start")).agg(
        F.count(F.lit(1)).alias("legs"),
        F.hll_sketch_agg("_from", lg_k).alias("_a"),
        F.hll_sketch_agg("_to", lg_k).alias("_b"))
    return grouped.select("driver_id", "week_start", "legs",
                          F.hll_sketch_estimate(F.hll_union("_a", "_b")).alias("places"))


def tractor_daily_hours(spark: SparkSession, location: str) -> DataFrame:
    """Hours on completed legs per tractor and calendar day, legs split at midnight."""
    legs = load_tables(spark, location).legs
    legs = legs.where(is_completed() & F.col("end_ts").isNotNull()
                      & (F.col("end_ts") > F.col("start_ts")))
    last_day = F.to_date(F.col("end_ts") - F.expr("INTERVAL 1 MICROSECOND"))
    days = legs.select("tractor_id", "leg_id", "start_ts", "end_ts",
                       F.explode(F.sequence(F.to_date("start_ts"), last_day)).alias("day"))
    day_start = F.to_timestamp_ntz(F.col("day").cast("string"))
    lo = F.greatest("start_ts", day_start)
    hi = F.least("end_ts", day_start + F.expr("INTERVAL 1 DAY"))
    part = F.timestamp_diff("MICROSECOND", lo, hi).cast("double") / 3.6e9
    return (days.groupBy("tractor_id", "day")
            .agg(F.sum(part).alias("hours"), F.count(F.lit(1)).alias("legs")))


def late_edited_legs(spark: SparkSession, location: str) -> DataFrame:
    """Legs edited after the last run that audits their week (its Tuesday)."""
    legs = load_tables(spark, location).legs
    week = week_start_of("start_ts")
    tuesday = F.date_add(week, 9)
    edited = F.to_date("updated_at")
    return (legs.where(edited > tuesday)
            .select("leg_id", week.alias("week_start"), "updated_at", "updated_by",
                    F.datediff(edited, tuesday).alias("days_late")))


def late_changes(spark: SparkSession, location: str) -> DataFrame:
    """Changes that arrived once no run audits their leg's week any more."""
    tables = load_tables(spark, location)
    changes = distinct_changes(tables.leg_changes).select("change_id", "leg_id", "changed_at")
    weeks = tables.legs.select("leg_id", week_start_of("start_ts").alias("week_start"))
    rows = changes.join(weeks, "leg_id")
    wednesday = F.date_add("week_start", 10)
    arrived = F.to_date("changed_at")
    return (rows.where(arrived >= wednesday)
            .select("change_id", "leg_id", "week_start", "changed_at",
                    F.datediff(arrived, wednesday).alias("days_late")))


def orders_without_legs(spark: SparkSession, location: str) -> DataFrame:
    """Orders no leg carries yet, and order ids on legs that name no order."""
    tables = load_tables(spark, location)
    orders = tables.freight_orders.select("order_number").distinct()
    # Counted before the joins, so an id that many legs carry is one row in them.
    used = (tables.legs.where(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(F.count(F.lit(1)).alias("legs")))
    idle = (orders.join(used, orders["order_number"] == used["order_id"], "left_anti")
            .select(F.lit("order").alias("kind"), F.col("order_number").alias("id"),
                    F.lit(0).cast("long").alias("legs")))
    dangling = (used.where(F.col("order_id") != 0)
                .join(orders, used["order_id"] == orders["order_number"], "left_anti")
                .select(F.lit("missing").alias("kind"), F.col("order_id").alias("id"), "legs"))
    return idle.unionByName(dangling)


def order_routes(spark: SparkSession, location: str) -> DataFrame:
    """Each order with the labels of its origin and destination."""
    tables = load_tables(spark, location)
    orders = dedup_orders(tables.freight_orders)
    labels = city_labels(tables.cities)
    orders = join_city(orders, labels, "origin_city_id", "shipper_city")
    orders = join_city(orders, labels, "dest_city_id", "delivery_city")
    return orders.select("order_number", "bill_to",
                         default_count("stop_count").cast("int").alias("stop_count"),
                         "shipper_city", "delivery_city")


def _exists(df: DataFrame, key: str, alias: str) -> DataFrame:
    return df.select(F.col(key).alias(alias)).distinct().withColumn(f"{alias}_ok", F.lit(True))


def reference_check(spark: SparkSession, location: str) -> DataFrame:
    """One row per leg and reference that resolves to nothing (exact matching)."""
    tables = load_tables(spark, location)
    legs = tables.legs.select("leg_id", "tractor_id", "driver_id", "order_id",
                              "start_city_id", "end_city_id")
    checks = [
        ("tractor", "tractor_id", tables.tractors, "tractor_id", F.lit(True)),
        ("driver", "driver_id", tables.drivers, "driver_id", F.col("driver_id").isNotNull()),
        ("order", "order_id", tables.freight_orders, "order_number",
         F.col("order_id").isNotNull() & (F.col("order_id") != 0)),
        ("start_city", "start_city_id", tables.cities, "city_id", F.lit(True)),
        ("end_city", "end_city_id", tables.cities, "city_id", F.col("end_city_id").isNotNull()),
    ]
    failures = []
    for name, col, table, key, applies in checks:
        side = _exists(table, key, f"_{name}")
        legs = legs.join(side, legs[col] == side[f"_{name}"], "left").drop(f"_{name}")
        failed = applies & F.col(f"_{name}_ok").isNull()
        failures.append(F.when(failed, F.struct(F.lit(name).alias("reference"),
                                                F.col(col).cast("string").alias("value"))))
    found = F.filter(F.array(*failures), lambda x: x.isNotNull())
    return legs.select("leg_id", F.inline(found))


def city_label_aliases(spark: SparkSession, location: str) -> DataFrame:
    """Match forms of a place carried by two or more city codes."""
    cities = load_tables(spark, location).cities.where(
        F.col("city_name").isNotNull() & F.col("state").isNotNull())
    key = F.lower(F.concat(F.rtrim("city_name"), F.lit(", "), F.rtrim("state")))
    return (cities.groupBy(key.alias("label_key"))
            .agg(F.count("city_id").alias("codes"),
                 F.countDistinct(city_label("city_name", "state")).alias("spellings"),
                 F.min("city_id").alias("min_city_id"))
            .where(F.col("codes") >= 2))


def city_names_in_many_states(spark: SparkSession, location: str) -> DataFrame:
    """City names found in two or more states, where equal names still are a gap."""
    cities = load_tables(spark, location).cities.where(
        F.col("city_name").isNotNull() & F.col("state").isNotNull())
    return (cities.groupBy(match_key("city_name").alias("name_key"))
            .agg(F.countDistinct(match_key("state")).alias("states"),
                 F.count("city_id").alias("cities"))
            .where(F.col("states") >= 2))


def lane_asymmetry(spark: SparkSession, location: str, tolerance: float = 0.10) -> DataFrame:
    """Lanes whose two directions differ by more than ``tolerance`` of the shorter."""
    lanes = lane_lookup(load_tables(spark, location).lanes)
    there = lanes.where(F.col("lane_origin") < F.col("lane_destination")).select(
        F.col("lane_origin").alias("origin"), F.col("lane_destination").alias("destination"),
        F.col("lane_miles").alias("miles_there"))
    back = lanes.select(F.col("lane_destination").alias("origin"),
                        F.col("lane_origin").alias("destination"),
                        F.col("lane_miles").alias("miles_back"))
    pairs = there.join(back, ["origin", "destination"])
    small = F.least("miles_there", "miles_back")
    big = F.greatest("miles_there", "miles_back")
    return pairs.where(big - small > small * F.lit(tolerance))


LEG_STATUS_VALUES_SQL = """
SELECT status, lower(rtrim(status)) AS status_key, count(*) AS legs,
       lower(rtrim(status)) = 'cmp' AS completed
FROM legs GROUP BY status
"""

LEGS_PER_DAY_KEY_SQL = """
SELECT strftime(CAST(l.start_ts AS DATE), '%Y.%m.%d') AS day_key, count(*) AS legs,
       CAST(sum(CASE WHEN lower(rtrim(l.status)) = 'cmp' THEN 1 ELSE 0 END) AS BIGINT) AS completed,
       CAST(sum(CASE WHEN lower(rtrim(l.status)) = 'cmp'
                      AND t.branch IN ('570','571','572','573','574','580','581')
                THEN 1 ELSE 0 END) AS BIGINT) AS in_scope
FROM legs l LEFT JOIN tractors t ON t.tractor_id = l.tractor_id
GROUP BY 1
"""

REPORTING_WEEKS_SQL = """
WITH d AS (SELECT DISTINCT CAST(start_ts AS DATE) AS as_of FROM legs),
w AS (
  SELECT as_of, ['Sun','Mon','Tue','Wed','Thu','Fri','Sat'][dayofweek(as_of) + 1] AS weekday,
         CAST(as_of - CAST(dayofweek(as_of) AS INTEGER)
              - CASE WHEN dayofweek(as_of) < 3 THEN 7 ELSE 0 END AS DATE) AS week_start
  FROM d
)
SELECT as_of, weekday, week_start, CAST(week_start + 6 AS DATE) AS week_end FROM w
"""

UNASSIGNED_DRIVER_LEGS_SQL = """
SELECT t.branch, CAST(CAST(l.start_ts AS DATE) - CAST(dayofweek(l.start_ts) AS INTEGER) AS DATE)
         AS week_start,
       count(*) AS legs,
       CAST(sum(CASE WHEN l.driver_id = 'UNKNOWN' THEN 1 ELSE 0 END) AS BIGINT) AS placeholder,
       CAST(sum(CASE WHEN l.driver_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS no_driver
FROM legs l LEFT JOIN tractors t ON t.tractor_id = l.tractor_id
WHERE lower(rtrim(l.status)) = 'cmp'
GROUP BY 1, 2
"""

DRIVER_BRANCH_MISMATCH_SQL = """
SELECT l.driver_id, d.home_branch, t.branch AS tractor_branch, count(*) AS legs
FROM legs l JOIN drivers d ON d.driver_id = l.driver_id
JOIN tractors t ON t.tractor_id = l.tractor_id AND t.branch IS NOT NULL
WHERE lower(rtrim(l.status)) = 'cmp' AND d.home_branch <> t.branch
GROUP BY 1, 2, 3
"""

LATE_EDITED_LEGS_SQL = """
WITH w AS (
  SELECT *, CAST(CAST(start_ts AS DATE) - CAST(dayofweek(start_ts) AS INTEGER) AS DATE) AS week_start
  FROM legs
)
SELECT leg_id, week_start, updated_at, updated_by,
       CAST(CAST(updated_at AS DATE) - CAST(week_start + 9 AS DATE) AS INTEGER) AS days_late
FROM w WHERE CAST(updated_at AS DATE) > week_start + 9
"""

LATE_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT ON (change_id) change_id, leg_id, changed_at FROM leg_changes),
w AS (
  SELECT c.change_id, c.leg_id, c.changed_at,
         CAST(CAST(l.start_ts AS DATE) - CAST(dayofweek(l.start_ts) AS INTEGER) AS DATE) AS week_start
  FROM c JOIN legs l ON l.leg_id = c.leg_id
)
SELECT change_id, leg_id, week_start, changed_at,
       CAST(CAST(changed_at AS DATE) - CAST(week_start + 10 AS DATE) AS INTEGER) AS days_late
FROM w WHERE CAST(changed_at AS DATE) >= week_start + 10
"""

ORDERS_WITHOUT_LEGS_SQL = """
SELECT 'order' AS kind, o.order_number AS id, CAST(0 AS BIGINT) AS legs
FROM (SELECT DISTINCT order_number FROM freight_orders) o
WHERE NOT EXISTS (SELECT 1 FROM legs l WHERE l.order_id = o.order_number)
UNION ALL
SELECT 'missing', l.order_id, count(*)
FROM legs l
WHERE l.order_id IS NOT NULL AND l.order_id <> 0
  AND NOT EXISTS (SELECT 1 FROM freight_orders o WHERE o.order_number = l.order_id)
GROUP BY l.order_id
"""

ORDER_ROUTES_SQL = """
SELECT o.order_number, o.bill_to, CAST(COALESCE(o.stop_count, 0) AS INTEGER) AS stop_count,
       cs.city_name || ', ' || cs.state AS shipper_city,
       cd.city_name || ', ' || cd.state AS delivery_city
FROM (SELECT DISTINCT ON (order_number) * FROM freight_orders) o
LEFT JOIN cities cs ON cs.city_id = o.origin_city_id
LEFT JOIN cities cd ON cd.city_id = o.dest_city_id
"""

REFERENCE_CHECK_SQL = """
SELECT leg_id, 'tractor' AS reference, tractor_id AS value FROM legs
WHERE tractor_id NOT IN (SELECT tractor_id FROM tractors)
UNION ALL
SELECT leg_id, 'driver', driver_id FROM legs
WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT driver_id FROM drivers)
UNION ALL
SELECT leg_id, 'order', CAST(order_id AS VARCHAR) FROM legs
WHERE order_id IS NOT NULL AND order_id <> 0
  AND order_id NOT IN (SELECT order_number FROM freight_orders)
UNION ALL
SELECT leg_id, 'start_city', CAST(start_city_id AS VARCHAR) FROM legs
WHERE start_city_id NOT IN (SELECT city_id FROM cities)
UNION ALL
SELECT leg_id, 'end_city', CAST(end_city_id AS VARCHAR) FROM legs
WHERE end_city_id IS NOT NULL AND end_city_id NOT IN (SELECT city_id FROM cities)
"""

CITY_LABEL_ALIASES_SQL = """
SELECT lower(rtrim(city_name) || ', ' || rtrim(state)) AS label_key, count(city_id) AS codes,
       count(DISTINCT city_name || ', ' || state) AS spellings, min(city_id) AS min_city_id
FROM cities WHERE city_name IS NOT NULL AND state IS NOT NULL
GROUP BY 1 HAVING count(city_id) >= 2
"""

CITY_NAMES_IN_MANY_STATES_SQL = """
SELECT lower(rtrim(city_name)) AS name_key, count(DISTINCT lower(rtrim(state))) AS states,
       count(city_id) AS cities
FROM cities WHERE city_name IS NOT NULL AND state IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT lower(rtrim(state))) >= 2
"""

LANE_ASYMMETRY_SQL = """
WITH k AS (
  SELECT lower(rtrim(origin)) AS o, lower(rtrim(destination)) AS d, min(miles) AS miles
  FROM lanes GROUP BY 1, 2
)
SELECT a.o AS origin, a.d AS destination, a.miles AS miles_there, b.miles AS miles_back
FROM k a JOIN k b ON b.o = a.d AND b.d = a.o
WHERE a.o < a.d
  AND greatest(a.miles, b.miles) - least(a.miles, b.miles) > least(a.miles, b.miles) * 0.10
"""

TRACTOR_DAILY_HOURS_SQL = """
WITH l AS (
  SELECT * FROM legs
  WHERE lower(rtrim(status)) = 'cmp' AND end_ts IS NOT NULL AND end_ts > start_ts
),
d AS (
  SELECT l.tractor_id, l.start_ts, l.end_ts, CAST(g.day AS DATE) AS day
  FROM l, LATERAL (SELECT unnest(generate_series(CAST(l.start_ts AS DATE),
                   CAST(l.end_ts - INTERVAL 1 MICROSECOND AS DATE), INTERVAL 1 DAY)) AS day) g
)
SELECT tractor_id, day,
       sum(epoch_us(least(end_ts, CAST(day AS TIMESTAMP) + INTERVAL 1 DAY))
           - epoch_us(greatest(start_ts, CAST(day AS TIMESTAMP)))) / 3.6e9 AS hours,
       count(*) AS legs
FROM d GROUP BY tractor_id, day
"""
