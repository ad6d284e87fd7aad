"""Audits over the whole history: every week at once, each week on its own.

"Weekly gaps" are the gap markers every weekly run would have produced: the
audit of each Sunday-to-Saturday week, with legs paired only inside their own
week. One pass computes all weeks together (the look-ahead is partitioned by
driver, week and day), and the reports below aggregate it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from legaudit.functions.expressions import match_key
from legaudit.operators.enrich import dedup_orders, join_lane_miles, lane_lookup
from legaudit.operators.sketches import frequent_items
from legaudit.plans.weekly import actionable, annotate, annotated_sql
from legaudit.sources.tables import FleetTables, load_tables

#: Share of drivers the quick gap-rate indicator looks at.
SAMPLE_FRACTION = 0.10

#: Seed of the driver sample; a driver is in or out for every week alike.
SAMPLE_SEED = 20250105

#: The placeholder for legs without a real driver; no other driver resembles it.
PLACEHOLDER_DRIVER = "UNKNOWN"


def weekly_gaps(tables: FleetTables) -> DataFrame:
    """In-scope legs of every week with that week's gap markers."""
    return annotate(tables, None)


def _flag(c: Column) -> Column:
    return F.sum(F.when(c, 1).otherwise(0)).cast("long")


def _pair_keys(df: DataFrame) -> DataFrame:
    return (df.withColumn("origin", match_key("missing_start"))
            .withColumn("destination", match_key("missing_end")))


def weekly_gaps_by_branch(spark: SparkSession, location: str) -> DataFrame:
    """In-scope legs, gaps and actionable gaps per week and tractor branch."""
    marked = weekly_gaps(load_tables(spark, location))
    return (marked.groupBy("week_start", "branch")
            .agg(F.count(F.lit(1)).alias("in_scope"),
                 _flag(F.col("is_gap")).alias("gaps"),
                 _flag(F.coalesce(actionable(), F.lit(False))).alias("actionable")))


def driver_weekly_gap_miles(spark: SparkSession, location: str) -> DataFrame:
    """Actionable missing trips per driver and week with their lane miles."""
    tables = load_tables(spark, location)
    rows = (weekly_gaps(tables).where(actionable() & F.col("driver_id").isNotNull())
            .select("week_start", "driver_id", "missing_start", "missing_end"))
    rows = join_lane_miles(rows, tables.lanes, "missing_start", "missing_end")
    return (rows.groupBy("week_start", "driver_id")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.coalesce(F.sum("miles"), F.lit(0)).cast("long").alias("miles"),
                 _flag(F.col("miles").isNull()).alias("unpriced")))


def fleet_manager_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """Legs in scope and gaps found per fleet manager over the whole history."""
    tables = load_tables(spark, location)
    rows = weekly_gaps(tables).select("driver_id", "is_gap")
    managers = tables.drivers.select("driver_id", "fleet_manager")
    rows = rows.join(managers, "driver_id", "left")
    return (rows.groupBy("fleet_manager")
            .agg(F.countDistinct("driver_id").alias("drivers"),
                 F.count(F.lit(1)).alias("legs"),
                 _flag(F.col("is_gap")).alias("gaps"))
            .withColumn("gap_rate", F.col("gaps") / F.col("legs")))


def unpriced_gap_lanes(spark: SparkSession, location: str) -> DataFrame:
    """City pairs of missing trips with no lane distance, to complete the lane table."""
    tables = load_tables(spark, location)
    gaps = _pair_keys(weekly_gaps(tables).where(F.col("is_gap")))
    known = lane_lookup(tables.lanes)
    missing = gaps.join(known, (gaps["origin"] == known["lane_origin"])
                        & (gaps["destination"] == known["lane_destination"]), "left_anti")
    return (missing.groupBy("origin", "destination")
            .agg(F.count(F.lit(1)).alias("gaps"), F.min("week_start").alias("first_week")))


def gap_pair_counts(tables: FleetTables) -> DataFrame:
    """Gaps per city pair (match forms) over every week."""
    gaps = _pair_keys(weekly_gaps(tables).where(F.col("is_gap")))
    return gaps.groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("gaps"))


def top_gap_lanes(spark: SparkSession, location: str, top: int = 20) -> DataFrame:
    """The city pairs with most missing trips, ranked, with their lane miles."""
    tables = load_tables(spark, location)
    counts = gap_pair_counts(tables)
    best = counts.orderBy(F.desc("gaps"), "origin", "destination").limit(top)
    # At most ``top`` rows remain, so ranking them in one window is bounded.
    ranked = best.withColumn(
        "rank", F.row_number().over(
            Window.orderBy(F.desc("gaps"), "origin", "destination")).cast("int"))
    lanes = lane_lookup(tables.lanes)
    out = ranked.join(lanes, (ranked["origin"] == lanes["lane_origin"])
                      & (ranked["destination"] == lanes["lane_destination"]), "left")
    return out.select("rank", "origin", "destination", "gaps",
                      F.col("lane_miles").alias("miles"))


def approx_frequent_gap_pairs(spark: SparkSession, location: str,
                              support: float = 0.01, error: float = 0.0025) -> DataFrame:
    """City pairs holding more than 1% of all gaps, from bounded-size sketches.

    Estimates are at most ``error * N`` over the truth; with the defaults
    every pair above N/100 is listed and none below N/200.
    """
    gaps = _pair_keys(weekly_gaps(load_tables(spark, location)).where(F.col("is_gap")))
    found = frequent_items(gaps.select("origin", "destination"),
                           ["origin", "destination"], support, error)
    return found.select("origin", "destination", F.col("est").alias("est_gaps"))


def driver_in_sample(driver: str = "driver_id", fraction: float = SAMPLE_FRACTION,
                     seed: int = SAMPLE_SEED):
    """True for drivers in a seeded random sample; each has the same chance."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(driver)), F.lit(1_000_000))
    return F.col(driver).isNotNull() & (bucket < F.lit(int(fraction * 1_000_000)))


def sampled_gap_rate(spark: SparkSession, location: str,
                     fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Share of in-scope legs followed by a missing trip, estimated from a driver sample.

    ``fraction`` of the drivers are drawn at random, each with the same chance, and stand for
    the drivers not drawn. The placeholder driver is always kept and stands for itself. The
    sample is drawn before the audit, so only sampled drivers' legs are paired.
    ``sampled_legs`` and ``sampled_gaps`` count the sample.
    """
    tables = load_tables(spark, location)
    placeholder = F.col("driver_id") == PLACEHOLDER_DRIVER
    legs = tables.legs.where(placeholder | driver_in_sample(fraction=fraction, seed=seed))
    weight = F.when(placeholder, F.lit(1.0)).otherwise(F.lit(1.0 / fraction))
    gap = F.col("is_gap").cast("double")
    return (weekly_gaps(tables.replace(legs=legs)).groupBy("week_start")
            .agg(F.count(F.lit(1)).alias("sampled_legs"),
                 _flag(F.col("is_gap")).alias("sampled_gaps"),
                 (F.sum(weight * gap) / F.sum(weight)).alias("gap_rate")))


def bill_to_gap_exposure(spark: SparkSession, location: str) -> DataFrame:
    """Actionable missing trips and distinct orders per billed customer."""
    tables = load_tables(spark, location)
    gaps = weekly_gaps(tables).where(actionable()).select("missing_order")
    orders = dedup_orders(tables.freight_orders).select("order_number", "bill_to")
    rows = gaps.join(orders, gaps["missing_order"] == orders["order_number"])
    return (rows.groupBy("bill_to")
            .agg(F.count(F.lit(1)).alias("gaps"),
                 F.countDistinct("missing_order").alias("orders")))


def deadhead_share_by_branch(spark: SparkSession, location: str) -> DataFrame:
    """Deadhead (missing-trip lane) miles against loaded miles per week and branch."""
    tables = load_tables(spark, location)
    marked = weekly_gaps(tables).select(
        "week_start", "branch", "leg_miles", "missing_order", "missing_start", "missing_end")
    priced = join_lane_miles(marked, tables.lanes, "missing_start", "missing_end", "lane")
    deadhead = F.when(actionable(), F.col("lane"))
    out = (priced.groupBy("week_start", "branch")
           .agg(F.coalesce(F.sum("leg_miles"), F.lit(0)).cast("long").alias("loaded_miles"),
                F.coalesce(F.sum(deadhead), F.lit(0)).cast("long").alias("deadhead_miles")))
    total = F.col("loaded_miles") + F.col("deadhead_miles")
    return out.withColumn(
        "deadhead_share",
        F.when(total != 0, F.col("deadhead_miles") / total).cast("double"))


def cross_week_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Gaps between a driver's last in-scope leg of a week and first of the next.

    No weekly report shows these. Each driver-week is reduced to its first and
    last leg by aggregation (partial per task, so a busy driver costs one row
    per task), then each week's last leg meets the next week's first.
    """
    tables = load_tables(spark, location)
    marked = weekly_gaps(tables).where(F.col("driver_id").isNotNull())
    ends = (marked.groupBy("driver_id", "week_start")
            .agg(F.max(F.struct("start_ts", "leg_id", "end_city")).alias("_last"),
                 F.min(F.struct("start_ts", "leg_id", "start_city")).alias("_first")))
    last = ends.select("driver_id", "week_start", "_last")
    first = ends.select("driver_id", F.date_sub("week_start", 7).alias("week_start"), "_first")
    pairs = last.join(first, ["driver_id", "week_start"])
    return (pairs.where(F.col("_last.end_city").isNotNull()
                        & F.col("_first.start_city").isNotNull()
                        & (match_key("_last.end_city") != match_key("_first.start_city")))
            .select(F.col("_last.leg_id").alias("leg_id"),
                    F.col("_first.leg_id").alias("next_leg_id"), "driver_id",
                    F.col("_last.end_city").alias("from_city"),
                    F.col("_first.start_city").alias("to_city")))


_ALL = annotated_sql(None, None)

WEEKLY_GAPS_BY_BRANCH_SQL = _ALL + """
SELECT week_start, branch, count(*) AS in_scope,
       CAST(sum(CASE WHEN is_gap THEN 1 ELSE 0 END) AS BIGINT) AS gaps,
       CAST(sum(CASE WHEN missing_order IS NOT NULL AND missing_order <> 0 THEN 1 ELSE 0 END)
            AS BIGINT) AS actionable
FROM marked GROUP BY week_start, branch
"""

DRIVER_WEEKLY_GAP_MILES_SQL = _ALL + """
SELECT m.week_start, m.driver_id, count(*) AS trips,
       CAST(COALESCE(sum(k.miles), 0) AS BIGINT) AS miles,
       CAST(sum(CASE WHEN k.miles IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unpriced
FROM marked m
LEFT JOIN lane_keys k ON k.lo = lower(rtrim(m.missing_start)) AND k.ld = lower(rtrim(m.missing_end))
WHERE m.missing_order IS NOT NULL AND m.missing_order <> 0 AND m.driver_id IS NOT NULL
GROUP BY m.week_start, m.driver_id
"""

FLEET_MANAGER_SCORECARD_SQL = _ALL + """
SELECT d.fleet_manager, count(DISTINCT m.driver_id) AS drivers, count(*) AS legs,
       CAST(sum(CASE WHEN m.is_gap THEN 1 ELSE 0 END) AS BIGINT) AS gaps,
       sum(CASE WHEN m.is_gap THEN 1 ELSE 0 END) / count(*) AS gap_rate
FROM marked m LEFT JOIN drivers d ON d.driver_id = m.driver_id
GROUP BY d.fleet_manager
"""

UNPRICED_GAP_LANES_SQL = _ALL + """
SELECT lower(rtrim(m.missing_start)) AS origin, lower(rtrim(m.missing_end)) AS destination,
       count(*) AS gaps, min(m.week_start) AS first_week
FROM marked m
LEFT JOIN lane_keys k ON k.lo = lower(rtrim(m.missing_start)) AND k.ld = lower(rtrim(m.missing_end))
WHERE m.is_gap AND k.lo IS NULL
GROUP BY 1, 2
"""

TOP_GAP_LANES_SQL = _ALL + """
, counted AS (
  SELECT lower(rtrim(missing_start)) AS origin, lower(rtrim(missing_end)) AS destination,
         count(*) AS gaps
  FROM marked WHERE is_gap GROUP BY 1, 2
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY gaps DESC, origin, destination) AS INTEGER) AS rank,
         origin, destination, gaps
  FROM counted
)
SELECT r.rank, r.origin, r.destination, r.gaps, k.miles
FROM ranked r LEFT JOIN lane_keys k ON k.lo = r.origin AND k.ld = r.destination
WHERE r.rank <= 20
"""

BILL_TO_GAP_EXPOSURE_SQL = _ALL + """
SELECT o.bill_to, count(*) AS gaps, count(DISTINCT m.missing_order) AS orders
FROM marked m JOIN orders_once o ON o.order_number = m.missing_order
WHERE m.missing_order IS NOT NULL AND m.missing_order <> 0
GROUP BY o.bill_to
"""

DEADHEAD_SHARE_BY_BRANCH_SQL = _ALL + """
, sums AS (
  SELECT m.week_start, m.branch,
         CAST(COALESCE(sum(m.leg_miles), 0) AS BIGINT) AS loaded_miles,
         CAST(COALESCE(sum(CASE WHEN m.missing_order IS NOT NULL AND m.missing_order <> 0
                                THEN k.miles END), 0) AS BIGINT) AS deadhead_miles
  FROM marked m
  LEFT JOIN lane_keys k ON k.lo = lower(rtrim(m.missing_start))
                       AND k.ld = lower(rtrim(m.missing_end))
  GROUP BY m.week_start, m.branch
)
SELECT week_start, branch, loaded_miles, deadhead_miles,
       CASE WHEN loaded_miles + deadhead_miles <> 0
            THEN deadhead_miles / (loaded_miles + deadhead_miles) END AS deadhead_share
FROM sums
"""

CROSS_WEEK_GAPS_SQL = _ALL + """
, ends AS (
  SELECT driver_id, week_start,
         arg_max(leg_id, (start_ts, leg_id)) AS last_leg, arg_max_null(end_city, (start_ts, leg_id)) AS last_end,
         arg_min(leg_id, (start_ts, leg_id)) AS first_leg, arg_min_null(start_city, (start_ts, leg_id)) AS first_start
  FROM marked WHERE driver_id IS NOT NULL GROUP BY driver_id, week_start
)
SELECT a.last_leg AS leg_id, b.first_leg AS next_leg_id, a.driver_id,
       a.last_end AS from_city, b.first_start AS to_city
FROM ends a JOIN ends b ON b.driver_id = a.driver_id AND b.week_start = a.week_start + 7
WHERE a.last_end IS NOT NULL AND b.first_start IS NOT NULL
  AND lower(rtrim(a.last_end)) <> lower(rtrim(b.first_start))
"""
