"""The weekly missing-empty-trip audit and the reports built on it.

A run audits one Sunday-to-Saturday week chosen from its date. In scope are
completed legs that start in that week on a tractor of an audited branch.
Each driver's in-scope legs are ordered by start time (then leg id); where a
leg ends in one city and the driver's next leg starts in another, an empty
trip is missing. The order of the next leg is the one to fix.

``annotate`` computes this for one week or for every week at once (each leg
paired only within its own week). A placeholder driver may hold a large share
of a week's legs, so the look-ahead never gives one driver-week to one task:
it is partitioned by driver, week and day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from legaudit.functions.expressions import (
    COMPLETED,
    DEFAULT_BRANCHES,
    PLACEHOLDER,
    default_count,
    format_minute,
    reporting_week,
    week_start_of,
)
from legaudit.operators.enrich import (
    city_labels,
    dedup_orders,
    join_city,
    join_fleet_manager,
    join_lane_miles,
    join_orders,
    join_tractor_branch,
    settled_orders,
)
from legaudit.operators.ordering import number_rows
from legaudit.operators.scope import filter_drivers, filter_period, filter_status
from legaudit.operators.sequence import day_bucket, is_gap, next_in_sequence, prefix_aggregate
from legaudit.schema import DETAIL_COLUMNS, SUMMARY_COLUMNS
from legaudit.session import ensure_checkpoint_dir
from legaudit.sources.tables import FleetTables, load_tables

#: Audit date used when a caller gives none (a Wednesday of the extract's span).
DEFAULT_AS_OF = dt.date(2025, 2, 19)

#: Order columns the detail report shows.
ORDER_COLUMNS = ("bill_to", "stop_count", "ref_number", "origin_city_id", "dest_city_id")

#: The columns of a leg that decide where gaps are and what the summary says of them.
AUDITED_COLUMNS = ["leg_id", "driver_id", "tractor_id", "order_id", "status", "start_ts",
                   "start_city_id", "end_city_id"]

ANNOTATED_COLUMNS = [
    "leg_id", "driver_id", "tractor_id", "branch", "order_number", "start_ts",
    "start_city", "end_city", "next_leg_id", "is_gap", "missing_order",
    "missing_start", "missing_end",
]


def _as_date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def in_scope(tables: FleetTables, legs: DataFrame, orders: DataFrame,
             branches: Iterable[str] = DEFAULT_BRANCHES, status: str = COMPLETED,
             drivers: Iterable[str] | None = None,
             order_columns: Iterable[str] = ORDER_COLUMNS) -> DataFrame:
    """The audited ones of ``legs``, with week, branch, place labels and order columns.

    ``orders`` has one row per order.
    """
    legs = filter_drivers(filter_status(legs, status), drivers)
    legs = join_tractor_branch(legs, tables.tractors, branches)
    legs = legs.withColumn("week_start", week_start_of("start_ts"))
    labels = city_labels(tables.cities)
    legs = join_city(legs, labels, "start_city_id", "start_city")
    legs = join_city(legs, labels, "end_city_id", "end_city")
    return join_orders(legs, orders, order_columns)


def mark_gaps(legs: DataFrame, keys: Sequence[str], split: str = "day",
              carry: Mapping[str, str] | None = None, each: str | None = None) -> DataFrame:
    """Add the next leg of each leg of :func:`in_scope` and the gap markers.

    Legs pair where all ``keys`` are equal. ``carry`` names more columns to take from the
    next leg, ``each`` an array of audits that a leg takes part in, as in
    :func:`next_in_sequence`.
    """
    paired = next_in_sequence(
        legs,
        keys=keys,
        order_by=["start_ts", "leg_id"],
        carry={
            "next_leg_id": "leg_id",
            "next_start_city": "start_city",
            "next_order_number": "order_number",
            "next_order_id": "order_id",
        } | dict(carry or {}),
        bucket="range" if split == "range" else day_bucket("start_ts"),
        each=each,
    )
    gap = F.col("is_gap")
    return (
        paired.withColumn("is_gap", is_gap("end_city", "next_start_city", "next_leg_id"))
        .withColumn("missing_order",
                    F.when(gap, F.col("next_order_number")).otherwise(F.lit(0).cast("long")))
        .withColumn("missing_start", F.when(gap, F.col("end_city")).otherwise(F.lit("")))
        .withColumn("missing_end", F.when(gap, F.col("next_start_city")).otherwise(F.lit("")))
    )


def annotate(
    tables: FleetTables,
    week: tuple[dt.date, dt.date] | None = None,
    branches: Iterable[str] = DEFAULT_BRANCHES,
    status: str = COMPLETED,
    drivers: Iterable[str] | None = None,
    per_week: bool = True,
    split: str | None = None,
    carry: Mapping[str, str] | None = None,
) -> DataFrame:
    """In-scope legs with their labels, next in-scope leg and gap markers.

    ``week`` limits the audit to those days (any span of whole days); ``None``
    audits the whole history. With ``per_week`` legs pair only within their
    own Sunday-to-Saturday week, as each weekly run sees them; without it a
    driver's legs pair across the whole span. ``split`` chooses how each
    driver's sequence is spread over tasks: ``"day"`` buckets (the default) or
    ``"range"``, balanced ranges that also split many legs at one time, at the
    cost of a checkpoint. All leg columns are kept, plus ``week_start``,
    ``branch``, ``start_city``, ``end_city``, the order columns,
    ``next_leg_id``, ``next_order_id``, ``is_gap``, ``missing_order``,
    ``missing_start`` and ``missing_end``; ``carry`` adds more columns of the next leg.
    """
    legs, orders = tables.legs, tables.freight_orders
    if week is None:
        orders = settled_orders(orders, ORDER_COLUMNS)
    else:
        legs = filter_period(legs, week[0], week[1])
        # A run needs only the orders its legs carry: narrowing the order table
        # by the (few) order ids of the period's legs keeps a daily run from
        # deduplicating and shuffling the whole order history.
        scoped = join_tractor_branch(filter_drivers(filter_status(legs, status), drivers),
                                     tables.tractors, branches)
        ids = scoped.select(F.col("order_id").alias("_oid")).where(F.col("_oid").isNotNull())
        orders = dedup_orders(
            orders.join(ids.distinct(), orders["order_number"] == F.col("_oid"), "left_semi"))
    legs = in_scope(tables, legs, orders, branches, status, drivers)
    return mark_gaps(legs, ["driver_id", "week_start"] if per_week else ["driver_id"],
                     split or "day", carry)


def saved_period(tables: FleetTables, week: tuple[dt.date, dt.date]) -> FleetTables:
    """The tables with the legs of ``week`` and these legs' orders, each read once and saved.

    Whatever is computed from them agrees, also if the sources change meanwhile.
    """
    ensure_checkpoint_dir(tables.legs.sparkSession)
    legs = filter_period(tables.legs, *week).checkpoint()
    ids = legs.select(F.col("order_id").alias("order_number")).distinct()
    orders = dedup_orders(tables.freight_orders.join(ids, "order_number", "left_semi")).checkpoint()
    return tables.replace(legs=legs, freight_orders=orders)


def actionable(missing_order: str = "missing_order") -> Column:
    """A gap whose next order is known and not 0: the only kind the summary lists."""
    c = F.col(missing_order)
    return c.isNotNull() & (c != 0)


def annotate_week(tables: FleetTables, as_of: dt.date | str = DEFAULT_AS_OF,
                  **scope) -> DataFrame:
    """:func:`annotate` for the week a run on ``as_of`` audits."""
    return annotate(tables, reporting_week(_as_date(as_of)), **scope)


def summary_rows(annotated: DataFrame, tables: FleetTables) -> DataFrame:
    """The actionable gaps with manager, start text and lane miles, not yet numbered."""
    rows = annotated.where(actionable())
    rows = join_fleet_manager(rows, tables.drivers)
    rows = join_lane_miles(rows, tables.lanes, "missing_start", "missing_end")
    return rows.withColumn("start_date", format_minute("start_ts"))


def unnumbered(rows: DataFrame) -> DataFrame:
    """Only what a numbered summary shows or sorts by.

    Numbering saves its rows, so any other column would be carried through every step before it.
    """
    return rows.select("week_start", "start_ts", *[name for name in SUMMARY_COLUMNS if name != "row_no"])


def numbered_summary(rows: DataFrame) -> DataFrame:
    """The summary's columns of :func:`summary_rows`, numbered in report order."""
    rows = number_rows(unnumbered(rows), ["branch", "driver_id", "start_ts", "leg_id"])
    return rows.select(*SUMMARY_COLUMNS)


def summary_report(annotated: DataFrame, tables: FleetTables) -> DataFrame:
    """One numbered row per actionable gap with manager and lane miles, in report order."""
    return numbered_summary(summary_rows(annotated, tables))


def both_reports(annotated: DataFrame, tables: FleetTables) -> tuple[DataFrame, DataFrame]:
    """The summary and the detail report from one saved read of every input table."""
    ensure_checkpoint_dir(annotated.sparkSession)
    rows = join_fleet_manager(join_order_cities(annotated, tables), tables.drivers)
    rows = join_lane_miles(rows, tables.lanes, "missing_start", "missing_end").checkpoint()
    summary = rows.where(actionable()).withColumn("start_date", format_minute("start_ts"))
    return numbered_summary(summary), detail_columns(detail_rows(rows))


def flagged(annotated: DataFrame) -> DataFrame:
    """Each order that needs an added empty segment, once, with its gap count."""
    return (annotated.where(actionable())
            .groupBy(F.col("missing_order").alias("order_number"))
            .agg(F.count(F.lit(1)).alias("gaps")))


def detail_rows(annotated: DataFrame) -> DataFrame:
    """Gap legs and every in-scope leg of a flagged order, each once."""
    flags = (annotated.where(actionable())
             .select(F.col("missing_order").alias("_flag")).distinct())
    rows = annotated.join(flags, annotated["order_number"] == flags["_flag"], "left")
    return rows.where(actionable() | F.col("_flag").isNotNull()).drop("_flag")


def detail_report(annotated: DataFrame, tables: FleetTables) -> DataFrame:
    """The 29-column detail report of gap legs and legs of flagged orders."""
    rows = join_order_cities(detail_rows(annotated), tables)
    return detail_columns(join_fleet_manager(rows, tables.drivers))


def join_order_cities(rows: DataFrame, tables: FleetTables) -> DataFrame:
    """Add the labels of the order's origin and destination."""
    labels = city_labels(tables.cities)
    rows = join_city(rows, labels, "origin_city_id", "shipper_city")
    return join_city(rows, labels, "dest_city_id", "delivery_city")


def detail_columns(rows: DataFrame) -> DataFrame:
    """The detail report's columns, with times as text."""
    rows = (rows.withColumn("stop_count", default_count("stop_count"))
            .withColumn("start_date", format_minute("start_ts"))
            .withColumn("pickup_date", format_minute("pickup_ts"))
            .withColumn("delivery_date", format_minute("delivery_ts"))
            .withColumn("end_date", format_minute("end_ts")))
    return rows.select(*DETAIL_COLUMNS)


# Registered queries: each takes a session and the folder holding the extracts.


def annotated_legs(spark: SparkSession, location: str,
                   as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Every in-scope leg of the audited week with labels, next leg and gap markers."""
    return annotate_week(load_tables(spark, location), as_of).select(*ANNOTATED_COLUMNS)


def weekly_gap_summary(spark: SparkSession, location: str,
                       as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The flagship weekly report: one numbered row per actionable missing trip."""
    tables = load_tables(spark, location)
    return summary_report(annotate_week(tables, as_of), tables)


def weekly_gap_summary_many_weeks(spark: SparkSession, location: str,
                                  start_date: dt.date | str = "2025-01-05",
                                  end_date: dt.date | str = "2025-03-29") -> DataFrame:
    """The summary over a span of days, both included, with legs paired across week ends."""
    tables = load_tables(spark, location)
    start, end = (d if isinstance(d, dt.date) else dt.date.fromisoformat(d)
                  for d in (start_date, end_date))
    return summary_report(annotate(tables, (start, end), per_week=False), tables)


def weekly_gap_detail(spark: SparkSession, location: str,
                      as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The weekly detail report with the full 29 columns."""
    tables = load_tables(spark, location)
    return detail_report(annotate_week(tables, as_of), tables)


def flagged_orders(spark: SparkSession, location: str,
                   as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Orders that need an added empty segment in the audited week."""
    return flagged(annotate_week(load_tables(spark, location), as_of))


def hidden_gaps(spark: SparkSession, location: str,
                as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Gaps the summary never lists because the next leg has no usable order.

    ``reason`` is ``no_order`` when the next leg's order id is NULL or 0, else
    ``unknown_order`` (the id names no order).
    """
    annotated = annotate_week(load_tables(spark, location), as_of)
    nxt = F.col("next_order_id")
    return (annotated.where(F.col("is_gap") & ~F.coalesce(actionable(), F.lit(False)))
            .select("leg_id", "driver_id", "next_leg_id",
                    F.when(nxt.isNull() | (nxt == 0), F.lit("no_order"))
                    .otherwise(F.lit("unknown_order")).alias("reason"),
                    "missing_start", "missing_end"))


def continuous_runs(spark: SparkSession, location: str,
                    as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Each driver's unbroken chains of in-scope legs between missing trips."""
    annotated = (annotate_week(load_tables(spark, location), as_of)
                 .where(F.col("driver_id").isNotNull())
                 .withColumn("_gap", F.col("is_gap").cast("long")))
    runs = prefix_aggregate(annotated, ["driver_id", "week_start"], ["start_ts", "leg_id"],
                            "_gap", "run_no", how="sum", inclusive=False,
                            bucket=day_bucket("start_ts"))
    first = F.min(F.struct("start_ts", "leg_id"))
    last = F.max(F.struct("start_ts", "leg_id", "is_gap"))
    return (runs.groupBy("driver_id", "week_start", "run_no")
            .agg(first.alias("_first"), last.alias("_last"),
                 F.count(F.lit(1)).alias("legs"))
            .select("driver_id",
                    F.col("_first.leg_id").alias("first_leg_id"),
                    F.col("_last.leg_id").alias("last_leg_id"),
                    "legs",
                    F.col("_last.is_gap").alias("ends_in_gap")))


def filter_made_gaps(spark: SparkSession, location: str,
                     as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Reported gaps whose two legs had other legs of the driver in between.

    Those legs were left out by status or branch; the gap may not be real.
    Counted by ranking each leg among all of its driver's legs: the legs in
    between are the difference of the two ranks, less one.
    """
    tables = load_tables(spark, location)
    week = reporting_week(_as_date(as_of))
    gaps = annotate(tables, week).where(F.col("is_gap"))
    # Rank every leg of the week's drivers among all their legs, any status.
    everything = filter_period(tables.legs, week[0], week[1]).where(
        F.col("driver_id").isNotNull())
    pos = everything.select(
        "leg_id",
        F.row_number().over(
            Window.partitionBy("driver_id", F.to_date("start_ts"))
            .orderBy("start_ts", "leg_id")).alias("_day_pos"),
        F.to_date("start_ts").alias("_day"), "driver_id")
    day_counts = everything.groupBy("driver_id", F.to_date("start_ts").alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"))
    before = day_counts.withColumn(
        "_before",
        F.coalesce(F.sum("_n").over(
            Window.partitionBy("driver_id").orderBy("_day")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ranks = (pos.join(before.select("driver_id", "_day", "_before"), ["driver_id", "_day"])
             .select("leg_id", (F.col("_before") + F.col("_day_pos")).alias("_rank")))
    a = ranks.select(F.col("leg_id").alias("_a"), F.col("_rank").alias("_ra"))
    b = ranks.select(F.col("leg_id").alias("_b"), F.col("_rank").alias("_rb"))
    out = (gaps.select("leg_id", "next_leg_id")
           .join(a, F.col("leg_id") == F.col("_a"))
           .join(b, F.col("next_leg_id") == F.col("_b"))
           .select("leg_id", "next_leg_id",
                   (F.col("_rb") - F.col("_ra") - 1).cast("long").alias("between_legs")))
    return out.where(F.col("between_legs") >= 1)


def top_drivers(tables: FleetTables, as_of: dt.date | str, count: int = 3) -> list[str]:
    """The ``count`` drivers (placeholder excluded) with most in-scope legs that week."""
    ranked = (annotate_week(tables, as_of)
              .where(F.col("driver_id").isNotNull() & (F.col("driver_id") != PLACEHOLDER))
              .groupBy("driver_id").agg(F.count(F.lit(1)).alias("legs"))
              .orderBy(F.desc("legs"), F.asc("driver_id")).limit(count))
    return [r["driver_id"] for r in ranked.collect()]


def driver_gap_check(spark: SparkSession, location: str,
                     as_of: dt.date | str = DEFAULT_AS_OF,
                     drivers: Sequence[str] | None = None) -> DataFrame:
    """Summary rows for a chosen list of drivers, as dispatchers check after a fix.

    Scope narrows to the listed drivers before next legs are found. Without a
    list, the three busiest real drivers of the week are checked.
    """
    tables = load_tables(spark, location)
    if drivers is None:
        drivers = top_drivers(tables, as_of)
    annotated = annotate_week(tables, as_of, drivers=list(drivers))
    return summary_report(annotated, tables).select(
        "leg_id", "branch", "driver_id", "order_number", "missing_order", "missing_start",
        "missing_end", "miles")


def weekly_gap_detail_sorted(spark: SparkSession, location: str,
                             as_of: dt.date | str = DEFAULT_AS_OF,
                             drivers: Sequence[str] | None = None) -> DataFrame:
    """The detail report in driver and start-time order, optionally for some drivers."""
    tables = load_tables(spark, location)
    rows = detail_rows(annotate_week(tables, as_of))
    if drivers is not None:
        rows = rows.where(F.col("driver_id").isin(list(drivers)))
    rows = rows.withColumn("start_date", format_minute("start_ts"))
    rows = number_rows(rows, [F.col("driver_id").asc_nulls_last(), "start_ts", "leg_id"])
    return rows.select("row_no", "leg_id", "driver_id", "start_date", "missing_order",
                       "missing_start", "missing_end")


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what the queries above return for the default audit date. The look-
# ahead is written as one global window with a same-driver, same-week check,
# independently of the partitioned plan above.


def annotated_sql(first: str | None, last: str | None) -> str:
    """Common table expressions ending in ``annotated``; one week or all weeks."""
    period = (f"AND CAST(l.start_ts AS DATE) BETWEEN DATE '{first}' AND DATE '{last}'"
              if first else "")
    branches = ", ".join(f"'{b}'" for b in DEFAULT_BRANCHES)
    return f"""
WITH orders_once AS (
  SELECT DISTINCT ON (order_number) * FROM freight_orders ORDER BY order_number
),
scope AS (
  SELECT l.*, t.branch,
         CAST(l.start_ts AS DATE) - CAST(dayofweek(l.start_ts) AS INTEGER) AS week_start,
         cs.city_name || ', ' || cs.state AS start_city,
         ce.city_name || ', ' || ce.state AS end_city,
         o.order_number, o.bill_to, o.stop_count, o.ref_number,
         o.origin_city_id, o.dest_city_id
  FROM legs l
  JOIN tractors t ON t.tractor_id = l.tractor_id
  LEFT JOIN cities cs ON cs.city_id = l.start_city_id
  LEFT JOIN cities ce ON ce.city_id = l.end_city_id
  LEFT JOIN orders_once o ON o.order_number = l.order_id
  WHERE t.branch IN ({branches})
    AND lower(rtrim(l.status)) = 'cmp'
    {period}
),
seq AS (
  SELECT *,
    LEAD(driver_id) OVER w AS n_driver, LEAD(week_start) OVER w AS n_week,
    LEAD(leg_id) OVER w AS n_leg, LEAD(start_city) OVER w AS n_start,
    LEAD(order_number) OVER w AS n_order, LEAD(order_id) OVER w AS n_order_id
  FROM scope
  WINDOW w AS (ORDER BY driver_id NULLS LAST, week_start, start_ts, leg_id)
),
paired AS (
  SELECT *,
    CASE WHEN driver_id IS NOT NULL AND n_driver = driver_id AND n_week = week_start
         THEN TRUE ELSE FALSE END AS has_next
  FROM seq
),
annotated AS (
  SELECT *,
    CASE WHEN has_next THEN n_leg END AS next_leg_id,
    CASE WHEN has_next THEN n_order_id END AS next_order_id,
    COALESCE(has_next AND lower(rtrim(end_city)) <> lower(rtrim(n_start)), FALSE) AS is_gap
  FROM paired
),
marked AS (
  SELECT *,
    CASE WHEN is_gap THEN n_order ELSE 0 END AS missing_order,
    CASE WHEN is_gap THEN end_city ELSE '' END AS missing_start,
    CASE WHEN is_gap THEN n_start ELSE '' END AS missing_end
  FROM annotated
),
lane_keys AS (
  SELECT lower(rtrim(origin)) AS lo, lower(rtrim(destination)) AS ld, min(miles) AS miles
  FROM lanes GROUP BY 1, 2
)
"""


_WEEK = tuple(d.isoformat() for d in reporting_week(DEFAULT_AS_OF))

ANNOTATED_LEGS_SQL = annotated_sql(*_WEEK) + """
SELECT leg_id, driver_id, tractor_id, branch, order_number, start_ts, start_city, end_city,
       next_leg_id, is_gap, missing_order, missing_start, missing_end
FROM marked
"""

_SUMMARY_ROWS_SQL = """
SELECT m.branch, d.fleet_manager, m.tractor_id, m.driver_id, m.order_number, m.missing_order,
       strftime(m.start_ts, '%m/%d/%Y %H:%M') AS start_date, m.missing_start, m.missing_end,
       k.miles, m.leg_id, m.start_ts
FROM marked m
LEFT JOIN drivers d ON d.driver_id = m.driver_id
LEFT JOIN lane_keys k ON k.lo = lower(rtrim(m.missing_start)) AND k.ld = lower(rtrim(m.missing_end))
WHERE m.missing_order IS NOT NULL AND m.missing_order <> 0
"""

WEEKLY_GAP_SUMMARY_SQL = annotated_sql(*_WEEK) + f"""
SELECT CAST(row_number() OVER (ORDER BY branch, driver_id, start_ts, leg_id) AS INTEGER) AS row_no,
       branch, fleet_manager, tractor_id, driver_id, order_number, missing_order, start_date,
       missing_start, missing_end, miles, leg_id
FROM ({_SUMMARY_ROWS_SQL}) s
"""

_DETAIL_ROWS_SQL = """
SELECT * FROM marked
WHERE (missing_order IS NOT NULL AND missing_order <> 0)
   OR order_number IN (SELECT missing_order FROM marked
                       WHERE missing_order IS NOT NULL AND missing_order <> 0)
"""

WEEKLY_GAP_DETAIL_SQL = annotated_sql(*_WEEK) + f"""
SELECT r.branch, r.tractor_id, r.driver_id, r.trailer_id, r.bill_to, r.order_number, r.leg_id,
       r.move_id, CAST(COALESCE(r.stop_count, 0) AS INTEGER) AS stop_count,
       strftime(r.start_ts, '%m/%d/%Y %H:%M') AS start_date, r.start_location, r.start_city,
       strftime(r.pickup_ts, '%m/%d/%Y %H:%M') AS pickup_date, r.shipper,
       cs.city_name || ', ' || cs.state AS shipper_city,
       strftime(r.delivery_ts, '%m/%d/%Y %H:%M') AS delivery_date, r.consignee,
       cd.city_name || ', ' || cd.state AS delivery_city,
       strftime(r.end_ts, '%m/%d/%Y %H:%M') AS end_date, r.end_location, r.end_city,
       r.leg_miles, r.ref_number, r.updated_by, r.updated_at, d.fleet_manager,
       r.missing_order, r.missing_start, r.missing_end
FROM ({_DETAIL_ROWS_SQL}) r
LEFT JOIN cities cs ON cs.city_id = r.origin_city_id
LEFT JOIN cities cd ON cd.city_id = r.dest_city_id
LEFT JOIN drivers d ON d.driver_id = r.driver_id
"""

FLAGGED_ORDERS_SQL = annotated_sql(*_WEEK) + """
SELECT missing_order AS order_number, count(*) AS gaps
FROM marked WHERE missing_order IS NOT NULL AND missing_order <> 0
GROUP BY missing_order
"""

HIDDEN_GAPS_SQL = annotated_sql(*_WEEK) + """
SELECT leg_id, driver_id, next_leg_id,
       CASE WHEN next_order_id IS NULL OR next_order_id = 0 THEN 'no_order'
            ELSE 'unknown_order' END AS reason,
       missing_start, missing_end
FROM marked
WHERE is_gap AND (missing_order IS NULL OR missing_order = 0)
"""

CONTINUOUS_RUNS_SQL = annotated_sql(*_WEEK) + """
, numbered AS (
  SELECT *, COALESCE(SUM(CASE WHEN is_gap THEN 1 ELSE 0 END) OVER (
      PARTITION BY driver_id ORDER BY start_ts, leg_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run_no
  FROM marked WHERE driver_id IS NOT NULL
)
SELECT driver_id, arg_min(leg_id, (start_ts, leg_id)) AS first_leg_id,
       arg_max(leg_id, (start_ts, leg_id)) AS last_leg_id, count(*) AS legs,
       arg_max(is_gap, (start_ts, leg_id)) AS ends_in_gap
FROM numbered GROUP BY driver_id, run_no
"""

FILTER_MADE_GAPS_SQL = annotated_sql(*_WEEK) + """
SELECT g.leg_id, g.next_leg_id, count(*) AS between_legs
FROM marked g
JOIN marked n ON n.leg_id = g.next_leg_id
JOIN legs x ON x.driver_id = g.driver_id
  AND (x.start_ts, x.leg_id) > (g.start_ts, g.leg_id)
  AND (x.start_ts, x.leg_id) < (n.start_ts, n.leg_id)
WHERE g.is_gap
GROUP BY g.leg_id, g.next_leg_id
"""

WEEKLY_GAP_DETAIL_SORTED_SQL = annotated_sql(*_WEEK) + f"""
SELECT CAST(row_number() OVER (ORDER BY driver_id NULLS LAST, start_ts, leg_id) AS INTEGER)
         AS row_no,
       leg_id, driver_id, strftime(start_ts, '%m/%d/%Y %H:%M') AS start_date,
       missing_order, missing_start, missing_end
FROM ({_DETAIL_ROWS_SQL}) r
"""
