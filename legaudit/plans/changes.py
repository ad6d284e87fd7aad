"""Cleaning the extracts and bringing legs up to date with the change feed.

Jobs here save their tables (deduplicated orders, merged legs, quarantines)
and return what they saved, read back, so a caller sees what was committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legaudit.functions.expressions import reporting_week
from legaudit.operators.changes import (
    OPS,
    applicable,
    apply_summary,
    change_summary,
    check_legs,
    extract_differences,
    merge_changes,
    quarantine_changes,
)
from legaudit.operators.scope import filter_period
from legaudit.plans.weekly import (
    DEFAULT_AS_OF,
    actionable,
    annotate_week,
    summary_report,
)
from legaudit.schema import FREIGHT_ORDERS, TABLES
from legaudit.sources.report_io import output_path, read_table, write_table
from legaudit.sources.tables import FleetTables, load_tables


def _as_date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def load_fleet_tables(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Read the seven extracts with declared types, save them typed, profile them.

    Each saved table is also registered as a temporary view under its own name,
    so later SQL in the session reads the typed copy. Returns per table its row
    count (repeats included) and the number of distinct non-NULL values of its
    first column, from the saved copies.
    """
    root = output_path(spark, "typed", output, location)
    tables = load_tables(spark, location)
    parts = []
    for name, df in tables.items():
        write_table(df, f"{root}/{name}")
        saved = read_table(spark, f"{root}/{name}", TABLES[name])
        saved.createOrReplaceTempView(name)
        key = TABLES[name].fields[0].name
        parts.append(saved.agg(F.lit(name).alias("table_name"),
                               F.count(F.lit(1)).alias("rows"),
                               F.countDistinct(key).alias("distinct_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dedup_freight_orders(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Save the order extract with one row per order and how many copies it had."""
    orders = load_tables(spark, location).freight_orders
    others = [f.name for f in FREIGHT_ORDERS.fields if f.name != "order_number"]
    deduped = (orders.groupBy("order_number")
               .agg(*[F.first(c, ignorenulls=False).alias(c) for c in others],
                    F.count(F.lit(1)).cast("int").alias("copies")))
    path = output_path(spark, "freight_orders_dedup", output, location)
    write_table(deduped, path)
    return read_table(spark, path)


def dedup_leg_changes(spark: SparkSession, location: str) -> DataFrame:
    """The change feed with one row per change and its number of deliveries."""
    changes = load_tables(spark, location).leg_changes
    return (changes.groupBy("change_id")
            .agg(F.first("leg_id").alias("leg_id"), F.first("op").alias("op"),
                 F.first("changed_at").alias("changed_at"), F.first("status").alias("status"),
                 F.first("end_city_id").alias("end_city_id"),
                 F.count(F.lit(1)).cast("int").alias("deliveries")))


def merged_tables(tables: FleetTables, week: tuple[dt.date, dt.date] | None = None
                  ) -> FleetTables:
    """The extracts with legs replaced by legs after the change feed.

    With ``week``, only the legs that an audit of that period sees are built: the
    period's stored legs that no change touches, and the last state of each changed leg
    that now starts in the period. The rest of the history is not read. Columns that
    the feed does not carry, which the audit does not use, are NULL on changed legs.
    """
    if week is None:
        return tables.replace(legs=merge_changes(tables.legs, tables.leg_changes))
    summary = change_summary(applicable(tables.leg_changes))
    untouched = (filter_period(tables.legs, *week)
                 .join(summary.select("leg_id"), "leg_id", "left_anti"))
    changed = filter_period(apply_summary(tables.legs.limit(0), summary), *week)
    return tables.replace(legs=untouched.unionByName(changed))


def merge_leg_changes(spark: SparkSession, location: str, output: str | None = None,
                      checked: str | None = None) -> DataFrame:
    """Upsert the change feed into legs and save the current legs table.

    With ``checked``, the folder that :func:`validate_leg_changes` saved, the changes it
    found valid are merged instead of the raw feed.
    """
    tables = load_tables(spark, location)
    changes = valid_rows(spark, checked, TABLES["leg_changes"]) if checked else tables.leg_changes
    path = output_path(spark, "legs_merged", output, location)
    write_table(merge_changes(tables.legs, changes), path)
    return read_table(spark, path, TABLES["legs"])


def _save_checked(checked: DataFrame, path: str) -> DataFrame:
    """Save checked rows in one pass, rejected ones apart from valid ones; return the rejected."""
    rows = checked.withColumn("rejected", F.col("reason").isNotNull())
    write_table(rows, path, part_by="rejected")
    return read_table(checked.sparkSession, path, rows.schema).where("rejected")


def valid_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows, of the given ``schema``, that a validation saved at ``path`` as valid."""
    saved = T.StructType([*schema, T.StructField("rejected", T.BooleanType())])
    return read_table(spark, path, saved).where("not rejected").drop("rejected")


def validate_leg_changes(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Set aside change rows that cannot be applied; save valid and rejected rows.

    :func:`merge_leg_changes` can read the valid ones from the same folder.
    """
    tables = load_tables(spark, location)
    path = output_path(spark, "leg_changes_checked", output, location)
    rejected = _save_checked(quarantine_changes(tables.leg_changes, tables.legs), path)
    return rejected.select("change_id", "leg_id", "reason")


def validate_legs(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Quarantine legs that break basic consistency; save clean and rejected legs."""
    tables = load_tables(spark, location)
    path = output_path(spark, "legs_checked", output, location)
    return _save_checked(check_legs(tables.legs, tables.cities), path).select("leg_id", "reason")


def derive_leg_changes(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Save the change feed between the stored legs and a later extract, here the merged legs."""
    tables = load_tables(spark, location)
    later = merge_changes(tables.legs, tables.leg_changes)
    path = output_path(spark, "leg_changes_derived", output, location)
    write_table(extract_differences(tables.legs, later), path)
    return read_table(spark, path)


def current_gap_summary(spark: SparkSession, location: str,
                        as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The weekly summary on legs after the change feed: the gaps still open."""
    tables = merged_tables(load_tables(spark, location), reporting_week(_as_date(as_of)))
    summary = summary_report(annotate_week(tables, as_of), tables)
    return summary.select("row_no", "leg_id", "branch", "driver_id", "order_number",
                          "missing_order", "missing_start", "missing_end", "miles")


def gap_repair_status(spark: SparkSession, location: str,
                      as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Which gaps of a week the change feed fixed, which remain, which it created."""
    tables = load_tables(spark, location)
    cols = ["leg_id", "next_leg_id", "missing_start", "missing_end"]
    before = annotate_week(tables, as_of).where("is_gap").select(*cols)
    week = reporting_week(_as_date(as_of))
    after = annotate_week(merged_tables(tables, week), as_of).where("is_gap").select(*cols)
    b = before.select("leg_id", "next_leg_id", F.lit(True).alias("_b"),
                      F.col("missing_start").alias("_bs"), F.col("missing_end").alias("_be"))
    a = after.select("leg_id", "next_leg_id", F.lit(True).alias("_a"),
                     F.col("missing_start").alias("_as"), F.col("missing_end").alias("_ae"))
    both = b.join(a, ["leg_id", "next_leg_id"], "full_outer")
    state = (F.when(F.col("_a").isNull(), F.lit("fixed"))
             .when(F.col("_b").isNull(), F.lit("new")).otherwise(F.lit("open")))
    return both.select(
        "leg_id", "next_leg_id", state.alias("state"),
        F.when(F.col("_a").isNotNull(), F.col("_as")).otherwise(F.col("_bs")).alias("missing_start"),
        F.when(F.col("_a").isNotNull(), F.col("_ae")).otherwise(F.col("_be")).alias("missing_end"))


def report_week_diff(spark: SparkSession, location: str,
                     old_as_of: dt.date | str = dt.date(2025, 2, 18),
                     new_as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Compare two runs' summaries: gaps gone, the same, changed or added."""
    tables = load_tables(spark, location)
    cols = ["missing_order", "missing_start", "missing_end"]

    def rows(as_of, tag):
        return (annotate_week(tables, as_of).where(actionable())
                .select("leg_id", F.lit(True).alias(f"_{tag}"),
                        *[F.col(c).alias(f"{tag}_{c}") for c in cols]))

    both = rows(old_as_of, "old").join(rows(new_as_of, "new"), "leg_id", "full_outer")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    state = (F.when(F.col("_new").isNull(), F.lit("gone"))
             .when(F.col("_old").isNull(), F.lit("added"))
             .when(same, F.lit("same")).otherwise(F.lit("changed")))
    return both.select("leg_id", state.alias("state"))


DEDUP_LEG_CHANGES_SQL = """
SELECT change_id, any_value(leg_id) AS leg_id, any_value(op) AS op,
       any_value(changed_at) AS changed_at, any_value(status) AS status,
       any_value(end_city_id) AS end_city_id, CAST(count(*) AS INTEGER) AS deliveries
FROM leg_changes GROUP BY change_id
"""

DEDUP_FREIGHT_ORDERS_SQL = """
SELECT order_number, any_value(bill_to) AS bill_to, any_value(order_status) AS order_status,
       any_value(stop_count) AS stop_count, any_value(ref_number) AS ref_number,
       any_value(origin_city_id) AS origin_city_id, any_value(dest_city_id) AS dest_city_id,
       any_value(booked_at) AS booked_at, any_value(total_charge) AS total_charge,
       CAST(count(*) AS INTEGER) AS copies
FROM freight_orders GROUP BY order_number
"""

_OPS = ", ".join(f"'{o}'" for o in OPS)

VALIDATE_LEG_CHANGES_SQL = f"""
WITH c AS (SELECT DISTINCT ON (change_id) * FROM leg_changes),
known AS (SELECT leg_id FROM legs UNION SELECT leg_id FROM leg_changes WHERE op = 'I'),
r AS (
  SELECT change_id, leg_id,
         CASE WHEN op NOT IN ({_OPS}) THEN 'bad_op'
              WHEN end_ts < start_ts THEN 'end_before_start'
              WHEN op IN ('U', 'D') AND leg_id NOT IN (SELECT leg_id FROM known) THEN 'unknown_leg'
         END AS reason
  FROM c
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

VALIDATE_LEGS_SQL = """
WITH r AS (
  SELECT leg_id,
         CASE WHEN end_ts < start_ts THEN 'end_before_start'
              WHEN lower(rtrim(status)) = 'cmp' AND end_ts IS NULL THEN 'no_end'
              WHEN start_city_id NOT IN (SELECT city_id FROM cities) THEN 'unknown_start_city'
         END AS reason
  FROM legs
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

LOAD_FLEET_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows, "
    f"count(DISTINCT {schema.fields[0].name}) AS distinct_keys FROM {name}"
    for name, schema in TABLES.items())
