"""Keeping saved weekly summaries up to date with the change feed.

A leg pairs only within its week, so a change can alter the summaries of two weeks at most:
the one its leg started in before, and the one it starts in now. Only those are computed anew,
and only those that differ are written.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legaudit.functions.expressions import week_start_of
from legaudit.operators.changes import merge_changes
from legaudit.plans.jobs import SUMMARY_SCHEMA, WEEKLY_SCHEMA, weekly_summaries
from legaudit.plans.weekly import AUDITED_COLUMNS
from legaudit.schema import SUMMARY_COLUMNS
from legaudit.session import ensure_checkpoint_dir
from legaudit.sources.report_io import output_path, read_table, write_table
from legaudit.sources.tables import FleetTables, load_tables


def save_weeks(summaries: DataFrame, weeks: list[dt.date], root: str) -> None:
    """Replace the saved summaries of ``weeks``, one folder each; other weeks stay untouched."""
    (summaries.write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy("week_start").parquet(root))
    found = {row["week_start"] for row in summaries.select("week_start").distinct().collect()}
    nothing = summaries.sparkSession.createDataFrame([], SUMMARY_SCHEMA)
    for week in set(weeks) - found:
        write_table(nothing, f"{root}/week_start={week}")


def saved_weeks(spark: SparkSession, root: str) -> DataFrame:
    """All saved summary rows with their ``week_start``."""
    return read_table(spark, root, WEEKLY_SCHEMA)


def _weeks(legs: DataFrame) -> DataFrame:
    return legs.select(week_start_of("start_ts").alias("week_start")).distinct()


def refresh_weeks(tables: FleetTables, root: str) -> DataFrame:
    """Bring the summaries under ``root`` up to date with the change feed; report every week.

    Returns ``week_start``, ``old_rows``, ``new_rows``, ``gone``, ``added`` and ``changed``.
    """
    spark = tables.legs.sparkSession
    ensure_checkpoint_dir(spark)
    merged = merge_changes(tables.legs, tables.leg_changes).select(*AUDITED_COLUMNS).checkpoint()
    moved = tables.leg_changes.select("leg_id").distinct()
    touched = _weeks(tables.legs.join(moved, "leg_id", "left_semi")).unionByName(
        _weeks(merged.join(moved, "leg_id", "left_semi"))).distinct()
    # One row per calendar week: a short list, whatever the size of the legs.
    weeks = sorted(row["week_start"] for row in touched.collect())
    old = saved_weeks(spark, root).checkpoint()  # read before it is replaced
    new = (weekly_summaries(tables.replace(legs=merged), weeks) if weeks else old.limit(0)).checkpoint()

    rest = [name for name in SUMMARY_COLUMNS if name != "leg_id"]

    def rows(df: DataFrame, side: str) -> DataFrame:
        return df.select("week_start", "leg_id", F.struct(*rest).alias(side))

    both = rows(old.where(F.col("week_start").isin(weeks)), "old").join(
        rows(new, "new"), ["week_start", "leg_id"], "full_outer")
    differences = both.groupBy("week_start").agg(
        F.count_if(F.col("new").isNull()).alias("gone"), F.count_if(F.col("old").isNull()).alias("added"),
        F.max(~F.col("old").eqNullSafe(F.col("new"))).alias("changed")).checkpoint()
    changed = [row["week_start"] for row in differences.where("changed").collect()]
    if changed:
        save_weeks(new.where(F.col("week_start").isin(changed)), changed, root)

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("week_start").agg(F.count(F.lit(1)).alias(name))

    out = _weeks(tables.legs).unionByName(_weeks(merged)).distinct()
    for side in (count(old, "old_rows"), count(saved_weeks(spark, root), "new_rows"), differences):
        out = out.join(side, "week_start", "left")
    return out.select("week_start", *[F.coalesce(c, F.lit(0)).alias(c) for c in
                                      ("old_rows", "new_rows", "gone", "added")],
                      F.coalesce("changed", F.lit(False)).alias("changed"))


def refresh_changed_weeks(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Refresh the weekly summaries saved in ``output`` after a batch of leg changes.

    Where none are saved yet, those of the legs as stored are saved first. Without an
    ``output`` folder each run works in a new one.
    """
    root = output or output_path(spark, f"refreshed_weeks/{uuid.uuid4().hex}", None, location)
    tables = load_tables(spark, location)
    try:
        read_table(spark, root)
    except AnalysisException:
        weeks = [row["week_start"] for row in _weeks(tables.legs).collect()]
        if weeks:
            save_weeks(weekly_summaries(tables, weeks).checkpoint(), weeks, root)
    return refresh_weeks(tables, root)
