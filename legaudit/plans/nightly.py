"""The nightly job: from raw extracts to reports on current, consistent legs."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legaudit.functions.expressions import reporting_week
from legaudit.operators.changes import check_legs, merge_changes, quarantine_changes
from legaudit.plans.weekly import DEFAULT_AS_OF, annotate, both_reports
from legaudit.schema import TABLES
from legaudit.session import ensure_checkpoint_dir
from legaudit.sources.report_io import output_path, publish, published, read_table, write_table
from legaudit.sources.tables import load_tables

OUTPUTS = ["rejected_changes", "rejected_legs", "clean_legs", "summary", "detail"]


def nightly_fleet_run(spark: SparkSession, location: str, run_date: dt.date | str = DEFAULT_AS_OF,
                      output: str | None = None) -> DataFrame:
    """Set bad rows aside, merge the valid changes, and save both weekly reports.

    Every run writes a folder of its own and names it as the latest one when all its tables are
    complete, so readers see the tables of one run; a run that stops half-way is never named.
    Returns the rows of each saved table.
    """
    ensure_checkpoint_dir(spark)
    tables = load_tables(spark, location)
    changes = quarantine_changes(tables.leg_changes, tables.legs).checkpoint()
    valid = changes.where(F.col("reason").isNull()).drop("reason")
    legs = check_legs(merge_changes(tables.legs, valid), tables.cities).checkpoint()

    root = output_path(spark, "nightly_fleet", output, location)
    folder = f"run={uuid.uuid4().hex}"
    write_table(legs.where(F.col("reason").isNull()).drop("reason"), f"{root}/{folder}/clean_legs")
    clean = read_table(spark, f"{root}/{folder}/clean_legs", TABLES["legs"])
    current = tables.replace(legs=clean)
    summary, detail = both_reports(annotate(current, reporting_week(run_date)), current)
    for name, df in {"rejected_changes": changes.where(F.col("reason").isNotNull()),
                     "rejected_legs": legs.where(F.col("reason").isNotNull()),
                     "summary": summary, "detail": detail}.items():
        write_table(df, f"{root}/{folder}/{name}")
    publish(spark, root, folder)

    latest = published(spark, root)
    counts = [read_table(spark, f"{latest}/{name}").agg(F.lit(name).alias("output"), F.count(F.lit(1)).alias("rows"))
              for name in OUTPUTS]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out
