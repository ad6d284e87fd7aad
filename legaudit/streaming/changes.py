"""Structured Streaming jobs over the leg change feed.

Both read the feed as a stream of Parquet files and keep their progress in a
checkpoint under the shared checkpoint folder, so a stopped job resumes with
the files it has not yet seen and never applies a file twice.

* ``stream_change_counts_daily`` appends the changes to an exactly-once file
  sink and counts that sink per day, each ``change_id`` once. Re-delivered
  changes may come at any time, so they are dropped when counting: dropping
  them in the stream would keep every id in memory for ever.
* ``stream_leg_changes_merge`` folds each micro-batch into a per-leg change
  summary (last change by ``changed_at``, and whether an insert or delete
  occurred). The fold is a maximum and a logical or, so re-delivered rows,
  replayed batches and late rows all land in the right place; the legs table
  is then rewritten from the stored legs and the folded summary.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legaudit.operators.changes import (
    applicable,
    apply_summary,
    change_summary,
    fold_summaries,
)
from legaudit.schema import TABLES
from legaudit.session import ensure_checkpoint_dir
from legaudit.sources.report_io import output_path, publish, published, read_table, write_table
from legaudit.sources.tables import load_tables, table_path

STREAM_LEGS_COLUMNS = [
    "leg_id", "driver_id", "tractor_id", "order_id", "status", "start_ts", "end_ts",
    "start_city_id", "end_city_id", "leg_miles", "updated_at",
]


def read_stream(spark: SparkSession, location: str, name: str, files_per_batch: int | None = None
                ) -> DataFrame:
    """Extract ``name`` as a stream of Parquet files, with its declared schema."""
    reader = spark.readStream.schema(TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(location, name)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        # A single-file extract: watch its folder for files of that name.
        folder, file = os.path.split(local)
        return reader.option("pathGlobFilter", file).parquet(folder)
    return reader.parquet(path)


def append_changes(changes: DataFrame, root: str) -> None:
    """Append every delivery of a change to ``root/changes``; resumable from ``root/checkpoint``."""
    rows = changes.select("change_id", "leg_id", "op", "changed_at")
    query = (rows.writeStream.format("parquet").outputMode("append")
             .option("path", f"{root}/changes")
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def daily_counts(unique_changes: DataFrame) -> DataFrame:
    """Distinct changes and legs per calendar day of ``changed_at`` and operation."""
    return (unique_changes.groupBy(F.to_date("changed_at").alias("change_day"), "op")
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.countDistinct("leg_id").alias("legs")))


def stream_change_counts_daily(spark: SparkSession, location: str,
                               output: str | None = None) -> DataFrame:
    """Changes and legs per day and operation from the change feed read as a stream."""
    ensure_checkpoint_dir(spark)
    root = output_path(spark, "change_counts_stream", output, location)
    append_changes(read_stream(spark, location, "leg_changes"), root)
    unique = spark.read.parquet(f"{root}/changes").dropDuplicates(["change_id"])
    return daily_counts(unique)


def _fold_batch(root: str):
    def fold(batch: DataFrame, batch_id: int) -> None:
        summary = change_summary(applicable(batch))
        # Replaying a batch rewrites the same folder, so each batch counts once.
        write_table(summary, f"{root}/changesets/batch={batch_id}")
    return fold


def run_change_fold(spark: SparkSession, changes: DataFrame, root: str) -> None:
    """Fold every new micro-batch of changes into per-batch change summaries."""
    query = (changes.writeStream.foreachBatch(_fold_batch(root))
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def folded_summary(spark: SparkSession, root: str) -> DataFrame | None:
    """All saved change summaries folded into one; none before the first batch."""
    try:
        saved = spark.read.parquet(f"{root}/changesets")
    except AnalysisException:
        return None
    return fold_summaries(saved.drop("batch"))


def stream_leg_changes_merge(spark: SparkSession, location: str,
                             output: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Apply the change feed, read as a stream, to legs and save the legs table.

    Each run merges the current legs extract with all changes folded so far and saves the
    result in a folder of its own, which is read only once it is complete. A folder left
    half written by a stopped run is never read, and readers of an earlier run's table are not
    disturbed. :func:`legaudit.sources.report_io.published` names the latest complete table.
    """
    ensure_checkpoint_dir(spark)
    root = output_path(spark, "legs_stream_merge", output, location)
    run_change_fold(spark, read_stream(spark, location, "leg_changes", files_per_batch), root)
    summary = folded_summary(spark, root)
    legs = load_tables(spark, location).legs
    folder = f"legs/run={uuid.uuid4().hex}"
    write_table(legs if summary is None else apply_summary(legs, summary), f"{root}/{folder}")
    publish(spark, root, folder)
    saved = read_table(spark, published(spark, root), TABLES["legs"])
    return saved.select(*STREAM_LEGS_COLUMNS)


STREAM_CHANGE_COUNTS_DAILY_SQL = """
WITH c AS (SELECT DISTINCT ON (change_id) change_id, leg_id, op, changed_at FROM leg_changes)
SELECT CAST(changed_at AS DATE) AS change_day, op, count(*) AS changes,
       count(DISTINCT leg_id) AS legs
FROM c GROUP BY 1, 2
"""
