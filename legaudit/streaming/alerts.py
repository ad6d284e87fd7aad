"""Alerts of missing empty trips while legs stream in.

A leg can end a gap, begin one, or fall between the two legs of an earlier alert. So each
micro-batch first saves its audited legs, then pairs anew all saved legs of the drivers and
weeks it touched, and saves their alerts as that batch's word on these drivers and weeks. The
latest word counts: alerts it no longer holds are withdrawn. A busy driver's legs are paired in
daily buckets, never in one task, and only the weeks of arriving legs are read.

Every batch writes folders named after it, so a batch that is replayed after a stop replaces
what it had written, and arrival order and batch size do not change the final alerts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legaudit.operators.enrich import dedup_orders
from legaudit.plans.weekly import actionable, annotated_sql, in_scope, mark_gaps
from legaudit.session import ensure_checkpoint_dir
from legaudit.sources.report_io import output_path
from legaudit.sources.tables import FleetTables, load_tables
from legaudit.streaming.changes import read_stream

#: Whose legs are paired together.
CHAIN = ["driver_id", "week_start"]

ALERT_COLUMNS = ["leg_id", "week_start", "driver_id", "next_leg_id", "missing_order",
                 "missing_start", "missing_end"]

_PAIRED = ["leg_id", *CHAIN, "start_ts", "start_city", "end_city", "order_id", "order_number"]


def alert_batch(tables: FleetTables, root: str) -> Callable[[DataFrame, int], None]:
    """What a stream does with each micro-batch of legs; keeps its tables under ``root``."""
    def update(batch: DataFrame, number: int) -> None:
        ids = batch.select(F.col("order_id").alias("_oid")).distinct()
        orders = tables.freight_orders
        orders = dedup_orders(orders.join(ids, orders["order_number"] == ids["_oid"], "left_semi"))
        arrived = in_scope(tables, batch, orders).where(F.col("driver_id").isNotNull())
        (arrived.select(*_PAIRED).write.mode("overwrite").partitionBy("week_start")
         .parquet(f"{root}/legs/batch={number}"))

        spark = batch.sparkSession
        saved = _read(spark, f"{root}/legs")
        if saved is None:
            return
        touched = saved.where(F.col("batch") == number).select(*CHAIN).distinct()
        # Weeks are folders: a short list of them keeps the others from being read.
        weeks = [row["week_start"] for row in touched.select("week_start").distinct().collect()]
        legs = (saved.where(F.col("week_start").isin(weeks)).join(touched, CHAIN, "left_semi")
                .drop("batch").dropDuplicates(["leg_id"]))
        alerts = mark_gaps(legs, CHAIN).where(actionable()).select(*ALERT_COLUMNS)
        # A driver's week without alerts is a row as well: it withdraws the earlier ones.
        word = touched.join(alerts, CHAIN, "left").select(*ALERT_COLUMNS)
        word.write.mode("overwrite").parquet(f"{root}/alerts/batch={number}")

    return update


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    """A saved table, or None while it has no rows to tell its columns from."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts that stand after the latest batch."""
    words = _read(spark, f"{root}/alerts")
    if words is None:
        return spark.createDataFrame([], "leg_id long, week_start date, driver_id string, next_leg_id long, "
                                         "missing_order long, missing_start string, missing_end string")
    latest = words.groupBy(*CHAIN).agg(F.max("batch").alias("batch"))
    return (words.join(latest, [*CHAIN, "batch"], "left_semi").where(F.col("leg_id").isNotNull())
            .select(*ALERT_COLUMNS))


def stream_gap_alerts(spark: SparkSession, location: str, output: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """Actionable gaps of every week from legs read as a stream, as they stand at its end.

    A later run resumes with the legs that arrived since.
    """
    ensure_checkpoint_dir(spark)
    root = output_path(spark, "gap_alerts_stream", output, location)
    query = (read_stream(spark, location, "legs", files_per_batch).writeStream
             .foreachBatch(alert_batch(load_tables(spark, location), root))
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_alerts(spark, root)


STREAM_GAP_ALERTS_SQL = annotated_sql(None, None) + """
SELECT leg_id, CAST(week_start AS DATE) AS week_start, driver_id, next_leg_id, missing_order,
       missing_start, missing_end
FROM marked WHERE missing_order IS NOT NULL AND missing_order <> 0
"""
