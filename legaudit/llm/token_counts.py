"""Exact token totals and quantiles of a corpus for every context limit.

Documents are counted by encoded length; the histogram is far smaller than the corpus,
and everything else follows from its running sums. Lengths are summed within blocks of
neighbouring lengths and then over the blocks, so no task sees the whole histogram. The
histogram is saved once, so that each document is encoded once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legaudit.session import ensure_checkpoint_dir

BLOCK = 1024


def length_histogram(docs: DataFrame, length: Column) -> DataFrame:
    """One row per encoded length: ``length``, and sums over the corpus.

    ``docs`` documents have exactly this length, ``docs_up_to`` at most this one, and
    ``share_up_to`` is their share, so the q-quantile is the least length whose share
    reaches q. ``tokens_up_to`` are their tokens. ``tokens_if_cut`` is the corpus total when
    every document is cut to this length; between two lengths it grows by one token per
    longer document. A null length counts as 0; an empty table has no
    rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = (docs.select(F.coalesce(length, F.lit(0)).cast("long").alias("length"))
              .groupBy("length").agg(F.count(F.lit(1)).alias("docs")).checkpoint()
              .withColumn("block", F.floor(F.col("length") / BLOCK)))
    within = Window.partitionBy("block").orderBy("length")
    tokens = F.col("length") * F.col("docs")
    counts = counts.withColumns({"docs_in": F.sum("docs").over(within),
                                 "tokens_in": F.sum(tokens).over(within)})
    blocks = counts.groupBy("block").agg(F.max("docs_in").alias("docs_of"),
                                         F.max("tokens_in").alias("tokens_of"))
    # One row per block of lengths: the only window without a partition.
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("block").rowsBetween(Window.unboundedPreceding,
                                                Window.unboundedFollowing)
    blocks = blocks.select("block", F.coalesce(F.sum("docs_of").over(earlier), F.lit(0)).alias("docs_before"),
                           F.coalesce(F.sum("tokens_of").over(earlier), F.lit(0)).alias("tokens_before"),
                           F.sum("docs_of").over(every).alias("all_docs"))
    docs_up_to = F.col("docs_in") + F.col("docs_before")
    tokens_up_to = F.col("tokens_in") + F.col("tokens_before")
    return counts.join(blocks, "block").select(
        "length", "docs", docs_up_to.alias("docs_up_to"),
        (docs_up_to / F.col("all_docs")).alias("share_up_to"), tokens_up_to.alias("tokens_up_to"),
        (tokens_up_to + F.col("length") * (F.col("all_docs") - docs_up_to)).alias("tokens_if_cut"))

