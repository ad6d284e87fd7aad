"""From raw documents to a clean, encoded training corpus.

Each stage takes (spark, docs, folder) and returns what it keeps; its result is saved as
Parquet and read again as the next stage's documents. ``folder`` holds the tables that
stages need beside the documents: ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legaudit.llm import byte_pairs, decontamination, line_dedup, near_duplicates, toxicity
from legaudit.llm.queries import toxicity_model
from legaudit.session import checkpoint_root


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that are not toxic."""
    model = toxicity_model(spark, folder)
    return docs.where(toxicity.score(F.col("text"), model) < 0.5)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without lines that repeat in ten or more of them, but for the first.

    Documents that lose no line keep their text as it is.
    """
    dropped = line_dedup.dropped_lines(docs, keep_first=True)
    out = line_dedup.without_dropped(docs, dropped)
    text = F.when(F.size("kept") < F.size("lines"), F.array_join("kept", "\n")).otherwise(F.col("text"))
    return out.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(
        docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that contain no benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    leaks = decontamination.contaminated(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their packed token ids, and whether these decode to the text."""
    ranks = byte_pairs.read_ranks()
    ids = docs.withColumn("ids", byte_pairs.encode(F.col("text"), ranks))
    same = byte_pairs.decode(F.col("ids"), ranks) == F.coalesce("text", F.lit("")).cast("binary")
    return ids.withColumns({"n_tokens": byte_pairs.token_count(F.col("ids")), "exact": same})


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the encoded corpus.

    Results of the stages are kept under the shared checkpoint folder, in a new folder for
    each run.
    """
    saved = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{saved}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
