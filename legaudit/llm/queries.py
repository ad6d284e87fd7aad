"""Ready-made runs of the corpus operators over the tables of one folder.

Each function takes the session and a folder of Parquet tables and returns one
operator's result over its whole table, with texts reduced to digests.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legaudit.llm import (byte_pairs, chat, decontamination, line_dedup, near_duplicates, passages,
                          token_counts, toxicity, vectors)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many lines repeat in ten or more documents, and a digest of the rest."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    out = line_dedup.without_dropped(docs, line_dedup.dropped_lines(docs))
    return out.select(
        "doc_id", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.sha2(F.array_join("kept", "\n"), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80 % alike."""
    return near_duplicates.near_duplicates(_read(spark, folder, "documents"), width=2)


def held_out(doc_id: str = "doc_id"):
    """Whether a document belongs to the fifth of documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Model:
    """The toxicity model of a folder's labelled documents that are not held out."""
    labels = _read(spark, folder, "labels").select("doc_id", "toxic").where(~held_out())
    return toxicity.fit(_read(spark, folder, "documents"), labels)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, and whether it counts as toxic."""
    model = toxicity_model(spark, folder)
    docs = _read(spark, folder, "documents")
    out = docs.select("doc_id", held_out().alias("held_out"),
                      toxicity.score(F.col("text"), model).alias("score"))
    return out.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return decontamination.contaminated(_read(spark, folder, "documents"),
                                        _read(spark, folder, "benchmark"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes they decode to."""
    ranks = byte_pairs.read_ranks()
    docs = _read(spark, folder, "documents")
    ids = docs.select("doc_id", byte_pairs.encode(F.col("text"), ranks).alias("ids"))
    return ids.select(
        "doc_id", byte_pairs.token_count(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals and quantiles of the documents for every context limit."""
    ids = byte_pairs.encode(F.col("text"), byte_pairs.read_ranks())
    return token_counts.length_histogram(_read(spark, folder, "documents"),
                                         byte_pairs.token_count(ids))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Long passages that documents share, with the copies that can be removed."""
    return passages.repeated_passages(_read(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings that point the same way within a label."""
    return vectors.near_vectors(_read(spark, folder, "embeddings"))


def _digest_conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of turns that come in order; holds one turn at a time."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    done, open_id, state = [], None, None

    def closed() -> tuple:
        n, turns, chars, loss, size = state
        return open_id, n, turns.hexdigest(), chars, loss.hexdigest(), size

    def rows() -> pa.RecordBatch:
        columns = zip(*done) if done else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    for batch in batches:
        for turn in zip(*batch.columns):
            conv_id, role, text, reply, size = (value.as_py() for value in turn)
            if state is None or conv_id != open_id:
                if state:
                    done.append(closed())
                open_id, state = conv_id, [0, sha256(), 0, sha256(), 0]
            state[0] += 1
            state[1].update(f"{role}\n{text}\n".encode())
            if reply is not None:
                state[2] += len(reply)
                state[3].update(reply.encode())
            state[4] += size
        yield rows()
        done.clear()
    if state:
        done.append(closed())
        yield rows()


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What the written examples of conversations hold, read back: turns, trainable text and size.

    ``turns_sha256`` digests role, line break, text and line break of every turn in order,
    ``loss_sha256`` all trainable text. ``formatted_chars`` counts all examples of a conversation,
    each with its context. Turns that an earlier example has too are read from that one.
    """
    written = chat.example_texts(chat.formatted_turns(conversations), rest=True)
    text = F.concat("context", F.coalesce("reply", F.lit("")), "end")
    written = written.withColumn("example", text).withColumns({
        "size": F.char_length("example").cast("long"),
        "pieces": chat.split_turns(F.substring("example", F.col("known").cast("int") + 1, F.char_length("example")))})
    last = F.col("place") == F.size("pieces") - 1
    turns = written.select("conv_id", "known", "reply", "size", "pieces", F.posexplode("pieces").alias("place", "piece"))
    turns = chat.read_turns(turns.select(
        "conv_id", "known", "place", "piece", F.when(last, chat.unescape("reply")).alias("reply"),
        F.when(last, F.col("size")).otherwise(0).alias("size")))
    ordered = (turns.repartition("conv_id").sortWithinPartitions("conv_id", "known", "place")
               .select("conv_id", "role", "text", "reply", "size"))
    return ordered.mapInArrow(_digest_conversations, "conv_id long, n_turns long, turns_sha256 string, "
                              "loss_chars long, loss_sha256 string, formatted_chars long")
