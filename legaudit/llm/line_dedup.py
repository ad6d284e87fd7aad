"""Removal of lines that repeat across documents, as bitmaps of dropped lines.

Only 16-byte line hashes are compared, never the lines. They are range-partitioned
by hash and document and sorted by hash, document and position, so that one pass
over each range meets the first line of every (hash, document) and counts the
documents of a hash. Documents are spread over buckets inside a hash, so a line
found in a third of all documents still fills many ranges. What returns to the
documents is one bit per dropped line, packed 64 to a long, with longs of no
dropped line left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Buckets of documents inside one line hash; each is a unit that ranges can split at.
SPREAD = 1024


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """The line without white space at both ends, A-Z in lower case."""
    return ascii_lower(F.trim(line, F.lit(WHITE)))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, other letters as they are."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def dropped_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Bitmaps of the lines to drop: ``row_key`` and ``dropped``.

    A line is dropped if its key has at least ``min_chars`` code points and occurs
    in at least ``min_docs`` documents; with ``keep_first`` the first occurrence, by
    document id and position, stays. ``row_key`` is the document's :func:`row_key`.
    ``dropped`` lists (word, bits): bit ``b`` of word ``w`` stands for line
    ``64 * w + b``. Documents that lose no line have no row. Rows equal in id and text are
    one document; a null id is an id like any other.
    """
    lines = docs.select(row_key(id_col, text_col).alias("doc"),
                        F.posexplode(F.transform(lines_of(F.col(text_col)), line_key)))
    lines = (lines.where(F.char_length("col") >= min_chars)
             .select(F.unhex(F.md5("col")).alias("line"), "doc", "pos",
                     F.pmod(F.xxhash64("doc"), F.lit(SPREAD)).cast("int").alias("spread")))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = lines.repartitionByRange(parts, "line", "spread")
    in_order = Window.partitionBy("line", "spread").orderBy("doc", "pos")
    before = F.lag("doc").over(in_order)
    firsts = ranged.withColumn("opens", before.isNull() | (before != F.col("doc")))
    found = [F.count_if("opens").alias("docs")]
    if keep_first:
        found.append(F.min(F.struct("doc", "pos")).alias("first"))
    counts = firsts.groupBy("line").agg(*found).where(F.col("docs") >= min_docs)
    hits = lines.select("line", "doc", "pos").join(counts, "line")
    if keep_first:
        hits = hits.where(F.struct("doc", "pos") != F.col("first"))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("pos") % 64).cast("int"))
    words = (hits.groupBy("doc", F.floor(F.col("pos") / 64).cast("int").alias("word"))
             .agg(F.bit_or(bit).alias("bits")))
    return words.groupBy(F.col("doc").alias("row_key")).agg(
        F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def row_key(id_col: str, text_col: str) -> Column:
    """What a document's bitmap is kept under: its id and a hash of its text."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))


def without_dropped(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``docs`` with ``lines`` and ``kept``: all lines of a text, and those to keep.

    ``dropped`` comes from :func:`dropped_lines` over the same rows. The bitmaps are the
    small side of the join, so the texts are not sorted for it.
    """
    joined = (docs.withColumn("row_key", row_key(id_col, text_col))
              .join(dropped.hint("shuffle_hash"), "row_key", "left").drop("row_key")
              .withColumn("lines", lines_of(F.col(text_col))))
    return joined.withColumn("kept", F.coalesce(_unset(F.col("lines"), F.col("dropped")),
                                                F.col("lines"))).drop("dropped")


def _unset(lines: Column, dropped: Column) -> Column:
    """The lines whose bit is not set, 64 lines at a time; null without a bitmap."""
    def part(start, length):
        return F.slice(lines, start, length)

    def between(word, i):
        """Lines of the words left out before this one, then this word's kept lines."""
        past = F.when(i > 0, F.get(dropped, i - 1)["word"] + 1).otherwise(F.lit(0))
        own = F.filter(part(word["word"] * 64 + 1, F.lit(64)),
                       lambda _, at: F.getbit(word["bits"], at) == 0)
        return F.concat(part(past * 64 + 1, (word["word"] - past) * 64), own)

    rest = part((F.element_at(dropped, -1)["word"] + 1) * 64 + 1, F.size(lines))
    return F.concat(F.flatten(F.transform(dropped, between)), rest)
