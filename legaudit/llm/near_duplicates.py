"""Near-duplicate documents by b-bit MinHash.

Documents are sets of word shingles. Equal sets are merged first, so copies,
however many, cost one row each and no comparisons. The remaining sets get
MinHash values: bands of them propose candidates, and two low bits of each,
packed into a few longs, estimate a candidate pair's similarity by counting
equal bit pairs and correcting for chance agreement. Pairs that may reach the
threshold are confirmed on the full shingle sets.

No group is compared pairwise as a whole. A bucket is led by the document that
shares buckets with the most others. In a group of near copies that is one in
its middle, and mostly the same one in all of the group's buckets, so that each
document meets few leaders. Confirming it against the most similar one joins
the group into one component. Only documents that stay outside their bucket's
component are then compared with the bucket's other components, so that no link
between components is lost. Candidates are compared by small sketches first:
beside the MinHash bits, a bitmap of the set whose differing bits never outnumber
the shingles that two sets do not share. Pairs that differ in more than a link
allows need no texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legaudit.llm.text import MinHash, WordHashes, low_bits, shingles, slices, words_of
from legaudit.operators.graph import connected_components
from legaudit.session import ensure_checkpoint_dir

#: 24 bands of 4 minima miss a pair of similarity 0.8 once in 300,000 times.
BANDS, ROWS = 24, 4
#: The estimate of a pair at the threshold has a standard deviation of 0.05;
#: pairs estimated this much below the threshold are not confirmed.
MARGIN = 0.25
_PAIR_BITS = 0x5555555555555555
#: Longs in the bitmap of a set.
MAP_LONGS = 16
#: Pairs of one document that a task confirms; documents in more go to several tasks.
SHARE = 250


def _saved(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def odd_bits(values: np.ndarray) -> np.ndarray:
    """A bitmap with the bits set that an odd number of ``values`` fall on.

    The bits in which two bitmaps differ are those of the values that only one set has,
    so there are never more of them than of such values.
    """
    places = (values >> np.uint64(32)) % np.uint64(64 * MAP_LONGS)
    odd = np.bincount(places.astype(np.int64), minlength=64 * MAP_LONGS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketches(width: int):
    """Task function: shingle count, set key, band keys, packed bits and bitmap of each text."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, minhash = WordHashes(), MinHash(BANDS, ROWS)
        for batch in slices(batches):
            counts, sets, bands, bits, maps = [], [], [], [], []
            for text in batch.column("text").cast(pa.large_binary()):
                values = np.unique(shingles(hashes.of(words_of(text.as_py())), width))
                counts.append(len(values))
                if len(values):
                    minima = minhash.minima(values)
                    sets.append(xxhash.xxh3_128_digest(values.tobytes()))
                    bands.append(minhash.band_keys(minima))
                    bits.append(low_bits(minima))
                    maps.append(odd_bits(values))
                else:
                    sets.append(None), bands.append(None), bits.append(None), maps.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(sets, pa.binary()),
                 *(pa.array(longs, pa.list_(pa.int64())) for longs in (bands, bits, maps))],
                ["id", "n_shingles", "set_key", "bands", "bits", "odd"])
    return sketch


def _confirm(width: int, threshold_percent: int):
    """Task function: the pairs whose full shingle sets reach the threshold."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        leader, theirs = None, None
        for batch in slices(batches):
            keep = []
            for text, other in zip(batch.column("text_u").cast(pa.large_binary()),
                                   batch.column("text_v").cast(pa.large_binary())):
                other = other.as_py()
                if other != leader:
                    leader = other
                    theirs = np.unique(shingles(hashes.of(words_of(other)), width))
                own = np.unique(shingles(hashes.of(words_of(text.as_py())), width))
                common = len(np.intersect1d(own, theirs, assume_unique=True))
                union = len(own) + len(theirs) - common
                keep.append(100 * common >= threshold_percent * union)
            yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))
    return confirm


def estimated_similarity(bits: Column | list[Column], other: Column | list[Column]) -> Column:
    """Share of equal minima from their low bits, corrected for chance agreement."""
    longs = BANDS * ROWS // 32
    differ = sum((F.bit_count(_any_bit(bits[k].bitwiseXOR(other[k]))) for k in range(longs)),
                 F.lit(0))
    equal = 1 - differ / F.lit(float(BANDS * ROWS))
    return (equal - 0.25) / 0.75


def sketch_columns() -> list[Column]:
    """Shingle count, packed bits and bitmap as plain longs, which compare fastest."""
    longs = [F.col("n_shingles"), *(F.col("bits")[k] for k in range(BANDS * ROWS // 32)),
             *(F.col("odd")[k] for k in range(MAP_LONGS))]
    return [long.alias(f"sketch{k}") for k, long in enumerate(longs)]


def may_link(u: list[Column], v: list[Column], threshold_percent: int) -> Column:
    """Whether two sketches allow a link; only the estimate can err, by ``MARGIN``.

    Linked sets of together ``s`` shingles differ in at most ``s * (100 - t) / (100 + t)``.
    """
    differ = sum((F.bit_count(a.bitwiseXOR(b)) for a, b in zip(u[-MAP_LONGS:], v[-MAP_LONGS:])), F.lit(0))
    allowed = (u[0] + v[0]) * (100 - threshold_percent)
    return ((F.abs(u[0] - v[0]) * (100 + threshold_percent) <= allowed)
            & (differ * (100 + threshold_percent) <= allowed)
            & (estimated_similarity(u[1:], v[1:]) >= threshold_percent / 100 - MARGIN))


def _any_bit(x: Column) -> Column:
    return x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(_PAIR_BITS))


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``u``, ``v`` of the pairs that reach the threshold on full sets, saved."""
    wanted = pairs.select(F.col("u").alias("id")).union(pairs.select("v")).distinct()
    texts = _saved(texts.join(wanted, "id", "left_semi").dropDuplicates(["id"]))
    kind = pairs.schema["u"].dataType.simpleString()
    parts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = pairs.groupBy("v").agg(F.ceil(F.count("*") / SHARE).cast("int").alias("shares"))
    shares = F.broadcast(shares.where("shares > 1"))
    n_shares = F.coalesce("shares", F.lit(1))
    text_v = (texts.select(F.col("id").alias("v"), F.col("text").alias("text_v")).join(shares, "v", "left")
              .select("v", "text_v", F.explode(F.sequence(F.lit(1), n_shares)).alias("share")))
    both = (pairs.join(shares, "v", "left")
            .select("u", "v", (F.pmod(F.hash("u"), n_shares) + 1).alias("share"))
            .join(texts.select(F.col("id").alias("u"), F.col("text").alias("text_u")), "u")
            .repartition(parts, "v", "share").join(text_v, ["v", "share"]))
    return _saved(both.select("u", "v", "text_u", "text_v")
                  .mapInArrow(_confirm(width, percent), f"u {kind}, v {kind}"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, threshold_percent: int = 80) -> DataFrame:
    """The group of near-duplicate documents that each row belongs to.

    Two documents are linked if ``100 * |A & B| >= threshold_percent * |A | B|``
    for their sets of ``width``-word shingles. Returns one row per input row:
    the id, ``n_shingles`` (size of its set), ``component_id`` (the smallest id
    reachable over links) and ``kept`` (whether that is its own id). Documents
    without words link with nothing, nor do rows with a null id, whose component
    is null and which are kept. Rows that share an id count as one document for
    links. Other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    sketches = _saved(rows.mapInArrow(
        _sketches(width), f"id {kind}, n_shingles bigint, set_key binary, "
                          "bands array<bigint>, bits array<bigint>, odd array<bigint>"))
    least = F.min(F.struct("id", "bands", "bits", "odd", "n_shingles")).alias("_least")
    sets = _saved(sketches.where("id is not null and set_key is not null")
                  .groupBy("set_key").agg(least).select("set_key", "_least.*"))
    links = _links(sets, rows.where("id is not null"), width, threshold_percent)
    groups = connected_components(sets.select(F.col("id").alias("node")), links)
    groups = (sets.select("set_key", F.col("id").alias("node")).join(groups, "node")
              .select("set_key", "component"))
    out = sketches.select("id", "n_shingles", "set_key").join(groups, "set_key", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def _links(sets: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that connect the same documents as all links between ``sets`` would."""
    sketches = sets.groupBy("id").agg(F.min(F.struct("n_shingles", "bits", "odd")).alias("sketch"))
    sketches = sketches.select("id", "sketch.*").select("id", *sketch_columns())
    longs = sketches.columns[1:]
    of_u, of_v = ({c: f"{c}_{side}" for c in longs} for side in "uv")
    u, v = ([F.col(name) for name in names.values()] for names in (of_u, of_v))
    alike = may_link(u, v, percent)

    members = _saved(_led(sets.select("id", F.explode("bands").alias("band"))))
    led = members.where("id != leader").select(F.col("id").alias("u"), F.col("leader").alias("v")).distinct()
    led = (led.join(sketches.withColumnsRenamed(of_u | {"id": "u"}), "u")
           .join(sketches.withColumnsRenamed(of_v | {"id": "v"}), "v").where(alike))
    best = led.groupBy("u").agg(F.max(F.struct(estimated_similarity(u[1:], v[1:]), "v"))["v"].alias("v"))
    links = _confirmed(_saved(best), texts, width, percent)

    # Links lead to ever larger crowds. A chain that is cut short costs comparisons, not links.
    for _ in range(2):
        links = links.join(links.select(F.col("u").alias("v"), F.col("v").alias("next")), "v", "left")
        links = links.select("u", F.coalesce("next", "v").alias("v"))
    links = _saved(links)
    grouped = members.join(links.select(F.col("u").alias("id"), "v"), "id", "left")
    grouped = _saved(grouped.select("band", "id", "leader", F.coalesce("v", "id").alias("component")))
    mixed = grouped.groupBy("band").agg(
        F.min("component").alias("a"), F.max("component").alias("b"),
        F.min(F.when(F.col("id") == F.col("leader"), F.col("component"))).alias("main"))
    mixed = grouped.drop("leader").join(mixed.where("a < b").select("band", "main"), "band")
    mixed = _saved(mixed.join(sketches, "id"))
    # Few bytes mean many comparisons here, so small partitions must not be joined into one.
    parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    outside = (mixed.where("component != main").drop("main").repartition(parts, "band")
               .withColumnsRenamed(of_u | {"id": "u", "component": "component_u"}))
    inside = mixed.drop("main").withColumnsRenamed(
        of_v | {"id": "v", "component": "component_v", "band": "same_band"})
    across = outside.join(inside, (F.col("band") == F.col("same_band"))
                          & (F.col("component_u") != F.col("component_v")) & alike)
    across = across.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
    return links.union(_confirmed(_saved(across), texts, width, percent))


def _led(banded: DataFrame) -> DataFrame:
    """``band``, ``id`` and ``leader`` of all members of buckets with two or more."""
    sizes = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = _saved(banded.join(sizes, "band"))
    crowds = members.groupBy("id").agg(F.sum("size").alias("crowd"))
    leaders = members.join(crowds, "id").groupBy("band").agg(F.max(F.struct("crowd", "id"))["id"].alias("leader"))
    return members.join(leaders, "band").select("band", "id", "leader")
