"""Look-ahead over per-entity sequences, and the continuity checks built on it.

These operators know nothing about trucks: an entity is any key, the
sequence is any ordering with a unique last tie-breaker, and a gap is a row
whose next row starts somewhere other than where the row ended.

``next_in_sequence`` is the core. A plain ``lead`` over a window partitioned
by the entity puts every row of one entity into one task; a placeholder
entity that holds a large share of the rows then becomes a straggler that
sorts a third of the data alone. Here the window is partitioned by the entity
*and* a coarse bucket of the ordering (by default the day), so a hot entity
spreads over as many tasks as it has days. Each bucket's last row then takes
its successor from the first row of the entity's next non-empty bucket,
found by a second, much smaller window over one row per (entity, bucket).
Rows whose entity is NULL never pair; they are spread by a hash so that they
do not form a hot partition of their own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legaudit.functions.expressions import match_key
from legaudit.session import ensure_checkpoint_dir


def day_bucket(ts: str) -> Column:
    """Default bucket: the day of a wall-clock time, as a day number."""
    return F.datediff(F.to_date(F.col(ts)), F.lit("1970-01-01").cast("date")).cast("long")


def range_buckets(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                  partitions: int | None = None) -> tuple[DataFrame, Column]:
    """Split every entity's sequence into contiguous ranges of about equal size.

    The rows are range-partitioned on (entity, order); the partition index then
    serves as a bucket that never decreases along an entity's order. Unlike a
    day bucket this also splits one entity's rows that share a single time,
    since the unique last ordering column is part of the range key. The ranged
    rows are saved with a reliable checkpoint, so every later use sees the same
    ranges (range bounds come from a sample and could differ if recomputed);
    this costs a sampling pass, one more shuffle and one write.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *keys, *order_by)
    ranged = ranged.withColumn("_range", F.spark_partition_id().cast("long"))
    ensure_checkpoint_dir(df.sparkSession)
    return ranged.checkpoint(), F.col("_range")


def next_in_sequence(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    carry: Mapping[str, str],
    bucket: Column | str | None = None,
    each: str | None = None,
) -> DataFrame:
    """Attach values of each row's successor within its entity.

    ``keys`` name the entity; a row with any NULL key has no successor.
    ``order_by`` orders each entity's rows and must end in a unique column.
    ``carry`` maps an output column to the column taken from the successor;
    all are NULL on the entity's last row. ``bucket``, if given, must not
    decrease along ``order_by`` (the day of the first ordering column, say);
    it only spreads the work and never changes the result. ``"range"`` uses
    :func:`range_buckets`, which bounds every bucket whatever the data.

    ``each`` names an array column without nulls, for rows that belong to several sequences of their
    entity, such as those of different dates. The result has a row for each element, with
    the element in that column. With a ``bucket``, rows are shuffled before they are repeated.
    """
    keys, order_by = list(keys), list(order_by)
    if isinstance(bucket, str) and bucket == "range":
        df, bucket = range_buckets(df, keys, order_by)
        return next_in_sequence(df, keys, order_by, carry, bucket, each).drop("_range")
    cols = list(dict.fromkeys(carry.values()))
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    row = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order_by)],
                   *[F.col(c).alias(f"c{i}") for i, c in enumerate(cols)])

    if bucket is None:
        if each:
            df, keys = df.withColumn(each, F.explode(each)), [*keys, each]
        spread = F.when(~keyed, F.xxhash64(*order_by))
        w = Window.partitionBy(*keys, spread).orderBy(*order_by)
        out = df.withColumn("_next", F.when(keyed, F.lead(row).over(w)))
    else:
        spread = F.when(keyed, bucket).otherwise(F.xxhash64(*order_by))
        staged = df.withColumn("_bucket", spread)
        if each:
            # A bucket's rows already lie in one task, so their repeats need no shuffle.
            staged = staged.repartition(*keys, "_bucket").withColumn(each, F.explode(each))
            keys = [*keys, each]
        w = Window.partitionBy(*keys, "_bucket").orderBy(*order_by)
        # Each bucket's first row, aggregated within tasks before anything is shuffled.
        heads = staged.where(keyed).groupBy(*keys, "_bucket").agg(F.min(row).alias("_first"))
        staged = staged.withColumn("_next", F.lead(row).over(w))
        wb = Window.partitionBy(*keys).orderBy("_bucket")
        heads = (heads.withColumn("_bridge", F.lead("_first").over(wb))
                 .where(F.col("_bridge").isNotNull())
                 .select(*keys, "_bucket", "_bridge"))
        bridge = F.col("_bridge")
        if each:
            # Joined as they were shuffled: one row per bucket, with the bridge of each element.
            keys = keys[:-1]
            heads = heads.groupBy(*keys, "_bucket").agg(
                F.map_from_entries(F.collect_list(F.struct(each, "_bridge"))).alias("_bridge"))
            bridge = bridge[F.col(each)]
        out = (staged.join(heads, on=[*keys, "_bucket"], how="left")
               .withColumn("_next", F.when(keyed, F.coalesce("_next", bridge)))
               .drop("_bucket", "_bridge"))

    for name, src in carry.items():
        out = out.withColumn(name, F.col("_next")[f"c{cols.index(src)}"])
    return out.drop("_next")


def is_gap(end_label: Column | str, next_start_label: Column | str,
           next_marker: Column | str) -> Column:
    """True when a successor exists and starts at a different place.

    Places are compared by match form; a NULL place on either side is no gap.
    """
    end_label = F.col(end_label) if isinstance(end_label, str) else end_label
    nxt = F.col(next_start_label) if isinstance(next_start_label, str) else next_start_label
    marker = F.col(next_marker) if isinstance(next_marker, str) else next_marker
    return F.coalesce(
        marker.isNotNull() & (match_key(end_label) != match_key(nxt)), F.lit(False)
    )


def continuity_gaps(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    id_col: str,
    start_label: str,
    end_label: str,
    bucket: Column | None = None,
) -> DataFrame:
    """Rows whose successor within the entity starts elsewhere.

    Returns the input columns plus ``next_id``, ``next_start_label`` and
    ``gap`` (boolean), keeping every row so callers can filter or count.
    """
    paired = next_in_sequence(
        df, keys, order_by,
        {"next_id": id_col, "next_start_label": start_label}, bucket=bucket,
    )
    return paired.withColumn("gap", is_gap(end_label, "next_start_label", "next_id"))


def prefix_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    out: str,
    how: str = "sum",
    inclusive: bool = True,
    bucket: Column | str | None = None,
) -> DataFrame:
    """Running sum or maximum of ``value`` along each entity's sequence.

    ``inclusive`` counts the row itself; otherwise only earlier rows (NULL for
    a maximum with no earlier row, 0 for a sum). With ``bucket`` (a column that
    does not decrease along ``order_by``) the running value is computed inside
    each (entity, bucket) and then offset by the total of the entity's earlier
    buckets, taken from a table of one row per bucket, so a busy entity is
    spread over many tasks; ``"range"`` uses :func:`range_buckets`. Rows with
    a NULL key each form their own sequence.
    """
    keys, order_by = list(keys), list(order_by)
    if isinstance(bucket, str) and bucket == "range":
        df, bucket = range_buckets(df, keys, order_by)
        return prefix_aggregate(df, keys, order_by, value, out, how, inclusive,
                                bucket).drop("_range")
    agg = {"sum": F.sum, "max": F.max}[how]
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    salt = F.xxhash64(*order_by)
    upper = 0 if inclusive else -1
    if bucket is None:
        w = Window.partitionBy(*keys, F.when(~keyed, salt)).orderBy(*order_by)
        running = agg(value).over(w.rowsBetween(Window.unboundedPreceding, upper))
        result = df.withColumn(out, running)
    else:
        staged = df.withColumn("_bucket", F.when(keyed, bucket).otherwise(salt))
        w = Window.partitionBy(*keys, "_bucket").orderBy(*order_by)
        staged = staged.withColumn(
            "_local", agg(value).over(w.rowsBetween(Window.unboundedPreceding, upper)))
        totals = staged.where(keyed).groupBy(*keys, "_bucket").agg(agg(value).alias("_total"))
        wb = Window.partitionBy(*keys).orderBy("_bucket")
        totals = totals.select(
            *keys, "_bucket",
            agg("_total").over(wb.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
        joined = staged.join(totals, [*keys, "_bucket"], "left")
        if how == "sum":
            running = F.coalesce("_before", F.lit(0)) + F.coalesce("_local", F.lit(0))
        else:
            running = F.greatest("_before", "_local")
        result = joined.withColumn(out, running).drop("_bucket", "_local", "_before")
    if how == "sum":
        result = result.withColumn(out, F.coalesce(F.col(out), F.lit(0)))
    return result
