"""The leg change feed: deduplication, validation and merging into legs.

A change row is an after-image. ``U`` and ``I`` both write every changed
column, so a leg's final state depends only on

* its last change in (``changed_at``, ``change_id``) order: a ``D`` removes
  the leg, a ``U`` or ``I`` supplies the changed columns and ``updated_at``;
* whether any ``I`` or ``D`` occurred (or the leg was not in ``legs``): then
  the columns the feed does not carry are NULL, otherwise they stay as stored.

Both are aggregates that are associative, commutative and idempotent (a
maximum and a logical or), so the merge is one partial aggregation per leg
and one join, it ignores re-delivered rows and arrival order, and the same
summary can be folded batch by batch in a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legaudit.functions.expressions import is_completed
from legaudit.schema import CHANGE_COLUMNS, LEGS

#: Operations a change row may carry, compared exactly.
OPS = ("U", "I", "D")


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id; re-delivered rows are identical copies."""
    return changes.dropDuplicates(["change_id"])


def applicable(changes: DataFrame) -> DataFrame:
    """Distinct change rows whose operation is exactly U, I or D."""
    return changes.dropDuplicates().where(F.col("op").isin(list(OPS)))


def change_summary(changes: DataFrame) -> DataFrame:
    """Per leg: its last change (all values) and whether an I or D occurred.

    Columns: ``leg_id``, ``last`` (struct ordered by changed_at, change_id,
    holding op and the changed columns) and ``reset`` (boolean).
    """
    last = F.max(F.struct("changed_at", "change_id", "op", *CHANGE_COLUMNS))
    return (changes.groupBy("leg_id")
            .agg(last.alias("last"), F.max(F.col("op").isin("I", "D")).alias("reset")))


def fold_summaries(summaries: DataFrame) -> DataFrame:
    """Combine several change summaries of the same legs into one."""
    return (summaries.groupBy("leg_id")
            .agg(F.max("last").alias("last"), F.max("reset").alias("reset")))


def apply_summary(legs: DataFrame, summary: DataFrame) -> DataFrame:
    """Legs after their summarised changes: updated, inserted or removed."""
    s = summary.select(F.col("leg_id").alias("_leg"), "last", "reset")
    joined = legs.withColumn("_stored", F.lit(True)).join(
        s, F.col("leg_id") == F.col("_leg"), "full_outer")
    changed = F.col("_leg").isNotNull()
    keep_rest = F.col("_stored").isNotNull() & ~F.coalesce(F.col("reset"), F.lit(False))
    out = []
    for field in LEGS.fields:
        name = field.name
        if name == "leg_id":
            value: Column = F.coalesce(F.col("leg_id"), F.col("_leg"))
        elif name in CHANGE_COLUMNS:
            value = F.when(changed, F.col(f"last.{name}")).otherwise(F.col(name))
        elif name == "updated_at":
            value = F.when(changed, F.col("last.changed_at")).otherwise(F.col(name))
        else:
            value = F.when(~changed | keep_rest, F.col(name))
        out.append(value.cast(field.dataType).alias(name))
    alive = ~changed | (F.col("last.op") != "D")
    return joined.where(alive).select(*out)


def merge_changes(legs: DataFrame, changes: DataFrame) -> DataFrame:
    """Legs with the change feed applied (repeats and unknown operations ignored)."""
    return apply_summary(legs, change_summary(applicable(changes)))


def quarantine_changes(changes: DataFrame, legs: DataFrame) -> DataFrame:
    """Every distinct change with the first reason it cannot be applied, or NULL.

    ``bad_op``: the operation is not exactly U, I or D; ``end_before_start``;
    ``unknown_leg``: a U or D for a leg neither stored nor inserted by the feed.
    """
    rows = distinct_changes(changes)
    known = (legs.select("leg_id")
             .unionByName(changes.where(F.col("op") == "I").select("leg_id"))
             .distinct().withColumn("_known", F.lit(True)))
    rows = rows.join(known, "leg_id", "left")
    reason = (F.when(~F.col("op").isin(list(OPS)), F.lit("bad_op"))
              .when(F.col("end_ts") < F.col("start_ts"), F.lit("end_before_start"))
              .when(F.col("op").isin("U", "D") & F.col("_known").isNull(),
                    F.lit("unknown_leg")))
    return rows.withColumn("reason", reason).drop("_known")


def extract_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """The change feed between two extracts of the legs: one row per leg that differs.

    ``D`` for a leg that only the old extract holds, with its old values; ``I`` for one that
    only the new extract holds, or that differs in a column an update cannot set; else ``U``.
    Values compare exactly, NULL equals NULL. ``changed_at`` is the new ``updated_at``, and
    ``changed_columns`` names what differs where both extracts hold the leg.
    """
    names = [field.name for field in LEGS.fields if field.name != "leg_id"]

    def rows(df: DataFrame, side: str) -> DataFrame:
        return df.select("leg_id", F.struct(*names).alias(side))

    both = rows(old, "old").join(rows(new, "new"), "leg_id", "full_outer")
    both = both.where(~F.col("old").eqNullSafe(F.col("new")))
    paired = F.col("old").isNotNull() & F.col("new").isNotNull()
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), F.lit(name)) for name in sorted(names)]))
    fixed = [F.lit(name) for name in names if name not in CHANGE_COLUMNS and name != "updated_at"]
    op = (F.when(F.col("new").isNull(), F.lit("D"))
          .when(~paired | F.arrays_overlap(changed, F.array(*fixed)), F.lit("I")).otherwise(F.lit("U")))
    return both.select(
        "leg_id", op.alias("op"), F.col("new.updated_at").alias("changed_at"),
        *[F.when(F.col("new").isNull(), F.col(f"old.{name}")).otherwise(F.col(f"new.{name}")).alias(name)
          for name in CHANGE_COLUMNS],
        F.when(paired, changed).alias("changed_columns"))


def check_legs(legs: DataFrame, cities: DataFrame) -> DataFrame:
    """Every leg with the first ``reason`` it breaks basic consistency, or NULL.

    ``end_before_start``; ``no_end``: completed without an end time; ``unknown_start_city``.
    """
    known = cities.select(F.col("city_id").alias("_city")).distinct()
    reason = (F.when(F.col("end_ts") < F.col("start_ts"), F.lit("end_before_start"))
              .when(is_completed() & F.col("end_ts").isNull(), F.lit("no_end"))
              .when(F.col("_city").isNull(), F.lit("unknown_start_city")))
    return (legs.join(known, F.col("start_city_id") == F.col("_city"), "left")
            .withColumn("reason", reason).drop("_city"))
