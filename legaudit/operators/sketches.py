"""Approximate summaries that bound their own error."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(df: DataFrame, keys: Sequence[str], support: float,
                   error: float) -> DataFrame:
    """Keys occurring in more than ``support * N`` rows, with estimated counts.

    Spark's sketch of frequent items keeps a number of counters that depends on ``error`` only,
    so no exact count of every key is built. Every key above ``support * N`` is returned; no
    key below ``(support - error) * N`` is; each ``est`` is within ``error * N`` of the true
    count (over, never under). Rows with a NULL key are counted in ``N`` but never reported.
    """
    keyed = F.lit(True)
    for key in keys:
        keyed = keyed & F.col(key).isNotNull()
    most = math.ceil(1 / (support - error))  # no more keys can be as frequent
    rows = df.select(F.when(keyed, F.to_json(F.struct(*keys))).alias("item"))
    # The sketch is off by at most 3.5 / (its counters) of the rows.
    sketch = F.expr(f"approx_top_k(item, {most}, {max(most, math.ceil(3.5 / error))})")
    found = (rows.agg(sketch.alias("top"), F.count(F.lit(1)).alias("rows"))
             .select("rows", F.explode("top").alias("top")).select("rows", "top.*"))
    return (found.where(F.col("item").isNotNull() & (F.col("count") > support * F.col("rows")))
            .select(F.from_json("item", df.select(*keys).schema).alias("key"), F.col("count").alias("est"))
            .select("key.*", "est"))


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``.

    The one-row side is a global aggregate, so its broadcast size is fixed.
    """
    return (df.withColumn("_one", F.lit(1))
            .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one")
            .drop("_one"))
