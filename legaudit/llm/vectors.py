"""Near-duplicate embeddings by counting collisions of projections.

Equal vectors are merged first. The others are placed by several tables of random
projections: a table sorts vectors by the signs of a few projections and by the value of
one more. Two vectors collide in a table if their signs agree and their values lie within
a window centred on either. How often a pair at the threshold collides follows from its
angle, so the number of tables and the count that a pair must pass are set for the recall
wanted. Pairs that pass are verified by their cosine in double precision.

Vectors of one label and sign cell meet in one task. Cells of more than ``CELL`` vectors
are cut into parts, and each two parts meet in a task of their own. Tasks return link
counts and one edge per vector, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legaudit.operators.graph import connected_components
from legaudit.session import ensure_checkpoint_dir

CELL = 700
#: Chance of missing a pair whose cosine is exactly the threshold.
MISSED = 1e-5
#: Half a window, in standard deviations of the difference that a pair at the threshold has.
REACH = 3.0


def _tables(rows: int, cosine: float) -> tuple[int, int, int]:
    """Sign bits per table, number of tables, and collisions that a pair must have.

    Bits grow with the rows so that cells don't; tables grow with the bits.
    """
    bits = max(3, math.ceil(math.log2(max(rows, 1) / (3 * CELL))))
    meet = (1 - math.acos(cosine) / math.pi) ** bits * math.erf(REACH / math.sqrt(2))
    tables = 8
    while sum(math.comb(tables, k) * meet**k * (1 - meet)**(tables - k)
              for k in range(tables // 4)) > MISSED:
        tables += 4
    return bits, tables, tables // 4


def _project(bits: int, tables: int):
    """Task function: sign code and sort value of each usable vector in every table."""
    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes, values, usable = [], [], []
            for vector in batch["vector"]:
                vector = np.array([np.nan if x is None else x for x in vector], float)
                norm = np.linalg.norm(vector) if len(vector) else 0.0
                usable.append(bool(np.isfinite(norm) and norm > 0))
                if usable[-1]:
                    draw = _directions(len(vector), bits, tables)
                    placed = draw @ (vector / norm)
                    signs = placed[tables:].reshape(tables, bits) > 0
                    codes.append(signs @ (1 << np.arange(bits))), values.append(placed[:tables])
            yield batch[usable].assign(codes=codes, values=values)
    return project


def _directions(size: int, bits: int, tables: int, known: dict = {}) -> np.ndarray:
    """Random directions for vectors of one size, the same in every task."""
    if (size, bits, tables) not in known:
        known[size, bits, tables] = np.random.default_rng(size).normal(size=(tables * (1 + bits), size))
    return known[size, bits, tables]


def _compare(table: int, need: int, width: float, cosine: float, part: pd.DataFrame,
             other: pd.DataFrame | None) -> np.ndarray:
    """Which rows of ``part`` and ``other`` (or of ``part`` itself) this table links."""
    def of(rows: pd.DataFrame) -> tuple[np.ndarray, ...]:
        vectors = np.stack(rows["vector"]).astype(float)
        return (np.stack(rows["codes"]), np.stack(rows["values"]),
                vectors / np.linalg.norm(vectors, axis=1, keepdims=True))

    (codes, values, units), (codes2, values2, units2) = of(part), of(part if other is None else other)
    near = np.abs(values[:, None, table] - values2[None, :, table]) <= width
    if other is None:
        near &= ~np.tri(len(part), dtype=bool)
    one, two = np.nonzero(near)
    met = (codes[one] == codes2[two]) & (np.abs(values[one] - values2[two]) <= width)
    # The first table where a pair meets reports it, so that links are counted once.
    passed = (met.sum(axis=1) >= need) & (met.argmax(axis=1) == table)
    one, two = one[passed], two[passed]
    alike = np.einsum("ij,ij->i", units[one], units2[two]) >= cosine
    return np.stack([one[alike], two[alike]])


def _link(need: int, width: float, cosine: float):
    """Group function: for each linked vector its number of links and one edge."""
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        table, low, high = (int(rows[c].iloc[0]) for c in ("table", "low", "high"))
        if low == high:
            pairs = _compare(table, need, width, cosine, rows, None)
        else:
            first = (rows["own"] == low).to_numpy()
            at = [np.flatnonzero(first), np.flatnonzero(~first)]
            if not (len(at[0]) and len(at[1])):
                return pd.DataFrame({"id": [], "links": [], "root": []})
            found = _compare(table, need, width, cosine, rows[first], rows[~first])
            pairs = np.stack([at[0][found[0]], at[1][found[1]]])
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        links = np.bincount(pairs[0], copies[pairs[1]], len(ids)) + np.bincount(
            pairs[1], copies[pairs[0]], len(ids))
        root, before = ids.copy(), None
        while before is None or (root != before).any():
            before = root.copy()
            least = np.minimum(root[pairs[0]], root[pairs[1]])
            np.minimum.at(root, pairs[0], least)
            np.minimum.at(root, pairs[1], least)
        linked = links > 0
        return pd.DataFrame({"id": ids[linked], "links": links[linked].astype(int), "root": root[linked]})
    return link


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", cosine: float = 0.98) -> DataFrame:
    """Links between vectors of equal label whose cosine is at least ``cosine``.

    Returns one row per input row: the integer id, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable over links) and ``kept`` (whether
    that is its own). Vectors that are null, empty or zero or hold null or non-finite
    components, and those with a null label or id, link with nothing.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"),
                          F.col(label_col).alias("label"))
    distinct = (rows.where("id is not null and label is not null and vector is not null")
                .groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    bits, tables, need = _tables(rows.count(), cosine)
    kinds = {f.name: f.dataType.simpleString() for f in distinct.schema}
    schema = ", ".join(f"{name} {kind}" for name, kind in kinds.items())
    placed = distinct.mapInPandas(_project(bits, tables),
                                  f"{schema}, codes array<int>, values array<double>").checkpoint()
    cell = ["label", "size", "table", "code"]
    cells = placed.select("*", F.size("vector").alias("size"), F.posexplode("codes").alias("table", "code"))
    parts = cells.groupBy(cell).agg(F.ceil(F.count(F.lit(1)) / CELL).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    met = (cells.join(parts, cell).withColumn("own", own)
           .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .withColumns({"low": F.least("own", "with"), "high": F.greatest("own", "with")}))
    width = REACH * math.sqrt(2 - 2 * cosine)
    found = (met.groupBy(*cell, "low", "high")
             .applyInPandas(_link(need, width, cosine), "id bigint, links bigint, root bigint").checkpoint())
    groups = connected_components(placed.select(F.col("id").alias("node")),
                                  found.select(F.col("id").alias("u"), F.col("root").alias("v")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (placed.select("id", "label", "vector", "copies").join(links, "id", "left")
             .join(groups.withColumnRenamed("node", "id"), "id")
             .select("label", "vector", "component",
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    has_id = F.col("id").isNotNull()
    component = F.when(has_id, F.coalesce("component", "id"))
    links = F.when(has_id & F.col("links").isNotNull(), F.col("links")).otherwise(F.lit(0))
    return rows.join(known, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), links.alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
