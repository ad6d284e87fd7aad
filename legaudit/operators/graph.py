"""Graph algorithms as iterated DataFrame joins and aggregations.

Each round is a distributed join plus a group-by; only a count of what changed
returns to the Spark driver to decide whether another round is needed. Each round's
result is saved with a reliable checkpoint in the shared checkpoint folder, so
a round is computed once, the plan does not grow with the rounds, and a lost
executor never sends the job back to the first round.

* ``connected_components`` alternates the large-star and small-star steps of
  Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014),
  which converge in O(log^2 n) rounds; every node ends up pointing at the
  smallest node of its component.
* ``shortest_paths`` runs Bellman-Ford from many sources at once, relaxing
  only the distances that improved in the previous round; ties in distance
  are broken by the number of edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legaudit.session import ensure_checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("_m"))
    least = least.withColumn("_m", F.least("_m", "u"))
    out = both.where(F.col("v") > F.col("u")).join(least, "u")
    return out.select(F.col("v").alias("u"), F.col("_m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = oriented.groupBy("u").agg(F.min("v").alias("_m"))
    linked = oriented.join(least, "u")
    spokes = linked.where(F.col("v") != F.col("_m")).select(
        F.col("v").alias("u"), F.col("_m").alias("v"))
    hub = least.select("u", F.col("_m").alias("v"))
    return spokes.unionByName(hub).distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node either has one edge to a smaller node or only edges from larger ones."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("down")).union(edges.select("v", F.lit(0)))
    ends = ends.groupBy("node").agg(F.sum("down").alias("down"), F.count("*").alias("degree"))
    return ends.where("down > 0 and degree > 1").isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its component's smallest node) for every node.

    ``nodes`` has a column ``node``; ``edges`` has ``u`` and ``v`` (direction
    is ignored, self-loops are allowed).
    """
    current = edges.where(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    current = _cut(current)
    while not _all_stars(current):
        current = _cut(_small_star(_large_star(current)))
    pointers = current.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("_to"))
    out = nodes.select("node").distinct().join(pointers, "node", "left")
    return out.select("node", F.least("node", F.coalesce("_to", "node")).alias("component"))


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Least-weight directed paths from each source to every node it reaches.

    ``edges``: ``src``, ``dst``, ``weight`` (non-negative); ``sources``:
    ``source``. Returns ``source``, ``node``, ``dist`` and ``hops`` (the
    fewest edges among least-weight paths); a source reaches itself at 0.
    """
    edges = edges.groupBy("src", "dst").agg(F.min("weight").alias("weight"))
    best = sources.select("source").distinct().select(
        "source", F.col("source").alias("node"),
        F.lit(0).cast("long").alias("dist"), F.lit(0).alias("hops"))
    best = _cut(best)
    frontier = best
    while True:
        reached = (frontier.join(edges, frontier["node"] == edges["src"])
                   .select("source", F.col("dst").alias("node"),
                           (F.col("dist") + F.col("weight")).alias("dist"),
                           (F.col("hops") + 1).alias("hops")))
        offer = reached.groupBy("source", "node").agg(
            F.min(F.struct("dist", "hops")).alias("_o"))
        merged = best.join(offer, ["source", "node"], "full_outer")
        better = F.col("_o").isNotNull() & (
            F.col("dist").isNull()
            | (F.struct(F.col("_o.dist"), F.col("_o.hops")) < F.struct("dist", "hops")))
        merged = merged.select(
            "source", "node",
            F.when(better, F.col("_o.dist")).otherwise(F.col("dist")).alias("dist"),
            F.when(better, F.col("_o.hops")).otherwise(F.col("hops")).alias("hops"),
            better.alias("_better"))
        merged = _cut(merged)
        frontier = merged.where("_better").drop("_better")
        best = merged.drop("_better")
        if frontier.limit(1).count() == 0:
            break
    return best
