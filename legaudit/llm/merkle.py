"""Manifests of a dataset: one root digest, and for each row the way from its leaf to that root.

Rows are leaves of a tree per group, in the order of their keys; the roots of the groups are
the leaves of one more tree. With a row's steps anyone can recompute the root from that row
alone, so a saved manifest tells which rows of a copy were changed.

Every level is joined with itself: the later nodes of each run compute the place of its first
node, which meets them by an equi-join and emits the parent. Keys of the joins are (tree,
place), so that a group with most of the rows is spread evenly. The digests of a run are kept
once, with its parent, and reach the leaves only where their steps are used.

Digests are lower-case hexadecimal SHA-256 of text; inner nodes digest the concatenated text
of their children's digests.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legaudit.operators.sequence import prefix_aggregate
from legaudit.session import ensure_checkpoint_dir

#: Children of an inner node; the last run of a level may have fewer, even one.
FANOUT = 8

#: Characters of a digest.
_DIGEST = 64

_STEPS = "array<struct<before:string,after:string>>"


@dataclass(frozen=True)
class Manifest:
    """The trees of a dataset, as tables that grow with its rows.

    ``leaves``: ``tree``, ``place``, ``digest`` and ``key`` of every row. ``levels``: the inner
    nodes from the bottom up, with the ``run`` of digests below each. ``groups``: for each tree
    its ``height``, ``subroot``, the ``root`` of all and the ``steps`` between them.
    """

    key: str
    leaves: DataFrame
    levels: list[DataFrame]
    groups: DataFrame


def leaf_digest(*columns: Column | str) -> Column:
    """The digest of a row's values: each its length in bytes, ``:`` and its text; ``-`` for null."""
    values = [F.col(c) if isinstance(c, str) else c for c in columns]
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
        for text in texts]), 256)


def fold(leaf: Column | str, steps: Column | str = "steps") -> Column:
    """The root that a leaf leads to by the given steps."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(steps, leaf, lambda digest, step: F.sha2(
        F.concat(step["before"], digest, step["after"]), 256))


def siblings_digest(steps: Column | str = "steps") -> Column:
    """One digest of all siblings on a leaf's way to the root, in order."""
    return F.sha2(F.array_join(F.transform(
        steps, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _climb(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The inner levels above ``leaves``, and each tree's ``height`` and root ``digest``."""
    top = leaves.agg(F.max("place")).first()[0] or 0
    slot, alone = F.col("place") % FANOUT, (F.col("place") == 0) & F.col("others").isNull()
    levels, roots, nodes = [], None, leaves
    while True:
        others = nodes.where(slot > 0).groupBy("tree", (F.col("place") - slot).alias("place")).agg(
            F.sort_array(F.collect_list(F.struct(slot.alias("slot"), "digest"))).alias("others"))
        firsts = nodes.where(slot == 0).select("tree", "place", "digest").join(
            others, ["tree", "place"], "left").checkpoint()
        found = firsts.where(alone).select("tree", F.lit(len(levels)).alias("height"), "digest")
        roots = found if roots is None else roots.unionByName(found)
        if not top:
            return levels, roots
        run = F.concat("digest", F.coalesce(F.array_join("others.digest", ""), F.lit("")))
        nodes = firsts.where(~alone).select(
            "tree", F.expr(f"place div {FANOUT}").alias("place"), F.sha2(run, 256).alias("digest"), run.alias("run"))
        levels.append(nodes)
        top //= FANOUT


def _descend(leaves: DataFrame, levels: list[DataFrame], groups: DataFrame) -> DataFrame:
    """Leaves with the columns of ``groups``, whose ``steps`` are extended down to each leaf."""
    carried = [name for name in groups.columns if name not in ("tree", "height", "steps")]
    parents = None
    for height, level in reversed(list(enumerate([leaves, *levels]))):
        out = level.where(F.col("place") == 0).join(groups.where(F.col("height") == height).drop("height"), "tree")
        if parents is not None:
            before = F.col("parent_run").substr(F.lit(1), F.col("slot") * _DIGEST)
            after = F.col("parent_run").substr((F.col("slot") + 1) * _DIGEST + 1, F.lit(FANOUT * _DIGEST))
            step = F.array(F.struct(before.alias("before"), after.alias("after"))).cast(_STEPS)
            below = level.withColumns({
                "parent": F.expr(f"place div {FANOUT}"), "slot": (F.col("place") % FANOUT).cast("int")})
            out = out.unionByName(below.join(parents, ["tree", "parent"]).withColumn(
                "steps", F.concat(step, "steps")).drop("parent", "slot", "parent_run"))
        parents = out
        if height:
            parents = out.select("tree", F.col("place").alias("parent"), F.col("run").alias("parent_run"),
                                 "steps", *carried)
    return parents


def _placed(leaves: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Leaves with their ``place`` in their ``tree``, from 0, counted over balanced ranges."""
    return prefix_aggregate(leaves.withColumn("one", F.lit(1).cast("long")), ["tree"], order_by, "one",
                            "place", inclusive=False, bucket="range").drop("one").checkpoint()


def manifest(docs: DataFrame, columns: Sequence[str], key: str = "doc_id", group: str = "lang") -> Manifest:
    """The manifest of a dataset; ``columns`` are what a leaf covers, others are not read.

    Leaves of a group ascend by ``key`` (null first), those with equal keys by digest; groups
    ascend by the UTF-8 bytes of their names, null first. Repeated rows each have a leaf. A
    dataset without rows has a manifest without leaves.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    tree = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))  # null first
    leaves = _placed(docs.select(tree.alias("tree"), F.col(key).alias("key"),
                                 leaf_digest(*columns).alias("digest")), ["key", "digest"])
    levels, subroots = _climb(leaves)
    groups = _placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "height", "digest"), ["key"])
    upper, root = _climb(groups)
    root = root.select("tree", "height", F.col("digest").alias("root"),
                       F.array().cast(_STEPS).alias("steps"))
    groups = _descend(groups.withColumnRenamed("height", "own_height"), upper, root).select(
        F.col("key").alias("tree"), F.col("own_height").alias("height"), F.col("digest").alias("subroot"),
        "root", "steps")
    return Manifest(key, leaves, levels, groups.checkpoint())


def proofs(saved: Manifest) -> DataFrame:
    """Every row's key, ``leaf``, ``subroot``, ``root`` and ``steps`` from leaf to root.

    Each step has the joined digests of the siblings ``before`` and ``after``.
    """
    return _descend(saved.leaves, saved.levels, saved.groups).select(
        F.col("key").alias(saved.key), F.col("digest").alias("leaf"), "subroot", "root", "steps")


def verify(saved: Manifest, docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The :func:`proofs` with the ``folded_root`` of each row as ``docs`` has it, and ``verified``.

    ``verified`` is false for changed and for missing rows. Rows with equal keys are compared in
    the order of their digests. Rows that the manifest does not know are not returned.
    """
    copy = "row_number() over (partition by {0} order by {1})"
    now = docs.select(F.col(saved.key).alias("now_key"), leaf_digest(*columns).alias("now"))
    now = now.withColumn("now_copy", F.expr(copy.format("now_key", "now")))
    same = F.col("key").eqNullSafe(F.col("now_key")) & (F.col("copy") == F.col("now_copy"))
    leaves = saved.leaves.withColumn("copy", F.expr(copy.format("key", "digest"))).join(now, same, "left")
    return (_descend(leaves.drop("copy", "now_key", "now_copy"), saved.levels, saved.groups)
            .withColumn("folded_root", fold("now"))
            .select(F.col("key").alias(saved.key), F.col("digest").alias("leaf"), "subroot", "root", "steps",
                    "folded_root", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")))
