"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each row.

The rows of every group (such as a source) are the leaves of a tree in which up to
``WIDTH`` neighbours share a parent; the roots of the groups are the leaves of one
more tree. A row's proof holds the digests beside its way up, so that anyone with
the row, its proof and the root can tell whether the row is unchanged.

A tree is built from row numbers. Their lowest digits are grouped away one after
the other, and each step nests the children in their parent. That happens within
blocks of a fixed number of rows, so that one shuffle serves all steps of a block,
and no row of Spark's grows with the data. The tops of the blocks are numbered and
nested in the same way until one is left. On the way back, every block gets the
digests above it and hands them down through its nested children.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.shared import saved

WIDTH = 3
# Digits of the row number that are grouped away within a block: 3**6 rows.
BLOCK_DIGITS = 6
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined parts, in lower-case hexadecimal digits."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row: each value with its length in bytes before it, ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts])


def numbered(rows: DataFrame) -> DataFrame:
    """Adds ``at`` (0, 1, ...) and ``size`` per ``tree`` to ``rows``, which are ordered by ``place`` and must be saved.

    Ranges of rows are counted apart, so that neither a large tree nor a long
    table is numbered in one task.
    """
    order = ["tree", "place"]
    ranges = saved(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("line"))
    )
    counts = ranges.groupBy("tree", "range").agg(F.min("line").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("tree")
    before = F.sum("rows").over(whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("tree", "range", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("size"))
    return ranges.join(starts, ["tree", "range"]).withColumn("at", F.col("line") + F.col("shift")).select(*rows.columns, "at", "size")


def nest(nodes: DataFrame, below: int) -> DataFrame:
    """Blocks of ``nodes`` (``tree``, ``at``, ``size``, ``node``), each with its top node.

    ``node`` is a struct with the digest ``h``. ``below`` is the height of ``nodes``
    over the leaves; a tree ends where one node is left, so at that height its top is
    passed on as it is.
    """
    digits = [F.pmod(F.floor(F.col("at") / WIDTH**i), F.lit(WIDTH)).cast("int").alias(f"d{i}") for i in range(BLOCK_DIGITS)]
    block = F.floor(F.col("at") / WIDTH**BLOCK_DIGITS)
    nested = nodes.select("tree", block.alias("block"), "size", *digits, "node").repartition("tree", "block")
    for i in range(BLOCK_DIGITS):
        children = F.array_sort(F.collect_list(F.struct(F.col(f"d{i}").alias("digit"), "node")))
        parents = nested.groupBy("tree", "block", "size", *[f"d{j}" for j in range(i + 1, BLOCK_DIGITS)]).agg(children.alias("children"))
        joined = digest(F.concat_ws("", F.transform("children", lambda c: c.node.h)))
        top = F.when(F.col("size") > WIDTH ** (below + i), joined).otherwise(F.col("children")[0].node.h)
        nested = parents.withColumn("node", F.struct(top.alias("h"), "children")).drop("children")
    return nested


def handed_down(node: Column, steps: Column, size: Column, height: int, digits: int) -> Column:
    """All nodes ``digits`` steps below ``node``, each with the digests beside its way up."""
    if digits == 0:
        return F.array(F.struct(node.alias("node"), steps.alias("steps")))

    def child(c: Column) -> Column:
        beside = lambda keep: F.concat_ws("", F.transform(F.filter(node.children, keep), lambda other: other.node.h))
        step = F.struct(beside(lambda other: other.digit < c.digit).alias("before"), beside(lambda other: other.digit > c.digit).alias("after"))
        own = F.when(size > WIDTH ** (height - 1), F.concat(F.array(step), steps)).otherwise(steps)
        return handed_down(c.node, own, size, height - 1, digits - 1)

    return F.flatten(F.transform(node.children, child))


def climb(rows: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The top (``tree``, ``node``) of every tree of numbered ``rows``, and the saved blocks of every tier, lowest first."""
    tiers, nodes = [], rows
    while True:
        tiers.append(saved(nest(nodes, BLOCK_DIGITS * len(tiers))))
        if not tiers[-1].where(F.col("block") > 0).take(1):
            return tiers[-1].select("tree", F.struct("node.h").alias("node")), tiers
        nodes = tiers[-1].select("tree", F.col("block").alias("at"), "size", F.struct("node.h", F.col("block").alias("at")).alias("node"))


def descend(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The nodes at the foot of ``tiers`` with their ``steps``; ``above`` has those of each ``tree`` and what goes with them.

    Rows meet the digests above them by whole blocks.
    """
    extra = [c for c in above.columns if c not in ("tree", "steps")]
    above = above.withColumn("block", F.lit(0).cast("long"))
    for tier in reversed(range(len(tiers))):
        found = tiers[tier].join(above, ["tree", "block"])
        leaves = handed_down(F.col("node"), F.col("steps"), F.col("size"), BLOCK_DIGITS * (tier + 1), BLOCK_DIGITS)
        found = found.select("tree", *extra, F.explode(leaves).alias("leaf")).select("tree", *extra, "leaf.*")
        above = found.select("tree", F.col("node.at").alias("block"), *extra, "steps") if tier else found
    return above


def folded(leaf: Column, steps: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(steps, leaf, lambda h, step: digest(step.before, h, step.after))


def with_proofs(rows: DataFrame, group: str = "source", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``steps``, the proof of each row's digest ``leaf``.

    Each step has the joined digests ``before`` and ``after`` the row's way up, from
    its own neighbours to those of its group. All other columns stay; columns that
    already have one of these three names are replaced.

    Groups and rows are in ascending order, nulls first. Rows with equal ``order``
    are ordered by their digest, and rows equal in both stand side by side, each as a leaf of its own.
    An empty table gives an empty one.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    place = F.struct(F.col(order), F.col(leaf), F.monotonically_increasing_id())
    row = F.struct(*[c for c in rows.columns if c not in ("subroot", "root", "steps")])
    leaves = saved(rows.select(tree.alias("tree"), place.alias("place"), F.struct(F.col(leaf).alias("h"), row.alias("row")).alias("node")))
    subroots, tiers = climb(numbered(leaves).select("tree", "at", "size", "node"))
    groups = saved(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("place"), F.struct("node.h", F.col("tree").alias("group")).alias("node")))
    root, group_tiers = climb(numbered(groups).select("tree", "at", "size", "node"))
    step = "array<struct<before: string, after: string>>"
    above = descend(group_tiers, root.select("tree", F.col("node.h").alias("root"), F.array().cast(step).alias("steps")))
    above = above.select(F.col("node.group").alias("tree"), F.col("node.h").alias("subroot"), "root", "steps")
    return descend(tiers, above).select("node.row.*", "subroot", "root", "steps")


def proof_digest(steps: Column) -> Column:
    """One digest for a whole proof."""
    return digest(F.concat_ws("", F.transform(steps, lambda step: F.concat(step.before, step.after))))
