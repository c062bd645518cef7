"""A Merkle manifest of a table: one root hash, and for every row a proof that leads to it.

Rows are leaves. Those of one group, in order, form a tree in which every three nodes that
stand together become their parent; the roots of all groups form the last tree in the same
way. A row's proof lists the nodes beside its way to the root.

Trees are handled in blocks of neighbouring nodes with all that is above them within the
block. The nodes that a block lacks are the same for all its leaves: those beside the way
from the block's top to the root. They are fetched once a block, by one join, and the
proofs of its leaves are put together inside the block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.sources.sinks import stage

#: Nodes that become one parent, and the levels of one block (at most ARITY ** LEVELS leaves).
ARITY, LEVELS = 3, 6
BLOCK = ARITY**LEVELS
NO_PATH = "array<struct<left: string, right: string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts' UTF-8 bytes, one after the other."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*columns: Column) -> Column:
    """The leaf of a row: each value as its length in bytes, a colon and its text; a null as ``-``."""
    texts = [c.cast("string") for c in columns]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to by ``path``."""
    return F.aggregate(path, leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


def path_digest(path: Column) -> Column:
    """One hash of all nodes in a path, in order."""
    return digest(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""))


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``place`` in their tree, from 0, in ``order``.

    Trees are cut wherever tasks end, so one tree may fill many tasks. Only the number of
    rows that each task has of each tree is summed up across tasks.
    """
    spread = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = stage(spread.select("tree", "node", "item", F.monotonically_increasing_id().alias("row")), "ordered")
    ordered = ordered.withColumn("task", F.shiftright("row", 33))
    pieces = ordered.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    shifts = pieces.select("tree", "task", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift")).alias("s")
    same = F.col("o.tree").eqNullSafe(F.col("s.tree")) & (F.col("o.task") == F.col("s.task"))
    return ordered.alias("o").join(shifts, same).select("o.tree", "node", "item", (F.col("row") + F.col("shift")).alias("place"))


def _parents(level: Column) -> Column:
    n = F.ceil(F.size(level) / ARITY).cast("int")
    return F.transform(F.sequence(F.lit(0), n - 1), lambda k: digest(F.array_join(F.slice(level, k * ARITY + 1, ARITY), "")))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of ``nodes`` (tree, place, node, item): tree, place, items, levels and the top node.

    The first block of a tree ends where one node remains. Later ones, and a full one,
    have all their levels, since their tops have neighbours to meet or are the root.
    """
    members = F.array_sort(F.collect_list(F.struct("place", "node", "item")))
    grouped = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(members.alias("members"))
    size = F.size("members")
    needed = sum((F.when(size > ARITY**k, 1).otherwise(0) for k in range(LEVELS)), F.lit(0))
    height = F.when(F.col("block") > 0, LEVELS).otherwise(needed)
    grow = F.aggregate(
        F.array_repeat(F.lit(0), height), F.array(F.col("members.node")),
        lambda levels, _: F.concat(levels, F.transform(F.array(F.element_at(levels, -1)), _parents)),
    )
    blocks = grouped.select("tree", F.col("block").alias("place"), F.col("members.item").alias("items"), grow.alias("levels"))
    return stage(blocks, "blocks")


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of all trees, tier by tier, and the root of every tree (tree, node)."""
    tiers = []
    while True:
        tiers.append(_blocks(nodes))
        tops = tiers[-1].select("tree", "place", F.element_at("levels", -1)[0].alias("node"))
        if tops.where("place > 0").isEmpty():
            return tiers, tops.drop("place")
        nodes = tops.withColumn("item", F.col("place"))


def _beside(levels: Column, leaf: Column) -> Column:
    """The nodes to the left and right of a leaf's way up a block, level by level."""

    def step(level: Column, k: Column) -> Column:
        at = F.floor(leaf / F.pow(F.lit(ARITY), k)).cast("int")
        before = at % ARITY
        left, right = F.slice(level, at - before + 1, before), F.slice(level, at + 2, ARITY - 1 - before)
        return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), step)


def _descend(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf's item, node and path. ``above`` has the path from each tree's root on, and further columns."""
    further = [c for c in above.columns if c not in ("tree", "path")]

    def leaf(item: Column, k: Column) -> Column:
        path = F.concat(_beside(F.col("b.levels"), k), F.col("a.path"))
        return F.struct(item.alias("item"), F.col("b.levels")[0][k].alias("node"), path.alias("path"))

    above = above.withColumn("item", F.lit(0).cast("long"))
    for blocks in reversed(tiers):
        same = F.col("b.tree").eqNullSafe(F.col("a.tree")) & (F.col("b.place") == F.col("a.item"))
        met = blocks.alias("b").join(above.alias("a"), same)
        above = met.select("b.tree", *(f"a.{c}" for c in further), F.inline(F.transform("b.items", leaf)))
    return above


def prove(leaves: DataFrame, group: str, order: list[str], leaf: str = "leaf") -> DataFrame:
    """The proof of every row of ``leaves``, whose hash is in the column ``leaf``.

    Rows of one ``group`` form a tree in ascending ``order``; groups follow each other in
    ascending order; nulls are values that come first. Returns row (all columns of
    ``leaves`` in a struct, so that no name can clash), path (from the leaf up: the hashes
    left and right of its way, each side joined), subroot (of its group) and root. Equal rows
    are leaves of their own. Without rows there is no root and no result.
    """
    rows = stage(leaves.select(F.struct(*(F.col(f"`{c}`") for c in leaves.columns)).alias("item")), "leaves")
    ranks = [F.col("item")[c].alias(f"order{k}") for k, c in enumerate(order)]
    nodes = rows.select(F.col("item")[group].alias("tree"), F.col("item")[leaf].alias("node"), "item", *ranks)
    tiers, subroots = _climb(_numbered(nodes, [f"order{k}" for k in range(len(order))] + ["node"]))
    groups = subroots.select(F.lit(0).alias("tree"), "node", F.col("tree").alias("item"))
    top_tiers, root = _climb(_numbered(groups, ["item"]))
    last = root.select("tree", F.array().cast(NO_PATH).alias("path"), F.col("node").alias("root"))
    above = _descend(top_tiers, last).select(F.col("item").alias("tree"), "path", F.col("node").alias("subroot"), "root")
    return _descend(tiers, above).select(F.col("item").alias("row"), "path", "subroot", "root")
