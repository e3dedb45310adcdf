"""Merkle manifests: one digest for a whole dataset, and a short proof for each of its rows.

Rows are ranked in a fixed order, and a rank's digits to the base of three name
a row's place in the tree.  Within a block of ``BLOCK`` nodes the digits are
grouped away one after the other; every group becomes a node that holds its
children, so a block ends as one row with its subtree nested inside.  The tops
of the blocks are ranked and nested in the same way until one node is left.
On the way back each level is unfolded, and every child takes the digests
beside it along.  Only whole blocks are joined with the way above them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

#: Children of a node.
FAN = 3
#: Digits grouped away within one block.
DIGITS = 6
#: Nodes nested in one row.
BLOCK = FAN**DIGITS

_STEP = "array<struct<before string, after string>>"


def digest(*parts: Column) -> Column:
    """Hexadecimal SHA-256 of the parts one after the other."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row: for each value its length in bytes, a colon and the value as text; a dash for null."""
    text = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text])


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def siblings(proof: Column) -> Column:
    """All digests of a proof in one text, from the leaf's level to the root's, left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def _ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's rank in its tree, ``at``, and the tree's number of nodes, ``n``.

    The nodes are sorted by ranges, so a tree may lie in many tasks.  Ranks are
    places within a task plus what earlier tasks hold of the tree.
    """
    split = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    split = stored(split.withColumn("place", F.monotonically_increasing_id()), "sorted-nodes")
    task = F.shiftright("place", 33)
    held = split.groupBy("tree", task.alias("task")).agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    held = held.select(
        "tree", "task", F.sum("rows").over(tree).alias("n"),
        (F.sum("rows").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, 0)) - F.col("rows") - F.col("first")).alias("shift"),
    )
    joined = split.withColumn("task", task).join(held, ["tree", "task"])
    return joined.withColumn("at", F.col("place") + F.col("shift")).drop("place", "task", "shift")


def _nest(nodes: DataFrame) -> DataFrame:
    """One row per block of nodes, with its subtree in ``node``.

    Takes ``tree``, ``at``, ``n``, ``hash`` and any other columns, which stay with their node.
    """
    digits = [f"digit{k}" for k in range(DIGITS)]
    own = [c for c in nodes.columns if c not in ("tree", "at", "n")]
    block = F.floor(F.col("at") / BLOCK).alias("block")
    split = nodes.select("tree", "n", block, *[(F.floor(F.col("at") / FAN**k) % FAN).cast("int").alias(digits[k]) for k in range(DIGITS)], F.struct(*own).alias("node"))
    # Every grouping below keeps the block among its keys, so this is the only shuffle.
    split = split.repartition("tree", "block")
    for k, digit in enumerate(digits):
        runs = split.groupBy("tree", "n", "block", *digits[k + 1 :]).agg(F.array_sort(F.collect_list(F.struct(F.col(digit).alias("digit"), "node"))).alias("run"))
        hashes = F.array_join(F.transform("run", lambda c: c["node"]["hash"]), "")
        # A tree ends where one node is left; from there on its top is passed through.
        top = F.when(F.col("n") > FAN**k, digest(hashes)).otherwise(hashes)
        split = runs.select("tree", "n", "block", *digits[k + 1 :], F.struct(top.alias("hash"), F.transform("run", lambda c: c["node"]).alias("children")).alias("node"))
    return stored(split, "blocks")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """Nest nodes, then the tops of their blocks, until each tree is one block."""
    levels = [_nest(nodes)]
    while (levels[-1].agg(F.max("n")).first()[0] or 0) > BLOCK:
        tops = levels[-1].select("tree", F.col("block").alias("at"), F.ceil(F.col("n") / BLOCK).alias("n"), F.col("node.hash").alias("hash"))
        levels.append(_nest(tops))
    return levels


def _unfold(blocks: DataFrame, way: DataFrame) -> DataFrame:
    """The nodes of all blocks, each with the columns of its block's ``way`` and its proof."""
    nodes = blocks.join(way, ["tree", "block"])
    keep = [c for c in way.columns if c not in ("tree", "block", "proof")]
    for k in reversed(range(DIGITS)):
        beside = lambda lo, length: F.array_join(F.transform(F.slice("node.children", lo, length), lambda c: c["hash"]), "")
        step = lambda i: F.struct(beside(F.lit(1), i).alias("before"), beside(i + 2, F.lit(FAN)).alias("after"))
        child = lambda c, i: F.struct(
            (F.col("rank") * FAN + i).alias("rank"), c.alias("node"), F.when(F.col("n") > FAN**k, F.concat(F.array(step(i)), "proof")).otherwise(F.col("proof")).alias("proof")
        )
        if "rank" not in nodes.columns:
            nodes = nodes.withColumn("rank", F.col("block"))
        nodes = nodes.select("tree", "n", *keep, F.inline(F.transform("node.children", child)))
    return nodes


def _paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Carry ``tops`` (per tree: the proof above it and other columns) down to the nodes of the first level."""
    way = tops.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(levels):
        nodes = _unfold(blocks, way)
        way = nodes.select("tree", F.col("rank").alias("block"), *[c for c in tops.columns if c != "tree"])
    return nodes


def seal(documents: DataFrame, columns: list[str], tree_col: str, id_col: str, keep: list[str] | None = None) -> DataFrame:
    """Digests and proofs of all rows.

    Every row is a leaf, the digest of its ``columns``.  The leaves of each
    value of ``tree_col`` in the order of ``id_col`` form a tree, and so do the
    trees' roots in the order of that value (null first, then by bytes).

    Columns: the id, those in ``keep``, ``leaf``, ``subroot`` (of the row's
    tree), ``root`` (of everything) and ``proof``: per level, from the leaf up,
    the digests ``before`` and ``after`` the row's own node.

    Null ids come first and rows with equal ids in the order of their digests,
    so repeated rows are leaves of their own.  Null and empty values have
    different digests.  An empty table gives an empty result.  Columns that are
    not named are not read, and names of kept columns may clash with any other
    but ``leaf``, ``subroot``, ``root`` and ``proof``.
    """
    keep = keep or []
    tree = F.when(F.col(tree_col).isNull(), "").otherwise(F.concat(F.lit("="), F.col(tree_col).cast("string")))
    leaves = documents.select(tree.alias("tree"), row_digest(*map(F.col, columns)).alias("hash"), F.struct(F.col(id_col).alias("id"), *[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)]).alias("row"))
    leaves = stored(leaves, "leaves")
    rows = _levels(_ranked(leaves, ["row.id", "hash"]))
    subroots = stored(rows[-1].select("tree", F.col("node.hash").alias("hash")), "subroots")
    trees = _levels(_ranked(subroots.select(F.lit("").alias("tree"), "hash", F.col("tree").alias("name")), ["name"]))
    top = trees[-1].select("tree", F.col("node.hash").alias("root"), F.array().cast(_STEP).alias("proof"))
    above = _paths(trees, top).select(F.col("node.name").alias("tree"), F.col("node.hash").alias("subroot"), "root", "proof")
    return _paths(rows, stored(above, "tree-proofs")).select(
        F.col("node.row.id").alias(id_col), *[F.col(f"node.row.k{i}").alias(c) for i, c in enumerate(keep)], F.col("node.hash").alias("leaf"), "subroot", "root", "proof"
    )
