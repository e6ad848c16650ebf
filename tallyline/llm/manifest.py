"""A Merkle manifest of a dataset, and the check of each document against it.

Every document is a leaf of its group's tree, and the groups' roots are the
leaves of one more tree, whose root stands for the whole dataset. The trees are
built and stored as node rows that name their parents. A recursive query then
climbs from every leaf: each step appends the siblings on the way and folds them
into the digest, until the root is reached.

A stored row covers ``LEVELS`` levels of its tree, so that even billions of
leaves are a few steps from the root. Nodes above many leaves are listed
several times, which spreads the leaves below them over tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.sinks.workdir import stored

LEVELS = 10
SPAN = 1 << LEVELS
# Leaves that meet one copy of a node row.
LEAVES_PER_COPY = 1 << 16

# Folds the siblings on a node's path into a digest, and puts them in a row.
FOLD = """aggregate({0}.path, {1}, (h, s) -> unhex(sha2(
    if(s.before, concat(lower(hex(s.hash)), lower(hex(h))), concat(lower(hex(h)), lower(hex(s.hash)))), 256)))"""
SIBLINGS = "aggregate({0}.path, {1}, (row, s) -> concat(row, s.hash))"
CLIMB = f"""
WITH RECURSIVE climb MAX RECURSION LEVEL 1000 AS (
  SELECT item, {FOLD.format("l", "l.found")} AS folded, {SIBLINGS.format("l", "X''")} AS proof,
         CAST(NULL AS BINARY) AS subroot, parent, xxhash64(item) AS draw, pmod(xxhash64(item), copies) AS copy
  FROM {{leaves}} l
  UNION ALL
  SELECT c.item, {FOLD.format("n", "c.folded")}, {SIBLINGS.format("n", "c.proof")},
         coalesce(c.subroot, n.subroot), n.parent, c.draw, pmod(c.draw, n.copies)
  FROM climb c JOIN {{nodes}} n ON c.parent = n.node AND c.copy = n.copy
)
SELECT item, folded, proof, subroot FROM climb WHERE parent IS NULL LIMIT ALL
"""


class Manifest(NamedTuple):
    """Stored ``leaves`` and ``nodes`` with links to their parents, and the ``root`` (None without documents)."""

    leaves: DataFrame
    nodes: DataFrame
    root: bytes | None


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _joined(left: Column, right: Column) -> Column:
    """The digest of two digests, written as hex text."""
    return F.unhex(F.sha2(F.concat(_hex(left), _hex(right)), 256))


def record_digest(*values: str | Column) -> Column:
    """SHA-256 of a record: of each value its length in bytes, a colon and the value, or ``-`` for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*sized), 256))


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their position ``at`` in their ``tree``, in the given order, and the tree's ``size``.

    The rows are sorted in ranges, and only one small row per tree and range is
    carried on, so no task gets a whole tree.
    """
    in_order = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(in_order.withColumn("place", F.monotonically_increasing_id()), "leaves-in-order").withColumn("part", F.shiftright("place", 33))
    parts = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = stored(parts.select("tree", "part", (before - F.col("first")).alias("start"), F.sum("n").over(tree).alias("size")), "tree-parts")
    return placed.join(starts, ["tree", "part"]).withColumn("at", F.col("place") + F.col("start")).drop("place", "part", "start")


def _levels(digests: Column, depth: Column) -> Column:
    """The nodes of ``depth`` levels above ``digests``, level by level, the digests first. A node without partner is hashed alone."""
    pair = lambda level: lambda i: _joined(F.get(level, 2 * i), F.coalesce(F.get(level, 2 * i + 1), F.lit(b"")))
    above = lambda level: F.transform(F.sequence(F.lit(0), F.shiftright(F.size(level) - 1, 1)), pair(level))
    steps = F.slice(F.sequence(F.lit(1), F.lit(LEVELS)), F.lit(1), depth)
    return F.aggregate(steps, F.array(digests), lambda levels, _: F.concat(levels, F.array(above(F.element_at(levels, -1)))))


def _linked(nodes: DataFrame, layer: int) -> DataFrame:
    """One layer of nodes (tree, size, at, hash, under, item) with the way to their parents.

    ``path`` lists the sibling on each level below the parent, and whether it
    stands before the node. ``copies`` tells how often the parent is listed.
    ``above`` is the parent's digest, given in one row of each parent, and
    ``total`` counts the leaves below it.
    """
    member = F.struct("at", "hash", "under", "item")
    group = F.shiftright("at", LEVELS).alias("group")
    grouped = nodes.groupBy("tree", "size", group).agg(F.sort_array(F.collect_list(member)).alias("members"), F.sum("under").alias("total"))
    depth = F.when(F.col("size") > SPAN, LEVELS).when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)

    def sibling(i: Column) -> Callable:
        place = lambda k: F.call_function("shiftright", i, k)
        partner = lambda level, k: F.coalesce(F.get(level, place(k).bitwiseXOR(F.lit(1))), F.lit(b""))
        return lambda level, k: F.struct(partner(level, k).alias("hash"), (place(k) % 2 == 1).alias("before"))

    def rows(levels: Column) -> Column:
        path = lambda i: F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), sibling(i))
        top = F.get(F.element_at(levels, -1), F.lit(0))
        return F.transform("members", lambda m, i: F.struct(m.alias("node"), path(i).alias("path"), F.when(i == 0, top).alias("above")))

    # Handing the levels to a function makes Spark compute them once a group, not once a member.
    made = F.get(F.transform(F.array(_levels(F.col("members.hash"), depth)), rows), F.lit(0))
    inner = F.concat(F.lit(f"/{layer + 1}/"), F.col("group").cast("string"), F.col("tree"))
    parent = F.when(F.col("size") > SPAN, inner).when(F.col("tree") != "", F.col("tree"))
    copies = F.ceil(F.col("total") / LEAVES_PER_COPY)
    linked = grouped.select("tree", "size", "group", "total", inner.alias("inner"), parent.alias("parent"), copies.alias("copies"), F.inline(made))
    return linked.select("*", "node.*").drop("node")


def _grown(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All layers of the trees whose lowest nodes are given, and the trees' roots."""
    layers, roots = [], []
    while not layers or not nodes.isEmpty():
        layers.append(stored(_linked(nodes, len(layers)), "tree-nodes"))
        tops = layers[-1].where(F.col("above").isNotNull())
        top = [F.col("above").alias("hash"), F.col("total").alias("under")]
        roots.append(tops.where(F.col("size") <= SPAN).select("tree", *top))
        size = F.ceil(F.col("size") / SPAN).alias("size")
        nodes = tops.where(F.col("size") > SPAN).select("tree", size, F.col("group").alias("at"), *top, F.col("inner").alias("item"))
    return layers, reduce(DataFrame.unionAll, roots)


def build_manifest(leaves: DataFrame, group: str, order: str) -> Manifest:
    """The trees over ``leaves``, which have a binary digest each in the column ``leaf``.

    Leaves stand in ascending order of ``order`` within each value of ``group``,
    and so do the groups' roots in the upper tree, by bytes. Null comes first in
    both, and leaves of equal order stand in the order of their digests.
    """
    # A null group sorts before all others, and the upper tree has no name.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    named = stored(leaves.select(tree.alias("tree"), F.col(order).alias("order"), F.col("leaf").alias("hash"), F.struct("*").alias("item")), "leaves")
    lower, groups = _grown(_numbered(named, "order", "hash").withColumn("under", F.lit(1).cast("long")))
    upper, roots = _grown(_numbered(groups.select(F.lit("").alias("tree"), "hash", "under", F.col("tree").alias("item")), "item"))
    root = roots.first()

    listed = F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("under") / LEAVES_PER_COPY) - 1)).alias("copy")
    node = lambda layer, subroot: layer.select(F.col("item").alias("node"), listed, "path", "parent", "copies", subroot.cast("binary").alias("subroot"))
    rows = [node(upper[0], F.col("hash"))] + [node(layer, F.lit(None)) for layer in lower[1:] + upper[1:]]
    return Manifest(lower[0].select("item", "path", "parent", "copies"), reduce(DataFrame.unionAll, rows), root and bytes(root["hash"]))


def check_leaves(manifest: Manifest, found: str) -> DataFrame:
    """Climb from every leaf to the root with the digest in the leaves' column ``found``.

    Gives ``item`` (the columns of the leaf), subroot (its group's root), root,
    proof (the digests of all siblings in a row, from the leaf up), folded (the
    root that ``found`` leads to), and verified (whether it is the right one).
    """
    leaves = manifest.leaves.select("item", F.col(f"item.{found}").alias("found"), "path", "parent", "copies")
    climbed = leaves.sparkSession.sql(CLIMB, leaves=leaves, nodes=manifest.nodes)
    root = F.lit(manifest.root).cast("binary")
    return climbed.select("item", "subroot", root.alias("root"), "proof", "folded", (F.col("folded") == root).alias("verified"))
