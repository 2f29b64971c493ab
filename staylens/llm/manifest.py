"""Merkle manifest of a data set: one root digest that every document can be proved against.

The digest of a document covers the columns given, nulls included.  Documents of one source are the leaves
of a tree in which every ``FAN`` consecutive nodes have one parent, the SHA-256 of their digests written
one after another; the roots of the sources, in order, are the leaves of the last tree.  The siblings
on the way to the root prove a document: whoever has the root alone can check one document without
the others.

A level of the tree is one string.  Blocks of ``BLOCK`` consecutive nodes hold their level as joined hex
digests, so that substrings of fixed width are the input of the parents, and what stands left and right of
a node in such a substring are its siblings.  The digests of the blocks are the nodes of the next round, so
no task ever sees more than a block, however large a source is.  Positions within a source are
numbered from range-partitioned rows and the sizes of the partitions before them.

Defined cases: a null value is written ``-``, anything else as its length in bytes, ``:`` and the value; the null
source comes first; rows with a repeated or null id are leaves of their own, ordered by their digest; a lone
document is its own root; other columns play no part; an empty table has no rows and no root.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.storage import Workspace

FAN = 16
BLOCK = FAN * FAN
#: Characters of a digest in hex.
WIDTH = 64
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def _sha(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def digest(values: list[Column]) -> Column:
    """SHA-256 of the values, each with its length."""
    texts = [v.cast("string") for v in values]
    return _sha(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings, level by level."""
    return F.aggregate(path, leaf, lambda node, level: _sha(level["before"], node, level["after"]))


def siblings(path: Column) -> Column:
    """All sibling digests of a path, level by level, each from left to right."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")


def _number(rows: DataFrame, order: list[str], work: Workspace) -> DataFrame:
    """``rows`` with their ``position`` within ``tree`` in the given order, and the ``total`` of the tree."""
    # a number that repeated rows don't share lets them fall into several ranges
    rows = work.keep(rows.withColumn("row", F.monotonically_increasing_id()))
    order = ["tree", *order, "row"]
    placed = work.keep(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("row").withColumn("place", F.monotonically_increasing_id()))
    work.drop(rows)
    placed = placed.withColumn("part", F.shiftright("place", 33))
    parts = placed.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    tree = Window.partitionBy("tree")  # as many rows as the tree has ranges
    starts = parts.select("tree", "part", "first", (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("start"), F.sum("n").over(tree).alias("total"))
    return placed.join(starts, ["tree", "part"]).withColumn("position", F.col("place") - F.col("first") + F.col("start")).drop("part", "place", "first", "start")


def _parents(level: Column) -> Column:
    """The next level above one level of a block."""
    run = FAN * WIDTH
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / run).cast("int"))
    return F.array_join(F.transform(runs, lambda i: _sha(F.substring(level, i * run + 1, F.lit(run)))), "")


def _beside(level: Column, i: Column) -> Column:
    """What stands before and after node ``i`` of a level among the children of its parent."""
    at = i % FAN
    return F.struct(F.substring(level, (i - at) * WIDTH + 1, at * WIDTH).alias("before"), F.substring(level, (i + 1) * WIDTH + 1, (FAN - 1 - at) * WIDTH).alias("after"))


def _climb(nodes: DataFrame, work: Workspace, beyond: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``path`` and roots of numbered ``nodes`` (tree, position, total, node, item).

    ``beyond`` goes on from the roots of the trees (tree, node) to their own path and roots.
    """
    members = F.array_sort(F.collect_list(F.struct("position", "node", "item")))
    blocks = nodes.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block")).agg(F.first("total").alias("total"), members.alias("members"))
    blocks = blocks.select("tree", "block", "total", F.transform("members", lambda m: m["item"]).alias("items"), F.array_join(F.transform("members", lambda m: m["node"]), "").alias("level_0"))
    blocks = blocks.withColumn("level_1", F.when(F.col("total") > 1, _parents(F.col("level_0"))))
    top = F.when(F.col("total") > FAN, _parents(F.col("level_1"))).otherwise(F.coalesce("level_1", "level_0"))
    blocks = work.keep(blocks.withColumn("node", top))

    above = blocks.select("tree", F.col("block").alias("position"), F.ceil(F.col("total") / BLOCK).alias("total"), "node", F.lit(None).cast("int").alias("item"))
    if (blocks.agg(F.max("total")).first()[0] or 0) > BLOCK:
        upper = _climb(above, work, beyond)
    elif beyond:
        upper = beyond(above.select("tree", "node")).withColumn("position", F.lit(0))
    else:
        upper = above.select("tree", "position", F.array().cast("array<struct<before:string,after:string>>").alias("path"), F.col("node").alias("subroot"), F.col("node").alias("root"))
    upper = upper.select("tree", F.col("position").alias("block"), F.col("path").alias("upper"), "subroot", "root")

    rows = blocks.drop("node").join(upper, ["tree", "block"]).select("*", F.posexplode("items").alias("i", "item"))
    path = F.when(F.col("total") > FAN, F.array(_beside(F.col("level_0"), F.col("i")), _beside(F.col("level_1"), F.floor(F.col("i") / FAN).cast("int"))))
    path = path.when(F.col("total") > 1, F.array(_beside(F.col("level_0"), F.col("i")))).otherwise(F.array().cast("array<struct<before:string,after:string>>"))
    return rows.select("tree", (F.col("block") * BLOCK + F.col("i")).alias("position"), "item", F.concat(path, "upper").alias("path"), "subroot", "root")


def prove(leaves: DataFrame) -> DataFrame:
    """``leaves`` (source, doc_id, leaf and any others) with the ``path`` of siblings up to the root, the
    ``subroot`` of their source and the common ``root``."""
    work = Workspace(leaves.sparkSession)

    def across_sources(roots: DataFrame) -> DataFrame:
        numbered = _number(roots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node"), ["source"], work)
        top = _climb(numbered.select("tree", "position", "total", "node", F.struct("source", "node").alias("item")), work)
        return work.keep(top.select(F.col("item.source").alias("tree"), "path", F.col("item.node").alias("subroot"), "root"))

    # a mark before the name keeps the order of sources and puts the null one first
    tree = F.coalesce(F.concat(F.lit("+"), F.col("source")), F.lit(""))
    numbered = _number(leaves.select(tree.alias("tree"), "doc_id", "leaf", F.struct("*").alias("item")), ["doc_id", "leaf"], work)
    proved = _climb(numbered.select("tree", "position", "total", F.col("leaf").alias("node"), "item"), work, across_sources)
    return proved.select("item.*", "path", "subroot", "root")
