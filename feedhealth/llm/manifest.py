"""Manifest of a dataset as a hash tree, with a proof for every row.

Rows are the leaves of one tree per group, in key order; the trees' roots are
the leaves of a last tree, whose root stands for the whole dataset. A node is
labelled with the interval of leaf positions it covers, ``lo`` up to ``hi``.
At each level, nodes fall into buckets of the next level's width, so a node
meets the one parent whose interval contains its own by an equality join, and
the parent's interval without the node's own holds the node's siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .text import written

#: Successive nodes that share a parent.
FAN_OUT = 3


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values: ``-`` for null, else the value's length in bytes, ``:`` and the value."""
    fields = []
    for value in values:
        text = value.cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*fields), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with their interval in their tree and the tree's size; a large tree is ordered in many tasks."""
    stored = written(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                     .withColumn("place", F.monotonically_increasing_id())
                     .withColumn("part", F.shiftright("place", 33)), "manifest_order")
    tree = Window.partitionBy("tree")
    runs = stored.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", "first", (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("before"),
        F.sum("n").over(tree).alias("size"))
    lo = F.col("before") + F.col("place") - F.col("first")
    placed = stored.join(runs, ["tree", "part"]).withColumn("lo", lo).withColumn("hi", lo + 1)
    return written(placed.drop("part", "place", "first", "before"), "manifest_leaves")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of each level, leaves first; ``members`` are a node's children."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, width = [leaves], 1
    while width < largest:
        children = levels[-1].where(F.col("size") > width)
        width *= FAN_OUT
        parents = children.groupBy("tree", F.expr(f"lo div {width}").alias("bucket")).agg(
            F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.max("size").alias("size"),
            F.sort_array(F.collect_list(F.struct("lo", "digest"))).alias("members"))
        levels.append(written(parents.withColumn("digest", F.sha2(F.array_join("members.digest", ""), 256)),
                              "manifest_level"))
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    """The last node of every tree."""
    found = None
    for k, nodes in enumerate(levels):
        ends = nodes.where(F.col("size") <= FAN_OUT ** k).select("tree", "digest")
        found = ends if found is None else found.unionByName(ends)
    return found


def _with_paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with ``path`` and the other columns of ``above``, which has the path of every tree's root."""
    carried = [c for c in above.columns if c not in ("tree", "path")]
    parents = None
    for k in reversed(range(len(levels))):
        width = FAN_OUT ** k
        nodes = levels[k]
        found = nodes.where(F.col("size") <= width).join(above, "tree")
        if parents is not None:
            siblings = lambda keep: F.array_join(F.transform(F.filter("siblings", keep), lambda m: m["digest"]), "")
            step = F.struct(siblings(lambda m: m["lo"] < F.col("lo")).alias("left"),
                            siblings(lambda m: m["lo"] >= F.col("hi")).alias("right"))
            inner = (nodes.where(F.col("size") > width).withColumn("inside", F.expr(f"lo div {width * FAN_OUT}"))
                     .join(parents.select("tree", F.col("bucket").alias("inside"), F.col("members").alias("siblings"),
                                          F.col("path").alias("onward"), *carried), ["tree", "inside"])
                     .withColumn("path", F.concat(F.array(step), "onward")).drop("inside", "siblings", "onward"))
            found = found.unionByName(inner)
        parents = found
    return parents


def manifest(docs: DataFrame, columns: list[str], key: str = "doc_id", group: str = "source",
             keep: tuple[str, ...] = ()) -> DataFrame:
    """For every row ``key``, the columns to ``keep``, ``leaf``, ``subroot`` (its group's), ``root`` and ``path``.

    A leaf covers ``columns``, in that order. Leaves ascend by ``key``, null
    first; rows that repeat a key are ordered by their digests, and equal rows
    are leaves of their own. Groups ascend by name, null first. No rows, no
    manifest. ``path`` lists the siblings of each node from the leaf to the
    root; ``folded`` leads a leaf along it.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    payload = F.struct(F.col(key), *[F.col(c) for c in keep]).alias("row")
    leaves = docs.select(name.alias("tree"), F.col(key).alias("key"), payload,
                         leaf_digest(*[F.col(c) for c in columns]).alias("digest"))
    levels = _levels(_placed(leaves, ["key", "digest"]))

    groups = _roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    group_levels = _levels(_placed(groups, ["name"]))
    top = _roots(group_levels).select("tree", F.array().cast("array<struct<left:string,right:string>>").alias("path"),
                                      F.col("digest").alias("root"))
    above = written(_with_paths(group_levels, top).select(
        F.col("name").alias("tree"), "path", F.col("digest").alias("subroot"), "root"), "manifest_groups")
    return _with_paths(levels, above).select("row.*", F.col("digest").alias("leaf"), "subroot", "root", "path")
