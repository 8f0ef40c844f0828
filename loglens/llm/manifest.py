"""A Merkle tree over a table, so that any changed document can be proved changed.

The documents of a group (such as a source) are the leaves of one tree, in order
of their ids; the groups' roots are the leaves of a tree above, whose root stands
for the whole table. Every 16 neighbouring nodes become one node above them.

The tree is persistent: replacing a leaf makes a new version that copies only the
nodes from there to the root and shares all others. Aligned blocks of 256 nodes
are built apart, the leaves' blocks first and then those of the nodes above, until
one node is left. A version that starts in a block goes on through the blocks
above it by the path that these hand down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.sources.output import written

FAN_OUT = 16
_LEVELS = 2  # of a block
_BLOCK = FAN_OUT**_LEVELS

_PATH = "array<struct<left:string,right:string>>"
_ARROW_PATH = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))

Step = dict[str, str]


def digest(text: str) -> str:
    """SHA-256 in lower-case hex."""
    return hashlib.sha256(text.encode()).hexdigest()


class Tree:
    """The nodes above some leaves, by level, up to a number of levels."""

    def __init__(self, leaves: list[str], levels: int) -> None:
        self.nodes = [leaves]
        for _ in range(levels):
            below = self.nodes[-1]
            self.nodes.append([digest("".join(below[i : i + FAN_OUT])) for i in range(0, len(below), FAN_OUT)])

    def path(self, leaf: int) -> list[Step]:
        """For each level, the siblings left and right of the node above ``leaf``."""
        steps = []
        for below in self.nodes[:-1]:
            start = leaf - leaf % FAN_OUT
            steps.append({"left": "".join(below[start:leaf]), "right": "".join(below[leaf + 1 : start + FAN_OUT])})
            leaf //= FAN_OUT
        return steps


def version(leaf: str, path: list[Step]) -> list[str]:
    """The nodes that a tree copies when ``leaf`` replaces the one at the start of ``path``, the new root last."""
    copied = [leaf]
    for step in path:
        copied.append(digest(step["left"] + copied[-1] + step["right"]))
    return copied


def field_text(field: Column) -> Column:
    """A field as ``length:value`` with the length in bytes of UTF-8, or ``-`` where it is missing."""
    text = field.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(fields: list[Column]) -> Column:
    """The digest of a row's fields."""
    return F.sha2(F.concat(*[field_text(f) for f in fields]), 256)


def _placed(nodes: DataFrame, *order: Column) -> DataFrame:
    """``nodes`` with their ``place`` from 0 and the ``size`` of their tree.

    The nodes are sorted over all tasks; each counts its own, and adds what the
    tasks before it hold of the same tree.
    """
    ordered = nodes.orderBy("tree", *order).select("*", F.spark_partition_id().alias("__part"), F.monotonically_increasing_id().alias("__row"))
    ordered = written(ordered, "ordered-nodes")
    parts = ordered.groupBy("tree", "__part").agg(F.count(F.lit(1)).alias("__n"), F.min("__row").alias("__first"))
    whole = Window.partitionBy("tree")
    parts = parts.select(
        "tree", "__part", "__first", (F.sum("__n").over(whole.orderBy("__part")) - F.col("__n")).alias("__before"), F.sum("__n").over(whole).alias("size")
    )
    return ordered.join(parts, ["tree", "__part"]).withColumn("place", F.col("__before") + F.col("__row") - F.col("__first")).drop(
        "__part", "__row", "__first", "__before", "__n"
    )


def _levels(size: int) -> int:
    """Levels that a block of a tree with so many nodes builds."""
    levels = 0
    while size > 1 and levels < _LEVELS:
        size, levels = -(-size // FAN_OUT), levels + 1
    return levels


def _block() -> Column:
    return F.floor(F.col("place") / _BLOCK).alias("block")


def _above(nodes: DataFrame) -> DataFrame:
    """The tops of all blocks: ``tree, place, size, node``."""

    def top(block: pa.Table) -> pa.Table:
        size = block["size"][0].as_py()
        tree = Tree(block.sort_by("place")["node"].to_pylist(), _levels(size))
        return pa.table({"tree": block["tree"][:1], "place": block["block"][:1], "size": pa.array([-(-size // _BLOCK)], pa.int64()), "node": tree.nodes[-1]})

    blocks = nodes.select("tree", _block(), "place", "size", "node")
    return blocks.groupBy("tree", "block").applyInArrow(top, "tree string, place bigint, size bigint, node string")


def _with_paths(nodes: DataFrame, above: DataFrame, more: str = "", replacing: str | None = None) -> DataFrame:
    """``tree, place, node`` and the way from each node to the root of all: ``path, root, subroot``.

    ``above`` has these of each block's top. ``more`` names the types of columns to
    keep. With ``replacing``, a column of digests, ``folded_root`` is the root of the
    version in which that digest alone replaces the node.
    """
    kept = [c.split()[0] for c in more.split(",") if c.strip()]

    def extend(block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        tree = Tree(block["node"].to_pylist(), _levels(block["size"][0].as_py()))
        rest = top["path"][0].as_py()
        paths = [tree.path(i) + rest for i in range(len(block))]
        columns = {c: block[c] for c in ("tree", "place", "node", *kept)} | {"path": pa.array(paths, _ARROW_PATH)}
        columns |= {c: pa.array(top[c].to_pylist() * len(block), pa.string()) for c in ("root", "subroot")}
        if replacing:
            columns["folded_root"] = pa.array([version(n, p)[-1] for n, p in zip(block[replacing].to_pylist(), paths)], pa.string())
        return pa.table(columns)

    schema = f"tree string, place bigint, node string, {more}path {_PATH}, root string, subroot string"
    blocks = nodes.select("tree", _block(), "place", "size", "node", *kept)
    tops = above.select("tree", F.col("place").alias("block"), "path", "root", "subroot")
    paired = blocks.groupBy("tree", "block").cogroup(tops.groupBy("tree", "block"))
    return paired.applyInArrow(extend, schema + ", folded_root string" if replacing else schema)


def _layers(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the tops of their blocks, the tops of these, and so on up to one node for each tree."""
    layers = [nodes, written(_above(nodes), "tree-nodes")]
    while (layers[-1].agg(F.max("size")).first()[0] or 0) > 1:
        layers.append(written(_above(layers[-1]), "tree-nodes"))
    return layers


def _handed_down(layers: list[DataFrame], paths: DataFrame) -> DataFrame:
    """The paths of the blocks' tops right above the lowest layer, from those of the highest one."""
    for layer in layers[-2:0:-1]:
        paths = written(_with_paths(layer, paths), "tree-paths")
    return paths


def dataset_manifest(
    docs: DataFrame, fields: list[str], changed: dict[str, Column], id_column: str = "doc_id", group_column: str = "source"
) -> DataFrame:
    """One row per document: ``doc_id, leaf, path, root, subroot, changed_leaf, folded_root``.

    ``leaf`` is the digest of the document's ``fields``, ``subroot`` the root of its
    group's tree, ``root`` that of the whole table, and ``path`` the siblings left
    and right of the nodes from the leaf to that root, which prove that the leaf
    belongs to it. ``changed`` gives fields as they are found later, such as
    ``{"text": ...}``; ``folded_root`` is the root of the version with that leaf alone
    replaced, so it differs from ``root`` where the document was changed.

    Rows without a group form one of their own, the first; rows without an id
    come last in their group. Rows that share an id are ordered by their digests.
    A group of one document has its leaf as its root. No documents give no rows.
    """
    group = docs[group_column].cast("string")
    leaves = docs.select(
        # Sorts a missing group before all others, the empty one included.
        F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"),
        docs[id_column].cast("long").alias("doc_id"),
        leaf_digest([docs[f] for f in fields]).alias("node"),
        leaf_digest([changed.get(f, docs[f]) for f in fields]).alias("changed_leaf"),
    )
    # As a table of its own, so that sorting doesn't read the texts again.
    leaves = _placed(written(leaves, "leaves"), F.col("doc_id").asc_nulls_last(), F.col("node"), F.col("changed_leaf"))
    trees = _layers(leaves)

    # The groups' roots are the leaves of one more tree.
    groups = _placed(trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node"), F.col("group"))
    upper = _layers(groups)
    top = upper[-1].select("tree", "place", F.array().cast(_PATH).alias("path"), F.col("node").alias("root"), F.lit("").alias("subroot"))
    paths = _with_paths(groups, _handed_down(upper, top), "group string, ")
    paths = paths.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "path", "root", F.col("node").alias("subroot"))

    found = _with_paths(
        leaves, _handed_down(trees, written(paths, "tree-paths")), "doc_id bigint, changed_leaf string, ", replacing="changed_leaf"
    )
    return found.select("doc_id", F.col("node").alias("leaf"), "path", "root", "subroot", "changed_leaf", "folded_root")
