"""Merkle manifest of a dataset: one root digest, and for every record a proof that it belongs to it.

Each record's digest is a leaf.  The leaves of a tree stand in order, and every
two neighbours become one node until a single node is left.  The roots of all
trees, in the order of their names, are combined to the manifest's root in the same way.

Trees are worked on in blocks of 256 neighbours.  On the way up each block gives
one node to the next level.  On the way down each block meets the one node path
that it needs from outside and finishes its own part: no task ever holds a whole
tree, however many records it has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from tidemark.llm.tables import stored

#: Levels of a tree that one block spans.
BLOCK_LEVELS = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: What stands before a sibling in a proof: it is the left one, it is the right one, or there is none.
LEFT, RIGHT, ALONE = "<", ">", "-"
_HEX = 64


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def record_digest(fields: list[Column]) -> Column:
    """Digest of a record: each field as its length in bytes, a colon and its text, or ``-`` for NULL."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def pair_up(nodes: list[str]) -> list[str]:
    """The next level of a tree: a digest for every two neighbours, and for a last one alone."""
    return [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]


def climb(block: pd.DataFrame, span: int) -> list[list[str]]:
    """All levels of a block, from its nodes to the one that stands for it; a small tree ends where one node is left."""
    levels = [block["node"].tolist()]
    for _ in range(min(span, (int(block["size"].iloc[0]) - 1).bit_length())):
        levels.append(pair_up(levels[-1]))
    return levels


def siblings(levels: list[list[str]], at: int) -> Iterator[str]:
    """The proof of the node at place ``at`` of a block, level by level."""
    for level in levels[:-1]:
        other = at ^ 1
        yield ALONE if other >= len(level) else (LEFT if other < at else RIGHT) + level[other]
        at >>= 1


def fold(node: str, proof: str) -> str:
    """The root that ``node`` leads to by its proof."""
    at = 0
    while at < len(proof):
        side, other = proof[at], proof[at + 1:at + 1 + _HEX]
        at += 1 if side == ALONE else 1 + _HEX
        node = digest(node) if side == ALONE else digest(other, node) if side == LEFT else digest(node, other)
    return node


def placed(rows: DataFrame, order_by: list[str]) -> DataFrame:
    """``rows`` (tree, ...) with each one's place in its tree, from 0, and the size of the tree.

    The rows are sorted once over all tasks; sizes of the tasks' parts, one row
    for each part of a tree, give where a part begins.
    """
    ordered = rows.repartitionByRange("tree", *order_by).sortWithinPartitions("tree", *order_by)
    numbered = stored(ordered.select("*", F.monotonically_increasing_id().alias("number"), F.spark_partition_id().alias("part")), "leaves")
    parts = numbered.groupBy("tree", "part").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(F.col("tree").alias("of"), F.col("part").alias("in"), (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    here = F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in"))
    return numbered.join(parts, here).select(*rows.columns, (F.col("number") + F.col("shift")).alias("place"), "size")


_NODES = "tree string, place long, size long, node string"
_PATHS = "tree string, place long, proof string, subroot string, root string"


def upper_nodes(nodes: DataFrame, span: int) -> DataFrame:
    """One node for each block of ``nodes`` (tree, place, size, node), at the block's place in the next level."""
    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        first = block.iloc[:1]
        return pd.DataFrame({"tree": first["tree"], "place": first["place"] // 2**span, "size": -(-first["size"] // 2**span), "node": climb(block, span)[-1]})

    return nodes.select("tree", "place", "size", "node").groupBy("tree", F.shiftright("place", span)).applyInPandas(reduce, _NODES)


def exchange(nodes: DataFrame, outer: DataFrame, span: int) -> PandasCogroupedOps:
    """Bring each block of ``nodes`` together with the path of the node that stands for it in the next level."""
    return nodes.groupBy("tree", F.shiftright("place", span)).cogroup(outer.groupBy("tree", "place"))


def join_paths(block: pd.DataFrame, above: pd.DataFrame, span: int) -> tuple[pd.DataFrame, list[str], tuple]:
    """A block in order, the whole proof of each of its nodes, and the path from outside that they share."""
    block, path = block.sort_values("place"), next(above.itertuples())
    levels = climb(block, span)
    return block, ["".join(siblings(levels, at)) + path.proof for at in range(len(block))], path


def lower_paths(nodes: DataFrame, outer: DataFrame, span: int) -> DataFrame:
    """Proofs of ``nodes``, given those of the next level."""
    def join(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, proofs, path = join_paths(block, above, span)
        return pd.DataFrame({"tree": block["tree"], "place": block["place"], "proof": proofs, "subroot": path.subroot, "root": path.root})

    return exchange(nodes, outer, span).applyInPandas(join, _PATHS)


def summit(nodes: DataFrame, span: int) -> list[DataFrame]:
    """``nodes`` and all levels above them, up to a single node for each tree."""
    levels = [nodes]
    size = nodes.agg(F.max("size")).first()[0] or 1
    while size > 1:
        levels.append(stored(upper_nodes(levels[-1], span), "nodes"))
        size = -(-size >> span)
    return levels


def prove(leaves: DataFrame, span: int = BLOCK_LEVELS) -> DataFrame:
    """Manifest of ``leaves`` (tree, doc_id, leaf, claimed): doc_id, leaf, subroot, root, proof and folded_root.

    Leaves stand in the order of doc_id, then of their digests, and trees in the
    order of their names in bytes; NULL comes first in both.  ``subroot`` is the
    root of the leaf's tree.  ``proof`` lists the siblings from the leaf up to
    ``root``, each with its side before it.  ``folded_root`` is the root that
    the proof gives for the digest ``claimed``, or for the leaf if that is
    NULL: it equals ``root`` only if the claimed digest is the leaf's.  A block
    spans ``span`` levels.
    Repeated rows are leaves of their own, and an empty table gives an empty result.
    """
    # Integers with NULL among them would become floats in pandas, so ids travel as text.
    leaves = leaves.select("tree", "doc_id", "claimed", F.col("leaf").alias("node"))
    leaves = placed(leaves, ["doc_id", "node"]).withColumn("doc_id", F.col("doc_id").cast("string"))
    levels = summit(leaves, span)
    names = placed(levels[-1].select(F.lit(None).cast("string").alias("tree"), F.col("tree").alias("name"), "node"), ["name"])
    tops = summit(names, span)
    paths = tops[-1].select("tree", "place", F.lit("").alias("proof"), F.lit("").alias("subroot"), F.col("node").alias("root"))
    for level in tops[-2::-1]:
        paths = lower_paths(level, paths, span)
    paths = names.join(paths.select("place", "proof", "root"), "place").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("node").alias("subroot"), "root")
    for level in levels[-2:0:-1]:
        paths = lower_paths(level, paths, span)

    def finish(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, proofs, path = join_paths(block, above, span)
        claimed = block["claimed"].where(block["claimed"].notna(), block["node"])
        return pd.DataFrame({"doc_id": block["doc_id"], "leaf": block["node"], "subroot": path.subroot, "root": path.root,
                             "proof": proofs, "folded_root": list(map(fold, claimed, proofs))})

    kinds = "doc_id string, leaf string, subroot string, root string, proof string, folded_root string"
    return exchange(leaves, paths, span).applyInPandas(finish, kinds).withColumn("doc_id", F.col("doc_id").cast("long"))


def manifest(docs: DataFrame, claimed: Column | None = None, span: int = BLOCK_LEVELS) -> DataFrame:
    """Manifest of ``docs``, with a tree for each language; see :func:`prove`.

    ``claimed`` is the digest of a record as a copy of the dataset has it, or
    NULL where the copy is not in doubt.
    """
    leaf = record_digest([F.col(name) for name in FIELDS])
    claimed = F.lit(None).cast("string") if claimed is None else claimed
    return prove(docs.select(F.col("lang").alias("tree"), F.col("doc_id").cast("long"), leaf.alias("leaf"), claimed.alias("claimed")), span)
