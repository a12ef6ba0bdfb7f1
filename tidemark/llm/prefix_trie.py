"""Prefix trie of conversations: which openings they share, and what encoding each opening once would save.

Every distinct sequence of first turns is a node.  Conversations are sorted by
their turns, so that those with a common opening are neighbours, and a task goes
through its part once.  It keeps only the turns of the conversation at hand.
When the next conversation leaves that branch, the branch is peeled from its
deepest node: the node is finished, its last turn is stripped, and its sums join
the node that remains.  Nodes on the first and last branch of a part may go on
in other parts.  They are few, and are merged and peeled in the same way afterwards.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored

#: Bytes of a turn in a path: a digest of role and text, and the number of code points of the text.
_DIGEST, _TURN = 32, 36
#: Ids of conversations that end at the same node are joined in runs of this many bits of the id before they meet.
_RUN_BITS = 12
_NODES = ("key binary, parent binary, depth int, on_edge boolean, conv_id long, n_chars long, n_convs long, "
          "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
_NO_ENDS = hashlib.sha256().hexdigest()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id and path of every conversation: its turns in order, each with a fixed number of bytes.

    Paths sort in the order of their turns, and an opening of a conversation is a prefix of its path.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)
    size = F.lpad(F.hex(F.char_length(text)), 2 * (_TURN - _DIGEST), "0")
    rows = turns.select(F.col("conv_id").cast("long"), F.struct("turn", F.concat(said, size).alias("said")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    ordered = F.transform(F.sort_array(F.collect_list("turn")), lambda turn: turn["said"])
    return rows.groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("path"))


class Node:
    """An opening whose conversations are being read."""

    __slots__ = ("turn", "key", "on_edge", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends")

    def __init__(self, turn: bytes, above: bytes, on_edge: bool):
        self.turn, self.on_edge = turn, on_edge
        self.key = hashlib.sha256(above + turn[:_DIGEST]).digest()
        self.conv_id = self.ends = None
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0

    @property
    def n_chars(self) -> int:
        return int.from_bytes(self.turn[_DIGEST:])

    def add_members(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs

    def add_ends(self, ids: str) -> None:
        if self.ends is None:
            self.ends = hashlib.sha256(ids.encode())
        else:
            self.ends.update(b"," + ids.encode())


def peel(branch: list[Node]) -> tuple:
    """Finish the deepest node of ``branch`` and merge it into the one above; returns its row.

    The sums of a node on the edge of the task's part are not complete yet, and stay out of the node above.
    """
    node, depth = branch.pop(), len(branch)
    above = branch[-1] if branch else None
    if not node.on_edge:
        node.n_leaves = node.n_leaves or 1
        node.saved += (node.n_convs - 1) * node.n_chars
        above.n_children += 1
        above.n_leaves += node.n_leaves
        above.saved += node.saved
    if above:
        above.add_members(node.conv_id, node.n_convs)
    return (node.key, above and above.key, depth, node.on_edge, node.conv_id, node.n_chars, node.n_convs, node.n_children,
            node.n_leaves, node.saved, node.ends and node.ends.hexdigest())


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"binary": pa.binary(), "int": pa.int32(), "long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    names, types = zip(*(column.split() for column in _NODES.split(", ")), strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def peel_part(batches):
    """Nodes of one part of the sorted paths (path, ids, conv_id, n_convs)."""
    branch: list[Node] = []
    for batch in batches:
        done = []
        for path, ids, conv_id, n_convs in zip(*(batch.column(c).to_pylist() for c in ("path", "ids", "conv_id", "n_convs")), strict=True):
            first = not branch
            if first:
                branch.append(Node(bytes(_TURN), b"", True))
            shared = 1
            while shared < len(branch) and path[(shared - 1) * _TURN:shared * _TURN] == branch[shared].turn:
                shared += 1
            while len(branch) > shared:
                done.append(peel(branch))
            for start in range((shared - 1) * _TURN, len(path), _TURN):
                branch.append(Node(path[start:start + _TURN], branch[-1].key, first))
            branch[-1].add_members(conv_id, n_convs)
            branch[-1].add_ends(ids)
        if done:
            yield _as_batch(done)
    for node in branch:
        node.on_edge = True
    if branch:
        yield _as_batch([peel(branch) for _ in range(len(branch))])


def peel_edges(batches):
    """Merge the parts of nodes on edges, deepest first, adding to each what the nodes below it have summed up."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    below, above, level = {}, defaultdict(lambda: [0, 0, 0]), None
    done = []
    for (depth, key), parts in groupby(rows, lambda row: (row[2], row[0])):
        if depth != level:
            below, above, level = above, defaultdict(lambda: [0, 0, 0]), depth
        _, parents, _, _, conv_ids, sizes, n_convs, *sums, ends = zip(*parts, strict=True)
        children, leaves, saved = (sum(s) + b for s, b in zip(sums, below.get(key, (0, 0, 0)), strict=True))
        n, leaves = sum(n_convs), leaves or 1
        saved += (n - 1) * sizes[0]
        above[parents[0]] = [a + b for a, b in zip(above[parents[0]], (1, leaves, saved), strict=True)]
        done.append((key, parents[0], depth, True, min(conv_ids), sizes[0], n, children, leaves, saved, next(filter(None, ends), None)))
        if len(done) == 10_000:
            yield _as_batch(done)
            done = []
    if done:
        yield _as_batch(done)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text), one row for each node.

    Returns depth (0 for the root, which has no turn), conv_id (the least of the
    conversations that begin with the node's turns), parent_conv_id (that of the
    node one turn shorter; NULL for the root), n_convs, n_children, n_leaves
    (nodes without children below it, or itself), saved_tokens (code points that
    the conversations below the node need not repeat) and ends_sha256 (digest of
    the ids, in ascending order and joined by commas, of conversations that end here).

    Turns are ordered by turn with NULL first, and equal numbers by a digest of
    what was said.  NULL roles and texts are empty.  ``conversations`` (conv_id)
    adds conversations without turns, which end at the root.  Rows with a NULL
    conv_id are left out, and an empty table gives an empty result.  A
    conversation's path, 36 bytes for each turn, must fit in memory.
    """
    run = F.shiftright("conv_id", _RUN_BITS)
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    ends = (conversation_paths(turns, conversations).filter("conv_id is not null").groupBy("path", run.alias("run"))
            .agg(ids.alias("ids"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")))
    parts = ends.repartitionByRange("path").sortWithinPartitions("path", "run").select("path", "ids", "conv_id", "n_convs")
    peeled = stored(parts.mapInArrow(peel_part, _NODES), "trie-parts")
    edges = peeled.filter("on_edge").repartition(1).sortWithinPartitions(F.desc("depth"), "key").mapInArrow(peel_edges, _NODES)
    nodes = stored(peeled.filter("not on_edge").unionByName(edges), "trie-nodes")
    above = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(above, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256"))
