"""Merge conversations that begin alike into a tree, with totals for every branch.

A node of the tree is a beginning that some conversations share. Conversations are sorted
by their turns and dealt to shards, so the conversations of a node are neighbours. The
first and last conversation of each shard are known to all tasks. Their beginnings are
the skeleton: only nodes on it can have conversations in several shards. A shard walks
through its conversations once and finishes every other node by itself. Of a skeleton
node it gives a part, and these parts are added up. Each total is such a sum because a
node counts as new only in the shard of its first conversation.

Saved tokens are what training on the tree saves against training on each conversation:
a turn shared by n conversations is needed once instead of n times.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsmith.llm.mixing import word_count
from logsmith.session import checkpoint_root

TURN = 32  # characters that stand for a turn
BATCH = 10_000
NODES = ("shard long, node binary, parent binary, shared boolean, conv_id long, depth long, "
         "parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ended array<long>")
NODE_TYPES = {"node": pa.binary(), "parent": pa.binary(), "shared": pa.bool_(), "conv_id": pa.int64(),
              "depth": pa.int64(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(),
              "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(),
              "ended": pa.list_(pa.int64())}


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` and ``words`` of every conversation.

    A path has 32 characters per turn, made from role and text, so texts are not moved.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", F.struct(
        "turn", F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text)).alias("digest"),
        word_count(text).alias("words")).alias("said"))
    if conversations is not None:
        rows = rows.unionAll(conversations.select("conv_id", F.lit(None).cast(rows.schema["said"].dataType)))
    return (rows.where("conv_id is not null").groupBy("conv_id")
            .agg(F.sort_array(F.collect_list("said")).alias("said"))
            .select(F.col("conv_id").cast("long"), F.array_join("said.digest", "").alias("path"),
                    F.col("said.words").alias("words")))


def shared_turns(a: str | None, b: str | None) -> int:
    """How many turns two paths have in common from the beginning; -1 without a second path."""
    if a is None or b is None:
        return -1
    low, high = 0, min(len(a), len(b)) // TURN
    while low < high:
        middle = (low + high + 1) // 2
        if a[(low * TURN):middle * TURN] == b[(low * TURN):middle * TURN]:
            low = middle
        else:
            high = middle - 1
    return low


class Node:
    """A beginning that is still open, with the totals of its conversations so far."""

    __slots__ = ("key", "depth", "words", "new", "count", "least", "parent_of_any", "children", "leaves",
                 "saved", "ended", "waiting")

    def __init__(self, key: bytes, depth: int, words: int, new: bool):
        self.key, self.depth, self.words, self.new = key, depth, words, new
        self.count = self.children = self.leaves = self.saved = 0
        self.least, self.parent_of_any, self.ended, self.waiting = None, False, [], []

    def finish(self, goes_on: bool) -> None:
        """Add the node itself to its totals; ``goes_on`` if the next shard has more of it."""
        self.leaves += not self.parent_of_any and not goes_on
        self.saved += (self.count - self.new) * self.words

    def add(self, child: Node) -> None:
        self.count += child.count
        self.least = child.least if self.least is None else min(self.least, child.least)
        self.parent_of_any = True
        self.children += child.new
        self.leaves += child.leaves
        self.saved += child.saved


def walk_shard(conversations: Iterator[tuple[int, str, list[int]]], before: str | None,
               after: str | None) -> Iterator[tuple]:
    """The nodes of a shard's sorted conversations, as rows of ``NODE_TYPES``.

    ``before`` is the last path of the shard before and ``after`` the first of the next.
    A row names its parent by smallest id if the parent lies in this shard alone, and has
    to wait for it; else by key.
    """
    path: list[Node] = []
    last = None
    goes_on = skeleton = -1  # how deep the last conversation is in the next, in any other shard
    for conv_id, turns, words in chain(conversations, [(None, None, None)]):
        keep = shared_turns(turns, last)
        while len(path) > keep + 1:
            node = path.pop()
            node.finish(node.depth <= goes_on)
            for child, totals in node.waiting:
                yield (*child, node.least, *totals)
            parent = path[-1] if path else None
            totals = node.count, node.children, node.leaves, node.saved, node.ended
            shared = node.depth <= skeleton
            if parent:
                parent.add(node)
            if parent and parent.depth > skeleton:
                parent.waiting.append(((node.key, None, shared, node.least, node.depth), totals))
            else:
                yield (node.key, parent and parent.key, shared, node.least, node.depth, None, *totals)
        if turns is None:
            break
        known = shared_turns(turns, before) if last is None else -1
        for depth in range(len(path), len(turns) // TURN + 1):
            said = turns[(depth - 1) * TURN:depth * TURN].encode() if depth else b""
            key = blake2b((path[-1].key if path else b"") + said, digest_size=16).digest()
            path.append(Node(key, depth, words[depth - 1] if depth else 0, depth > known))
        end = path[-1]
        end.count += 1
        end.least = conv_id if end.least is None else min(end.least, conv_id)
        end.ended.append(conv_id)
        last, goes_on = turns, shared_turns(turns, after)
        skeleton = max(goes_on, shared_turns(turns, before))


def merge_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per beginning that any conversations share, the empty one included.

    ``turns`` has ``conv_id``, ``turn`` (its place, null first), ``role`` and ``text``; null
    roles and texts count as empty. Turns at one place are ordered by a digest, and rows
    without ``conv_id`` are left out. ``conversations`` may name more ids, of conversations
    without turns. Other columns play no part, and without conversations there are no nodes.

    A node is named by the smallest ``conv_id`` of its conversations and its ``depth`` in
    turns; ``parent_conv_id`` is its parent's. It has ``n_convs`` conversations,
    ``n_children`` and ``n_leaves`` (nodes without children under it, or itself),
    ``saved_tokens`` in words over all nodes from it down, and the ids of conversations that
    ``ended`` there, ascending. Only turns' digests and lengths are gathered per
    conversation, and only ids per node.
    """
    checkpoint_root(turns.sparkSession)
    order = ["path", "conv_id"]
    paths = (conversation_paths(turns, conversations).repartitionByRange(*order)
             .sortWithinPartitions(*order).withColumn("shard", F.spark_partition_id().cast("long"))
             .checkpoint())
    # Two paths per shard, however many conversations there are.
    edges = paths.groupBy("shard").agg(F.min("path"), F.max("path")).orderBy("shard").collect()
    before = {b[0]: a[2] for a, b in zip(edges, edges[1:])}
    after = {a[0]: b[1] for a, b in zip(edges, edges[1:])}

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        first = next(rows, None)
        if first is None:
            return
        shard = first[0]
        nodes = walk_shard((row[1:] for row in chain([first], rows)), before.get(shard), after.get(shard))
        while some := list(islice(nodes, BATCH)):
            columns = dict(zip(NODE_TYPES, zip(*some)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard] * len(some), pa.int64())]
                + [pa.array(columns[name], kind) for name, kind in NODE_TYPES.items()],
                names=["shard", *NODE_TYPES])

    nodes = paths.select("shard", "conv_id", "path", "words").mapInArrow(walk, NODES).checkpoint()
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
             "ended"]
    in_order = F.sort_array(F.collect_list(F.struct("shard", "ended")))
    skeleton = nodes.where("shared").groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in names[3:7]], F.flatten(in_order["ended"]).alias("ended"))
    every = nodes.where("not shared").select("parent", *names).unionAll(skeleton.select("parent", *names))
    parents = skeleton.select(F.col("node").alias("parent"), F.col("conv_id").alias("_parent"))
    found = (every.where("parent is not null").join(parents, "parent")
             .withColumn("parent_conv_id", F.col("_parent")))
    return every.where("parent is null").select(*names).unionAll(found.select(*names))
