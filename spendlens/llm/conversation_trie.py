"""The tree of all beginnings that conversations have in common, by adaptive radix trees.

Each turn becomes an id of TURN_BYTES big-endian bytes, so a conversation is a byte string and
conversations with the same first turns have a common prefix. The distinct byte strings are sorted
over the cluster, and each batch of them is put into an adaptive radix tree: its nodes grow from 4 to
16, 48 and 256 children, and a path without branches is kept as one byte string. Only byte depths at
the end of a turn give nodes of the result.

Batches share only the nodes above their first and last string. Every figure of a node is a sum or a
minimum over its batches, with what two batches share counted in the first, so one aggregation
finishes the tree, however many conversations begin alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .links import saved

DIGEST_BYTES, COUNT_BYTES = 16, 4
TURN_BYTES = DIGEST_BYTES + COUNT_BYTES  # a digest of role and text, then the text's number of words
_WORD = r"[^\x20\x09-\x0D]+"
_PARTIAL = pa.schema([
    ("node_id", pa.binary()), ("parent_id", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
    ("parent_conv_id", pa.int64()), ("shared", pa.bool_()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("saved_tokens", pa.int64())])


def with_messages(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and ``messages``, an array of (role, text) in order of their turn.

    Null turns come first, rows of one turn in order of role and text. Null roles and texts become
    empty. Rows without an id count as one conversation.
    """
    row = F.struct("turn", *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")])
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows")).select(
        "conv_id", F.transform("rows", lambda r: F.struct(r["role"], r["text"])).alias("messages"))


def _turn_id(message: Column) -> Column:
    role, text = (F.coalesce(message[name], F.lit("")) for name in ("role", "text"))
    words = F.lpad(F.hex(F.regexp_count(text, F.lit(_WORD))), 2 * COUNT_BYTES, "0")
    return F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)), words)


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """(conv_id, path): the ids of each conversation's turns, one after the other.

    ``conversations`` has conv_id and ``messages``, an array of (role, text). Null or empty arrays
    give an empty path. Null roles and texts count as empty.
    """
    ids = F.transform(F.coalesce("messages", F.array().cast("array<struct<role:string,text:string>>")), _turn_id)
    return conversations.select(F.col("conv_id").cast("long").alias("conv_id"),
                                F.unhex(F.array_join(ids, "")).alias("path"))


def end_nodes(paths: DataFrame) -> DataFrame:
    """(conv_id, node_id): the node of :func:`prefix_trie` that each conversation ends at."""
    return paths.select("conv_id", F.unhex(F.md5("path")).alias("node_id"))


class RadixNode:
    """A node of an adaptive radix tree, reached by the bytes ``path`` from its parent.

    Up to 16 children are searched in ``index``, which holds their first bytes; up to 48 are found by a table
    from byte to place, and beyond that the table of children has a place for every byte.
    """

    __slots__ = ("path", "room", "index", "children", "ending")

    def __init__(self, path: bytes, ending: tuple | None = None):
        self.path, self.ending = path, ending
        self.room, self.index, self.children = 4, bytearray(), []

    def place(self, byte: int) -> int:
        """Where the child that begins with ``byte`` is in ``children``; -1 if there is none."""
        if self.room <= 16:
            return self.index.find(byte)
        if self.room == 48:
            return self.index[byte] - 1
        return byte if self.children[byte] else -1

    def add(self, child: RadixNode) -> None:
        byte = child.path[0]
        if self.room < 256 and len(self.children) == self.room:
            self._grow()
        if self.room == 256:
            self.children[byte] = child
            return
        self.children.append(child)
        if self.room == 48:
            self.index[byte] = len(self.children)
        else:
            self.index.append(byte)

    def _grow(self) -> None:
        self.room = {4: 16, 16: 48, 48: 256}[self.room]
        if self.room == 48:
            table = bytearray(256)
            for place, byte in enumerate(self.index, 1):
                table[byte] = place
            self.index = table
        elif self.room == 256:
            table = [None] * 256
            for child in self.children:
                table[child.path[0]] = child
            self.index, self.children = bytearray(), table

    def ordered(self) -> list[RadixNode]:
        """Children by their first byte."""
        return sorted(filter(None, self.children), key=lambda child: child.path[0])

    def insert(self, key: bytes, ending: tuple) -> None:
        node, at = self, 0
        while at < len(key):
            place = node.place(key[at])
            if place < 0:
                node.add(RadixNode(key[at:], ending))
                return
            child = node.children[place]
            same = common_bytes(child.path, key[at:at + len(child.path)])
            if same < len(child.path):
                upper = RadixNode(child.path[:same])
                child.path = child.path[same:]
                upper.add(child)
                node.children[place] = child = upper
            node, at = child, at + same
        node.ending = ending


def common_bytes(a: bytes, b: bytes) -> int:
    """Length of the longest common beginning."""
    size = min(len(a), len(b))
    a, b = a[:size], b[:size]
    return size if a == b else size - ((int.from_bytes(a) ^ int.from_bytes(b)).bit_length() + 7) // 8


def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """Number of first turns that two paths share; -1 if there is no other path."""
    return -1 if a is None or b is None else common_bytes(a, b) // TURN_BYTES


def tree_nodes(rows: Iterable[tuple[bytes, int, int]], before: int, after: int) -> list[tuple]:
    """Nodes of the tree of sorted distinct paths, each with (path, number of conversations, smallest id).

    ``before`` and ``after`` are the turns that the first path shares with the one before it and the last with
    the one after it. Figures leave out what the paths before have as well.
    """
    root = RadixNode(b"")
    for path, count, conv in rows:
        root.insert(path, (count, conv))

    # Turn-aligned nodes from the root down, so that a node comes before its children.
    ids, parents, depths, words, counts, convs = [], [], [], [], [], []

    def emit(digest: bytes, parent: int, size: int) -> int:
        ids.append(digest)
        parents.append(parent)
        depths.append(depths[parent] + 1 if parent >= 0 else 0)
        words.append(size)
        counts.append(0)
        convs.append(None)
        return len(ids) - 1

    stack = [(root, emit(hashlib.md5().digest(), -1, 0), hashlib.md5(), b"")]
    while stack:
        node, above, digest, rest = stack.pop()
        rest += node.path
        whole = len(rest) - len(rest) % TURN_BYTES
        for at in range(0, whole, TURN_BYTES):
            turn = rest[at:at + TURN_BYTES]
            digest.update(turn)
            above = emit(digest.digest(), above, int.from_bytes(turn[DIGEST_BYTES:]))
        if node.ending:
            counts[above], convs[above] = node.ending
        stack.extend((child, above, digest.copy(), rest[whole:]) for child in reversed(node.ordered()))

    # The nodes above the first path come first, so their place is their depth.
    known = [depth == i <= before for i, depth in enumerate(depths)]
    shared = known.copy()
    last = len(ids) - 1
    continued = after == depths[last]
    while last >= 0:
        shared[last] |= depths[last] <= after
        last = parents[last]
    children, leaves, saved_words = [0] * len(ids), [0] * len(ids), [0] * len(ids)
    within = [0] * len(ids)
    for i in range(len(ids) - 1, -1, -1):
        if not within[i] and not (continued and i == len(ids) - 1):
            leaves[i] = 1
        saved_words[i] += (counts[i] - (not known[i])) * words[i]
        parent = parents[i]
        if parent >= 0:
            within[parent] += 1
            children[parent] += not known[i]
            counts[parent] += counts[i]
            leaves[parent] += leaves[i]
            saved_words[parent] += saved_words[i]
            if convs[parent] is None or (convs[i] is not None and convs[i] < convs[parent]):
                convs[parent] = convs[i]
    return [(ids[i], ids[p] if p >= 0 else None, depths[i], convs[i], None if p < 0 or shared[p] else convs[p],
             shared[i], counts[i], children[i], leaves[i], saved_words[i]) for i, p in enumerate(parents)]


def _partial_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tree nodes of each batch; the next batch is read ahead for its first path."""
    previous, batch = None, next(batches, None)
    while batch is not None:
        following = next(batches, None)
        if not len(batch):
            batch = following
            continue
        paths = batch.column("path").to_pylist()
        before = batch.column("before")[0].as_py() if previous is None else shared_turns(previous, paths[0])
        after = (batch.column("after")[0].as_py() if following is None
                 else shared_turns(paths[-1], following.column("path")[0].as_py()))
        nodes = tree_nodes(zip(paths, batch.column("n").to_pylist(), batch.column("conv_id").to_pylist()), before, after)
        for at in range(0, len(nodes), 10_000):
            columns = zip(*nodes[at:at + 10_000])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, field.type) for c, field in zip(columns, _PARTIAL)], schema=_PARTIAL)
        previous, batch = paths[-1], following


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one (depth 0) on.

    Takes the rows of :func:`conversation_paths`. Returns node_id, depth (turns), conv_id (smallest of the
    conversations that begin so; its first ``depth`` turns are the node's), parent_id, parent_conv_id, n_convs,
    n_children, n_leaves (nodes without children among the node and all below) and saved_tokens: the words that need
    not be computed again if each turn of the node and below is computed once for all its conversations. An empty
    table gives no rows. Conversations without turns count at depth 0.
    """
    distinct = paths.groupBy("path").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"))
    ordered = saved(distinct.repartitionByRange("path").sortWithinPartitions("path").withColumn(
        "part", F.spark_partition_id()))

    @F.udf("int")
    def shared(a, b):
        return shared_turns(a, b)

    # One row per partition.
    by_part = Window.orderBy("part")
    edges = ordered.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last")).select(
        "part", "first", "last", F.lag("last").over(by_part).alias("previous"), F.lead("first").over(by_part).alias("next")
    ).select("part", shared("previous", "first").alias("before"), shared("last", "next").alias("after"))
    partial = ordered.join(F.broadcast(edges), "part").select("path", "n", "conv_id", "before", "after").mapInArrow(
        _partial_nodes, "node_id binary, parent_id binary, depth long, conv_id long, parent_conv_id long, "
                        "shared boolean, n_convs long, n_children long, n_leaves long, saved_tokens long")
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = saved(partial.groupBy("node_id", "parent_id", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.min("parent_conv_id").alias("parent_conv_id"),
        F.max("shared").alias("shared"), *sums))
    # Parents that several batches have are few: at most the turns of two paths for each batch.
    parents = nodes.filter("shared").select(F.col("node_id").alias("parent_id"), F.col("conv_id").alias("known_conv_id"))
    return nodes.join(parents, "parent_id", "left").select(
        "node_id", "depth", "conv_id", "parent_id", F.coalesce("known_conv_id", "parent_conv_id").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens")
