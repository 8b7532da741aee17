"""The tree of common beginnings of conversations, against one built from all beginnings."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from spendlens.llm.conversation_trie import (RadixNode, conversation_paths, end_nodes, prefix_trie,
                                             shared_turns, with_messages)

# Chat turns made up for the test.
TURNS = [(1, 0, "system", "Be brief"), (1, 1, "user", "Hello there"), (1, 2, "assistant", "Hi"),
         (2, 0, "system", "Be brief"), (2, 1, "user", "Hello there"), (2, 2, "assistant", "Good day"),
         (3, 1, "user", "Hello there"), (3, None, "system", "Be brief"), (4, 5, None, None), (5, 0, "", ""),
         (6, 1, "user", "a b"), (6, 1, "user", "a"), (7, 0, "user", "a"), (7, 1, "user", "a b"), (7, 2, "user", "a b")]


def expected_nodes(conversations):
    members, below = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                below[turns[:depth - 1]].add(turns[:depth])
    leaves, words = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in below
            words[node[:depth]] += (len(convs) - 1) * len(node[-1][1].split()) if node else 0
    return sorted((min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs),
                   len(below[node]), leaves[node], words[node]) for node, convs in members.items())


def found_nodes(nodes):
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return sorted(map(tuple, nodes.select(*columns).fillna(-1, ["parent_conv_id"]).collect()))


def as_rows(conversations):
    return [(conv, [{"role": r, "text": t} for r, t in turns]) for conv, turns in conversations.items()]


CONVERSATION = "conv_id long, messages array<struct<role: string, text: string>>"


def test_turns_become_ordered_messages(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("rows", F.lit(1))
    found = {r.conv_id: [tuple(m) for m in r.messages] for r in with_messages(turns).collect()}
    assert found[3] == [("system", "Be brief"), ("user", "Hello there")]
    assert found[4] == found[5] == [("", "")]
    assert found[6] == [("user", "a"), ("user", "a b")]
    nodes = prefix_trie(conversation_paths(with_messages(turns)))
    assert found_nodes(nodes) == expected_nodes({c: tuple(m) for c, m in found.items()})


@pytest.mark.parametrize("batch_rows", [1, 3, 10_000])
def test_tree_over_several_batches(spark, batch_rows):
    conversations = {i: tuple(("user", "xyz"[int(c)] * (1 + int(c)) + " more" * int(c)) for c in code)
                     for i, code in enumerate(["", "", "0", "00", "001", "0012", "0012", "002", "01", "1", "12" * 30,
                                               "12" * 30 + "0", "2", "2", "21"], start=10)}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        paths = conversation_paths(spark.createDataFrame(as_rows(conversations), CONVERSATION))
        nodes = prefix_trie(paths)
        assert found_nodes(nodes) == expected_nodes(conversations)
        ends = end_nodes(paths).join(nodes, "node_id").select(paths["conv_id"], "depth").collect()
        assert {r.conv_id: r.depth for r in ends} == {c: len(turns) for c, turns in conversations.items()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_table_and_empty_conversations(spark):
    none = spark.createDataFrame([], CONVERSATION)
    assert prefix_trie(conversation_paths(none)).count() == 0
    bare = spark.createDataFrame([(2, None), (3, []), (None, [])], CONVERSATION)
    assert found_nodes(prefix_trie(conversation_paths(bare))) == [(2, 0, -1, 3, 0, 1, 0)]


def test_long_and_repeated_conversations(spark):
    long = tuple(("user", f"turn {i % 7}") for i in range(3000))
    conversations = {1: long, 2: long, 3: long[:2999], 4: long[:1] + (("user", "w " * 50_000),)}
    nodes = prefix_trie(conversation_paths(spark.createDataFrame(as_rows(conversations), CONVERSATION)))
    top = nodes.filter("depth = 1").first()
    assert nodes.count() == 3002
    assert (top.conv_id, top.n_convs, top.n_children, top.n_leaves) == (1, 4, 2, 2)
    assert top.saved_tokens == 2 * 3 + 2 * 2 * 2998 + 2


def test_node_layouts_grow_and_keep_their_children():
    root = RadixNode(b"")
    rooms = []
    for byte in range(255, -1, -1):
        root.insert(bytes([byte, 7, byte]), (byte, byte))
        rooms.append(root.room)
    assert [rooms.count(room) for room in (4, 16, 48, 256)] == [4, 12, 32, 208]
    assert [child.path for child in root.ordered()] == [bytes([b, 7, b]) for b in range(256)]
    root.insert(bytes([9, 7]), (0, 0))
    split = root.children[root.place(9)]
    assert (split.path, split.ordered()[0].path) == (bytes([9, 7]), bytes([9]))
    assert shared_turns(b"a" * 45, b"a" * 45 + b"b") == 2
    assert shared_turns(None, b"") == -1
