"""Conversation tries against a trie of dictionaries.  All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

from retail_engine.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def plain_trie(conversations):
    """Nodes of {conv_id: [(role, text), ...]} as tuples in the order of the operator's columns."""
    members, children = {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        held, below = members[node], children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + ((len(held) - 1) * len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(c) for c in sorted(held) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(held), len(node), parent, len(held), len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def table(spark, conversations):
    rows = [(conv, i, role, text, "x") for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA)


def test_random_conversations(spark):
    rng = random.Random(5)
    # few different turns, so that beginnings of every length are shared; lengths lie around whole blocks
    conversations = {c: [(rng.choice("ua"), rng.choice(["é", "no", ""])) for _ in range(rng.choice([1, 2, 4, 5, 8, 9, 30]))] for c in range(-3, 400)}
    conversations |= {c: conversations[0][:8] for c in range(500, 700)}
    assert {tuple(r) for r in prefix_trie(table(spark, conversations)).collect()} == plain_trie(conversations)


def test_nulls_repeats_and_conversations_without_turns(spark):
    rows = [(1, None, "user", "first", ""), (1, 2, None, None, ""), (2, 0, "user", "first", ""), (2, 5, "", "", ""), (2, 5, "", "", ""), (None, 1, "user", "x", "")]
    ids = spark.createDataFrame([(0,), (1,), (9,), (None,)], "conv_id long")
    wanted = plain_trie({0: [], 1: [("user", "first"), ("", "")], 2: [("user", "first"), ("", ""), ("", "")], 9: []})
    assert {tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()} == wanted


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
