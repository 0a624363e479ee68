"""The prefix trie of conversations against a brute-force version."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from hirelake.llm.prefix_trie import Node, insert, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, words string"


def expected(conversations):
    """Every node's row, from conversations held as {number: [(role, text), ...]}."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children = {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
    rows = {}
    for path in sorted(members, key=len, reverse=True):
        mine, below = members[path], [rows[c] for c in children.get(path, [])]
        own = (len(mine) - 1) * (len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0)
        ends = ",".join(str(c) for c in sorted(mine) if len(conversations[c]) == len(path))
        rows[path] = (min(mine), len(path), min(members[path[:-1]]) if path else None, len(mine), len(below),
                      sum(b[5] for b in below) or 1, own + sum(b[6] for b in below), hashlib.sha256(ends.encode()).hexdigest())
    return sorted(rows.values(), key=str)


@pytest.fixture(scope="module")
def conversations():
    """Made-up conversations: shared openings, many equal ones, one that ends where others go on, one very long."""
    r = random.Random(6)
    turn = lambda k: (("user", "assistant")[k % 2], f"word{r.randrange(3)} " * (k % 3 + 1))
    found = {i: [turn(k) for k in range(r.randint(1, 6))] for i in range(400)}
    found |= {i: found[7][:3] for i in range(1000, 1200)} | {i: found[7][:1] + [("user", f"{i}")] for i in range(2000, 2300)}
    return found | {3000: found[7][:2] + [turn(k) for k in range(700)], 3001: [("", "")], 3002: [("", ""), ("", "x")]}


def rows_of(conversations):
    return [(c, k, role or None, text or None, "clash") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("block,batch", [(100_000, 10_000), (7, 50)])
def test_prefix_trie(spark, conversations, monkeypatch, block, batch):
    monkeypatch.setattr("hirelake.llm.prefix_trie.BLOCK_RANKS", block)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        turns = spark.createDataFrame(rows_of(conversations) + [(None, 1, "user", "lost", None)], SCHEMA).repartition(3)
        silent = spark.createDataFrame([(5000,), (7,), (None,)], "conv_id long")
        got = sorted((tuple(r) for r in prefix_trie(turns, silent).collect()), key=str)
        assert got == expected(conversations | {5000: []})
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_turns_without_number_come_first(spark):
    turns = spark.createDataFrame([(1, 0, "a", "x", None), (1, None, "b", "y", None), (2, 3, "b", "y", None)], SCHEMA)
    got = {(r.depth, r.n_convs, r.n_children) for r in prefix_trie(turns).collect()}
    assert got == {(0, 2, 1), (1, 2, 1), (2, 1, 0)}


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tree_layouts_grow_with_their_children():
    r, root = random.Random(1), Node(b"")
    keys = [bytes([i, *r.choices(range(3), k=3)]) for i in r.sample(range(256), 256)] + [b"\1", b"\1\1\1\1\1", b""]
    layouts = set()
    for row, key in enumerate(keys):
        insert(root, key, row)
        layouts.add(root.layout)
    assert layouts == {4, 16, 48, 256} and root.count == 256

    def walk(node, path):
        yield from [(path, node.row)] if node.row is not None else []
        for child in node.branches():
            yield from walk(child, path + child.path)
    assert dict(walk(root, b"")) == {key: row for row, key in enumerate(keys)}
