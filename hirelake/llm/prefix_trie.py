"""Prefix trie of conversations: every opening that conversations share, and what sharing it saves.

A turn's content is named by a fixed number of bytes, most significant first, so a
conversation becomes a byte string and its openings are the prefixes that end between
turns. Equal conversations collapse to one string, and the strings are numbered in the
order of their bytes. Each task puts its strings into adaptive radix trees, whose nodes
grow with their number of children and hold bytes that all their keys share in one
piece; only depths between turns become nodes of the result. Nodes that several trees
hold are merged by a digest of their prefix, with sums that Spark combines before the
shuffle, so an opening shared by most conversations costs one row a tree.

The strings below a node are neighbours in the numbering. Sums over a subtree are
therefore differences of running totals, whatever its size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.operators.numbering import number_rows
from hirelake.session import materialize, shuffle_partitions

#: Bytes of a turn's name.
TURN_BYTES = 16
#: Numbers whose running totals one task adds up.
BLOCK_RANKS = 100_000
#: Conversation numbers joined into one piece of text before they are hashed.
PIECE_IDS = 20_000


class Node:
    """A node of an adaptive radix tree: its own bytes, the key that ends there, and a child for each next byte.

    Up to 4 and up to 16 children stand beside their bytes; up to 48 are found through a table of 256
    places, and more stand in such a table themselves.
    """

    __slots__ = ("path", "row", "layout", "keys", "children", "count")

    def __init__(self, path: bytes, row: int | None = None):
        self.path, self.row = path, row
        self.layout, self.keys, self.children, self.count = 4, bytearray(), [], 0

    def child(self, byte: int) -> Node | None:
        if self.layout <= 16:
            at = self.keys.find(byte)
            return self.children[at] if at >= 0 else None
        if self.layout == 48:
            at = self.keys[byte]
            return self.children[at - 1] if at else None
        return self.children[byte]

    def put(self, node: Node) -> None:
        """Add a child, or replace the one that begins with the same byte."""
        byte = node.path[0]
        if self.layout == 256:
            self.count += self.children[byte] is None
            self.children[byte] = node
            return
        at = self.keys.find(byte) if self.layout <= 16 else self.keys[byte] - 1
        if at >= 0:
            self.children[at] = node
            return
        if self.count == self.layout:
            self._grow()
            self.put(node)
            return
        self.children.append(node)
        self.count += 1
        if self.layout <= 16:
            self.keys.append(byte)
        else:
            self.keys[byte] = self.count

    def _grow(self) -> None:
        if self.layout == 4:
            self.layout = 16
        elif self.layout == 16:
            places = bytearray(256)
            for at, byte in enumerate(self.keys):
                places[byte] = at + 1
            self.layout, self.keys = 48, places
        else:
            self.children = [self.children[at - 1] if at else None for at in self.keys]
            self.layout, self.keys = 256, bytearray()

    def branches(self) -> list[Node]:
        return [c for c in self.children if c is not None] if self.layout == 256 else self.children


def _shared(a: bytes, b: bytes) -> int:
    """How many bytes ``a`` and ``b`` have in common from the start."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    low, high = 0, n  # a[:low] is shared, a[:high] is not
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


def insert(root: Node, key: bytes, row: int) -> None:
    """Put ``key`` into the tree; a node whose bytes it shares in part is split there."""
    node, at = root, 0
    while at < len(key):
        child = node.child(key[at])
        if child is None:
            node.put(Node(key[at:], row))
            return
        same = _shared(child.path, key[at : at + len(child.path)])
        if same < len(child.path):
            upper = Node(child.path[:same])
            child.path = child.path[same:]
            upper.put(child)
            node.put(upper)
            child = upper
        node, at = child, at + same
    node.row = row


_NODES = ("node binary, parent binary, depth long, words long, first long, last long, n_convs long, conv_id long")


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one tree for each batch of numbered strings, with the totals of that batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        paths, words = batch.column("path").to_pylist(), batch.column("words").to_pylist()
        # Of the strings below a node: lowest and highest number, conversations, smallest conversation.
        stats = list(zip(*(batch.column(c).to_pylist() for c in ("rank", "rank", "n_convs", "conv_id"))))
        root = Node(b"")
        for row, path in enumerate(paths):
            insert(root, path, row)
        order, above = [(root, 0)], [-1]
        for at, (node, end) in enumerate(order):  # grows as it goes: parents before children
            for child in node.branches():
                order.append((child, end + len(child.path)))
                above.append(at)
        totals: list[tuple | None] = [None if n.row is None else stats[n.row] for n, _ in order]
        example = [n.row for n, _ in order]
        for at in range(len(order) - 1, 0, -1):
            up, mine, known = above[at], totals[at], totals[above[at]]
            totals[up] = mine if known is None else (
                min(mine[0], known[0]), max(mine[1], known[1]), mine[2] + known[2], min(mine[3], known[3]))
            if example[up] is None:
                example[up] = example[at]
        empty = hashlib.md5(b"", usedforsecurity=False)
        names = [(empty, empty.digest())] * len(order)
        rows = [(empty.digest(), None, 0, 0, *totals[0])]
        for at in range(1, len(order)):
            state, name = names[above[at]]
            state, end, row = state.copy(), order[at][1], example[at]
            for depth in range(order[above[at]][1] // TURN_BYTES + 1, end // TURN_BYTES + 1):
                state.update(paths[row][(depth - 1) * TURN_BYTES : depth * TURN_BYTES])
                parent, name = name, state.digest()
                rows.append((name, parent, depth, words[row][depth - 1], *totals[at]))
            names[at] = state, name
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), [pa.binary()] * 2 + [pa.int64()] * 6)],
                              ["node", "parent", "depth", "words", "first", "last", "n_convs", "conv_id"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers of conversations that end at one node, joined by commas in rows of at most PIECE_IDS."""
    node, ids, done = None, [], []

    def rows() -> pa.RecordBatch:
        nodes, firsts, texts = zip(*done)
        return pa.record_batch({"node": pa.array(nodes, pa.binary()), "least": pa.array(firsts, pa.int64()),
                                "piece": pa.array(texts, pa.string())})
    for batch in batches:
        for name, conv_id in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
            if name != node or len(ids) == PIECE_IDS:
                if ids:
                    done.append((node, ids[0], ",".join(map(str, ids))))
                node, ids = name, []
            ids.append(conv_id)
        if done:
            yield rows()
            done.clear()
    if ids:
        done.append((node, ids[0], ",".join(map(str, ids))))
        yield rows()


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces, which arrive in order, joined by commas."""
    node, state = None, None
    for batch in batches:
        nodes, hashes = [], []
        for name, piece in zip(batch.column("node").to_pylist(), batch.column("piece").to_pylist()):
            if name != node:
                if state:
                    nodes.append(node)
                    hashes.append(state.hexdigest())
                node, state = name, hashlib.sha256(piece.encode())
            else:
                state.update(b"," + piece.encode())
        yield pa.record_batch({"node": pa.array(nodes, pa.binary()), "ends_sha256": pa.array(hashes, pa.string())})
    if state:
        yield pa.record_batch({"node": pa.array([node], pa.binary()), "ends_sha256": pa.array([state.hexdigest()])})


def _end_digests(ends: DataFrame) -> DataFrame:
    """For each ``node`` of ``ends`` (node, conv_id) the hash of its conversations' numbers in ascending order.

    The numbers are joined where they lie after a sort that spreads one node over many tasks;
    only the joined pieces of a node meet, and stream through the hash.
    """
    parts = shuffle_partitions(ends.sparkSession)
    pieces = ends.repartitionByRange(parts, "node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(
        _pieces, "node binary, least long, piece string")
    return pieces.repartition(parts, "node").sortWithinPartitions("node", "least").mapInArrow(
        _hashed, "node binary, ends_sha256 string")


def _running_totals(nodes: DataFrame) -> DataFrame:
    """``leaves`` and ``saved`` of all nodes that first occur up to each ``rank``."""
    block = F.floor(F.col("rank") / BLOCK_RANKS)
    totals = nodes.groupBy(F.col("first").alias("rank")).agg(F.sum("leaf").alias("leaves"), F.sum("saved").alias("saved"))
    within = Window.partitionBy(block).orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    # One row a block: a window over them all is small.
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = totals.groupBy(block.alias("block")).agg(F.sum("leaves").alias("l"), F.sum("saved").alias("s")).select(
        "block", F.coalesce(F.sum("l").over(before), F.lit(0)).alias("l"), F.coalesce(F.sum("s").over(before), F.lit(0)).alias("s"))
    inside = totals.select("rank", block.alias("block"), F.sum("leaves").over(within).alias("leaves"), F.sum("saved").over(within).alias("saved"))
    return inside.join(blocks, "block").select("rank", (F.col("leaves") + F.col("l")).alias("leaves"), (F.col("saved") + F.col("s")).alias("saved"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different opening of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns follow ``turn``, null first, and among equals a digest of their content. A null role or text is an
    empty one. ``conversations`` may name more conversations (conv_id), which have no turns. Rows without conv_id
    are left out. A node is a sequence of turns that some conversation begins with; the root is the
    empty one. Returns conv_id (the smallest of the node's conversations), depth (turns), parent_conv_id (null for the
    root), n_convs (conversations that begin so), n_children, n_leaves (nodes without children in the subtree, the node
    itself included), saved_tokens (words that need no second pass when each node of the subtree is read once: all its
    conversations but one times the words of its last turn) and ends_sha256 (SHA-256 of the comma-joined numbers, in
    ascending order, of the conversations that end here). One conversation's turns are held together, at 24 bytes
    each. An empty table gives an empty table.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    named = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("name"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    whole = named.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "name", "words"))).alias("turns")).select(
        "conv_id", F.unhex(F.array_join("turns.name", "")).alias("path"), F.col("turns.words").alias("words"))
    if conversations is not None:
        known = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
        whole = whole.join(known, "conv_id", "full").select(
            "conv_id", F.coalesce("path", F.lit(b"")).alias("path"), F.coalesce("words", F.expr("CAST(array() AS array<int>)")).alias("words"))
    whole = materialize(whole.withColumn("node", F.unhex(F.md5("path"))), "conversations")
    strings = whole.groupBy("node").agg(F.any_value("path").alias("path"), F.any_value("words").alias("words"),
                                        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    numbered = number_rows(strings.drop("node"), [F.col("path").asc()], column="rank")
    merged = numbered.mapInArrow(_nodes, _NODES).groupBy("node").agg(
        F.any_value("parent").alias("parent"), F.any_value("depth").alias("depth"), F.any_value("words").alias("words"),
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    merged = materialize(merged, "trie-nodes")
    children = merged.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = materialize(merged.join(children, "node", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "leaf": F.col("n_children").isNull().cast("long"),
        "saved": (F.col("n_convs") - 1) * F.col("words")}), "trie-nodes")
    # Nodes that first occur in one string lie on one path: those further down are in the subtree.
    down = Window.partitionBy("first").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, 0)
    summed = nodes.withColumns({"n_leaves": F.sum("leaf").over(down), "saved_tokens": F.sum("saved").over(down)})
    totals = materialize(_running_totals(nodes), "running-totals")
    at = lambda rank: totals.select(F.col("rank").alias(rank), F.struct("leaves", "saved").alias(f"up_to_{rank}"))
    shared = nodes.where("last > first").select("node", "first", "last").join(at("first"), "first").join(at("last"), "last").select(
        "node", *[(F.col(f"up_to_last.{c}") - F.col(f"up_to_first.{c}")).alias(f"more_{c}") for c in ("leaves", "saved")])
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = summed.join(shared, "node", "left").join(parents, "parent", "left").join(
        _end_digests(whole.select("node", "conv_id")), "node", "left")
    more = lambda column, extra: (F.col(column) + F.coalesce(extra, F.lit(0))).alias(column)
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", more("n_leaves", "more_leaves"),
                        more("saved_tokens", "more_saved"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
