"""Placing documents into shards on a consistent-hash ring with bounded loads.

Every shard owns many virtual nodes on a ring; a document belongs to the next
virtual node clockwise of its hash. A shard takes documents up to its capacity;
those that overflow continue clockwise to the next shard with room. So balance is
guaranteed, and a change of the shard count moves few documents.

The ring is divided into a fixed number of arcs. Only the documents counted per
arc reach the driver, a table whose size doesn't depend on the input; where a
shard fills up within an arc, the arc's documents are divided by rank.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.session import materialize

SHARDS = 16
ARCS = 1 << 16
VIRTUAL_NODES = 128


def _ring(shards: int, virtual_nodes: int) -> dict[int, int]:
    """The shard that owns each virtual node's arc; on a shared arc the lower shard stays."""
    ring: dict[int, int] = {}
    for shard in range(shards):
        at = (shard + 1) * 0x9E3779B97F4A7C15
        for _ in range(virtual_nodes):
            at = (at * 6364136223846793005 + 1442695040888963407) % 2**64
            ring.setdefault((at ^ at >> 29) * 0xBF58476D1CE4E5B9 % 2**64 * ARCS >> 64, shard)
    return ring


def place_counts(counts: dict[int, int], shards: int, slack: float = 0.0,
                 virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int, int, int, int]]:
    """Pieces (arc, first rank, end rank, shard, first slot) for the number of documents in each arc.

    ``slack`` is the share by which a shard may exceed the mean; at 0 the shards'
    counts differ by one at most.
    """
    total = sum(counts.values())
    room = [int(total * (1 + slack)) // shards + (s < int(total * (1 + slack)) % shards) for s in range(shards)]
    load = [0] * shards
    ring = _ring(shards, virtual_nodes)
    nodes = sorted(a for a, s in ring.items() if room[s])
    pieces = []
    for arc, n in sorted(counts.items()):
        placed = 0
        while placed < n:
            shard = ring[nodes[bisect_left(nodes, arc) % len(nodes)]]
            taken = min(n - placed, room[shard] - load[shard])
            pieces.append((arc, placed, placed + taken, shard, load[shard]))
            load[shard] += taken
            placed += taken
            if load[shard] == room[shard]:
                nodes = [a for a in nodes if ring[a] != shard]
    return pieces


def shard_documents(docs: DataFrame, shards: int = SHARDS, slack: float = 0.0) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within the shard).

    Reads ``doc_id``, by which a document is placed; columns named shard or slot are
    replaced. Documents with a null doc_id share a place on the ring, as do repeated
    rows; both are divided by rank like any others. An empty table gives an empty table.
    """
    docs = docs.drop("shard", "slot")
    others = [F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind]  # maps have no hash
    placed = docs.select(F.struct("*").alias("document"), F.xxhash64("doc_id").alias("at"), F.xxhash64(*others).alias("tie"))
    order = Window.partitionBy("arc").orderBy("at", "tie")
    ranked = materialize(placed.withColumn("arc", F.shiftrightunsigned("at", 48)).select(
        "document", "arc", (F.row_number().over(order) - 1).alias("rank")), "arcs")
    counts = {r[0]: r[1] for r in ranked.groupBy("arc").count().collect()}
    pieces = docs.sparkSession.createDataFrame(
        place_counts(counts, shards, slack), "arc long, first long, end long, shard int, first_slot long")
    return ranked.join(F.broadcast(pieces), "arc").where("rank >= first AND rank < end").select(
        "document.*", "shard", (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot"))
