"""Near-duplicate documents by SuperMinHash signatures, banding, confirmation and grouping.

Every document's set of word shingles gets a SuperMinHash signature: step ``j``
gives each shingle a random value in [j, j+1) and one register of a random
permutation, so the registers of a signature are correlated and vary less than
independent ones, and a document is done as soon as no register can fall further.
Documents that agree on all rows of a band share a bucket. Pairs from shared
buckets are confirmed on their full shingle sets, and confirmed links are grouped
into connected components.

Copies with equal shingle sets collapse to one node before banding. Within a
bucket, members are first compared with the bucket's smallest document only, and
where that leaves several components, with about four random members. What is
still apart is then compared in full: every member outside the bucket's largest
component with all members of other components, block by block. So a bucket of near
copies costs little more than a few comparisons a member, no pair that could join two
components is skipped, and no table of pairs is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.components import components
from hirelake.llm.texts import blocks, distinct, mix, shingles, utf8, words
from hirelake.session import materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 75
#: A pair of similarity 0.75 shares no bucket in about one of 9,000 cases, one of 0.8 in one of 300,000.
#: A passage that makes up 0.3 of many documents brings only 1 of 120 of them into one bucket.
BANDS = 24
BAND_ROWS = 4
#: Documents on each side of a block comparison, about.
CELL = 1000

_STEP = 0x9E3779B97F4A7C15


def superminhash(found: np.ndarray, owners: np.ndarray, documents: int, size: int) -> np.ndarray:
    """Signatures (documents x size) of the shingles ``found``, each owned by the document ``owners``.

    A document without shingles keeps infinite registers.
    """
    registers = np.full(documents * size, np.inf)
    elements, base = found, owners * size
    places = None
    for j in range(size):
        random = mix(elements + np.uint64(_STEP * (j + 1) % 2**64))
        value = j + (random >> np.uint64(12)).astype(np.float64) / 2.0**52
        pick = j + (mix(random) % np.uint64(size - j)).astype(np.int64)
        if places is None:
            register = pick
        else:
            rows = np.arange(len(elements))
            register = places[rows, pick].astype(np.int64)
            places[rows, pick] = places[rows, j]
            places[rows, j] = register
        np.minimum.at(registers, base + register, value)
        open_documents = registers.reshape(documents, size).max(axis=1) >= j + 1
        going = open_documents[base // size]
        if not going.any():
            break
        if places is None:
            places = np.tile(np.arange(size, dtype=np.min_scalar_type(size)), (int(going.sum()), 1))
            rows, first = np.arange(len(places)), pick[going]
            places[rows, first] = 0
            places[rows, 0] = first
        else:
            places = places[going]
        elements, base = elements[going], base[going]
    return registers.reshape(documents, size)


def _signatures(shingle_words: int, bands: int, rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for first, last in blocks(offsets):
                at = offsets[first : last + 1]
                found, owners = shingles(*words(data[at[0] : at[-1]], at - at[0]), shingle_words)
                found, owners = distinct(found, owners)
                n = last - first
                counts = np.bincount(owners, minlength=n)
                ends = np.concatenate([[0], np.cumsum(counts)])
                sums = []
                for salt in (1, 2):
                    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(found * np.uint64(2 * salt + 1) + np.uint64(salt)))])
                    sums.append((total[ends[1:]] - total[ends[:-1]]).view(np.int64))
                values = superminhash(found, owners, n, bands * rows).view(np.uint64).reshape(n, bands, rows)
                keys = np.zeros((n, bands), np.uint64)
                for r in range(rows):
                    keys = mix(keys + values[:, :, r])
                keys = mix(keys + np.arange(1, bands + 1, dtype=np.uint64)).view(np.int64)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(first, n),
                    "n_shingles": counts.astype(np.int64), "set_a": sums[0], "set_b": sums[1],
                    "buckets": pa.ListArray.from_arrays(np.arange(0, n * bands + 1, bands, dtype=np.int32), keys.ravel())})
    return sign


def _confirm(shingle_words: int, min_percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [utf8(batch.column(c)) for c in ("text_a", "text_b")]
            for first, last in blocks(sides[0][1] + sides[1][1]):
                n, sets = last - first, []
                for data, offsets in sides:
                    at = offsets[first : last + 1]
                    found, owners = distinct(*shingles(*words(data[at[0] : at[-1]], at - at[0]), shingle_words))
                    sets.append((owners.astype(np.uint64) << np.uint64(52)) | found)
                both = np.sort(np.concatenate(sets))
                shared = np.bincount((both[1:][both[1:] == both[:-1]] >> np.uint64(52)).astype(np.int64), minlength=n)
                union = np.bincount((both >> np.uint64(52)).astype(np.int64), minlength=n) - shared
                linked = pa.array((100 * shared >= min_percent * union) & (union > 0))
                yield pa.record_batch({c: batch.column(c).slice(first, n).filter(linked) for c in ("a", "b")})
    return confirm


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT,
                    bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """Each document's shingle count, component and whether it is the one to keep.

    Reads ``doc_id`` and ``text`` of ``docs``; other columns don't matter.
    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links of at least ``min_percent`` percent similarity) and kept (doc_id equals
    component_id). Null and empty texts and texts of white space only have an empty
    set and stand alone. Rows of one doc_id count as one document holding all their
    links. A null doc_id is linked with nothing, and kept. An empty table gives an
    empty table.
    """
    texts = docs.select("doc_id", "text")
    signed = materialize(texts.mapInArrow(
        _signatures(shingle_words, bands, band_rows),
        "doc_id long, n_shingles long, set_a long, set_b long, buckets array<long>"), "signatures")
    sets = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = sets.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"))
    # Only numbers meet on a set that many copies share; the buckets come from the one document that stands for it.
    copies = sets.select("doc_id", "set_a", "set_b").join(nodes, ["set_a", "set_b"])
    entries = sets.join(nodes.withColumnRenamed("node", "doc_id"), ["doc_id", "set_a", "set_b"], "left_semi").select(
        F.col("doc_id").alias("node"), "n_shingles", F.explode("buckets").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.min("node").alias("centre"), F.max("node").alias("last"),
                                           F.count("*").alias("members")).where("centre < last")
    members = materialize(entries.join(shared.drop("last"), "bucket"), "buckets")
    wanted = members.select(F.col("node").alias("doc_id")).distinct()
    candidates = materialize(texts.join(wanted, "doc_id", "left_semi"), "candidates")
    confirmed = lambda pairs: materialize(_confirmed(pairs, candidates, shingle_words, min_percent), "confirmed")
    links = confirmed(members.where("node <> centre").select(
        F.col("node").alias("a"), F.col("centre").alias("b")).distinct())
    few = F.pmod(F.xxhash64("node"), F.col("members")) < 4
    rest = _unsettled(members, components(links))
    pivots = rest.where(few).select("bucket", F.col("node").alias("pivot"), F.col("root").alias("pivot_root"))
    links = links.union(confirmed(rest.join(pivots, "bucket").where("root <> pivot_root").select(
        F.greatest("node", "pivot").alias("a"), F.least("node", "pivot").alias("b")).distinct()))
    rest = _unsettled(members, components(links))
    links = links.union(materialize(_compared_in_blocks(rest, candidates, shingle_words, min_percent), "confirmed"))
    copy_links = copies.where("doc_id <> node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    grouped = components(links.union(copy_links))
    found = signed.select("doc_id", "n_shingles").join(grouped.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    component = F.coalesce("root", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        component.eqNullSafe(F.col("doc_id")).alias("kept"))


def _unsettled(members: DataFrame, grouped: DataFrame) -> DataFrame:
    """The members of buckets that hold several components; ``minor`` outside the bucket's largest one."""
    placed = members.join(grouped, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mains = placed.groupBy("bucket", "root").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.max_by("root", "n").alias("main"), F.max("n").alias("most"), F.count("*").alias("roots")).where("roots > 1")
    return materialize(placed.join(mains, "bucket").select(
        "bucket", "node", "root", "members", (F.col("root") != F.col("main")).alias("minor"),
        (F.col("members") - F.col("most")).alias("minors")), "unsettled")


def _compared_in_blocks(rest: DataFrame, texts: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Links between each bucket's minor members and all its members of other components.

    Both sides are dealt into parts of about CELL documents, and each part of one side meets each
    of the other in a task of its own, which returns links only.
    """
    parts = lambda n: F.ceil(F.col(n) / CELL)
    part = lambda n: F.pmod(F.xxhash64("node"), parts(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), parts(n) - 1))
    left = rest.where("minor").select("bucket", part("minors").alias("i"), every("members").alias("j"), "node", "root", F.lit(True).alias("left"))
    right = rest.select("bucket", every("minors").alias("i"), part("members").alias("j"), "node", "root", F.lit(False).alias("left"))
    return left.union(right).join(texts.withColumnRenamed("doc_id", "node"), "node").groupBy("bucket", "i", "j").applyInArrow(
        _compare(shingle_words, min_percent), "a long, b long").distinct()


def _compare(shingle_words: int, min_percent: int):
    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        node, root, left = (cell.column(c).to_numpy() for c in ("node", "root", "left"))
        found, owners = [], []
        for chunk in cell.column("text").chunks:
            data, offsets = utf8(chunk)
            for first, last in blocks(offsets):
                at = offsets[first : last + 1]
                hashes, owner = distinct(*shingles(*words(data[at[0] : at[-1]], at - at[0]), shingle_words))
                found.append(hashes)
                owners.append(owner + first)
        hashes, owner = np.concatenate(found), np.concatenate(owners)
        size = np.bincount(owner, minlength=len(node))
        place = np.where(left, np.cumsum(left), np.cumsum(~left)) - 1
        known, number = np.unique(hashes, return_inverse=True)
        both = (np.bincount(number, left[owner], len(known)) > 0) & (np.bincount(number, ~left[owner], len(known)) > 0)
        number, owner = (np.cumsum(both) - 1)[number[both[number]]], owner[both[number]]
        order = np.argsort(number, kind="stable")
        number, owner = number[order], owner[order]
        shared = np.zeros((int(left.sum()), int((~left).sum())), np.float32)
        for start in range(0, int(both.sum()), 4096):  # in parts, to bound the dense tables
            part = slice(*np.searchsorted(number, [start, start + 4096]))
            column, mine = number[part] - start, owner[part]
            sides = []
            for side, rows in ((left, shared.shape[0]), (~left, shared.shape[1])):
                table, use = np.zeros((rows, int(column.max()) + 1), np.float32), side[mine]
                table[place[mine[use]], column[use]] = 1
                sides.append(table)
            shared += sides[0] @ sides[1].T
        union = size[left][:, None] + size[~left][None, :] - shared
        i, j = np.nonzero((100 * shared >= min_percent * union) & (root[left][:, None] != root[~left][None, :]))
        a, b = node[left][i], node[~left][j]
        return pa.table({"a": np.maximum(a, b), "b": np.minimum(a, b)})
    return compare


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    sides = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return sides.mapInArrow(_confirm(shingle_words, min_percent), "a long, b long").distinct()
