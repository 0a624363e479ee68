"""Removal of long strings that already occurred earlier in a corpus.

Every string of a fixed length (100 bytes, say) that also begins at an earlier place
is removed. Suffix arrays find the repeats, built over groups of passages that can
hold equal strings, so no task sees the whole corpus:

1. Each string is filed under the smallest hash of the short runs of bytes in it.
   Equal strings have equal keys, and neighbouring strings mostly share one, so a
   text becomes a few stretches per hundred bytes, each with a key.
2. Stretches whose key occurs nowhere else hold no repeats and are done.
3. The others are brought together by key with their bytes; a suffix array over them
   shows which strings occurred before.

A key that many documents share is thinned out where it arises: of equal keys, and
of equal stretches, in one batch of documents only the first travels to the key's task.
If the different stretches of one key still outgrow an array, as they do around a passage
that stands in very many texts, that task hands them on, divided by the hashes of longer
runs and in the end by whole strings. Equal strings meet again under each of these keys, and
no task holds more than about two arrays' worth of passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.suffix_array import later_copies
from hirelake.llm.texts import blocks, mix, utf8
from hirelake.session import materialize, shuffle_partitions

LENGTH = 100
#: Bytes of the runs whose hashes make up a key.
RUN = 32
#: Bytes of passages that one suffix array covers, about.
ARRAY_BYTES = 2_000_000

_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWEST = -(2**63)


def run_lengths(length: int) -> tuple[int, int, int]:
    """Bytes of the runs that make up keys: at first, for a key with too many passages, and for the rest."""
    run = min(RUN, 1 << (length.bit_length() - 1))
    return run, (run + 3 * length) // 4, length


def stretches(data: np.ndarray, offsets: np.ndarray, length: int, run: int) -> tuple[np.ndarray, ...]:
    """First place, last place and key of each stretch of strings of ``length`` bytes that share a key.

    A string's key is the smallest hash of the runs of ``run`` bytes in it.

    The last array tells whether a stretch may repeat strings of its own: the run that gave its key
    then occurs in it again after the first occurrence was left behind. Places count from the start of
    ``data``; no string crosses from one text to the next.
    """
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool)
    hashes, width = _CODES[data], 1
    while width < run:
        step = min(width, run - width)
        hashes = hashes[:-step] * np.uint64(0xD6E8FEB86659FD93) + (hashes[step:] ^ (hashes[step:] >> np.uint64(32)))
        width += step
    hashes = mix(hashes)
    least, span, wanted = hashes, 1, length - run + 1
    while span * 2 <= wanted:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < wanted:
        least = np.minimum(least[: len(least) - (wanted - span)], least[wanted - span :])
    inside = np.zeros(len(least) + 1, np.int64)  # +1 where a text's strings begin, -1 behind its last
    long = np.flatnonzero(np.diff(offsets) >= length)
    np.add.at(inside, offsets[long], 1)
    np.add.at(inside, offsets[long + 1] - length + 1, -1)
    inside = np.cumsum(inside[:-1]) > 0
    opens = inside.copy()
    opens[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    opens[offsets[long]] = True
    first = np.flatnonzero(opens)
    closes = np.zeros(len(least) + 1, bool)
    closes[first] = True
    closes[offsets[long + 1] - length + 1] = True
    edges = np.flatnonzero(closes)
    last = edges[np.searchsorted(edges, first, side="right")] - 1
    left = np.cumsum(np.concatenate([[0], hashes[: len(least)] == least]))
    return first, last, least[first], left[last] > left[first]


def _keys(length: int):
    """Rows (key, doc, place): a stretch, its place doubled, plus one where its key is known to repeat."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            docs = batch.column("doc").to_numpy()
            found = []
            for first, last in blocks(offsets):
                at = offsets[first : last + 1]
                places, _, values, own = stretches(data[at[0] : at[-1]], at - at[0], length, run_lengths(length)[0])
                owner = np.searchsorted(at - at[0], places, side="right") - 1
                found.append((values, docs[first:last][owner], (places - (at - at[0])[owner]) * 2 + own))
            if not found:
                continue
            values, owners, places = map(np.concatenate, zip(*found))
            order = np.argsort(values, kind="stable")
            values, owners, places = values[order], owners[order], places[order]
            again = np.concatenate([[False], values[1:] == values[:-1]]) if len(values) else np.empty(0, bool)
            places[again | np.append(again[1:], False)] |= 1
            values = np.where(again, mix(values + owners.view(np.uint64) + places.view(np.uint64)), values)
            yield pa.record_batch({"key": values.view(np.int64), "doc": owners, "place": places})
    return keys


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows in the order of their keys, those that are known to repeat or have a neighbour with their key."""
    held = None
    for batch in batches:
        columns = [batch.column(c).to_numpy() for c in ("key", "doc", "place")]
        if held is not None:
            columns = [np.concatenate([h, c]) for h, c in zip(held[0], columns)]
        if not len(columns[0]):
            continue
        same = columns[0][1:] == columns[0][:-1]
        use = (columns[2] & 1 == 1) | np.append(same, False) | np.concatenate([[held is not None and held[1]], same])
        held = [c[-1:] for c in columns], bool(len(same) and same[-1]) or (held is not None and len(same) == 0 and held[1])
        yield pa.record_batch({"doc": columns[1][:-1][use[:-1]], "place": columns[2][:-1][use[:-1]] >> 1})
    if held is not None and (held[1] or held[0][2][0] & 1):
        yield pa.record_batch({"doc": held[0][1], "place": held[0][2] >> 1})


_PASSAGES = "key long, doc long, digest long, place long, strings long, passage binary"


def _passages(length: int):
    """The bytes of each marked stretch; of equal stretches in a batch the later ones come without bytes, as repeats."""
    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by([("doc", "ascending"), ("digest", "ascending")])
            data, offsets = utf8(batch.column("text"))
            docs, digests = batch.column("doc").to_numpy(), batch.column("digest").to_numpy()
            marks, mark_offsets = batch.column("places").flatten().to_numpy(), np.concatenate(
                [[0], np.cumsum(batch.column("places").value_lengths().to_numpy())])
            seen: dict[bytes, tuple] = {}
            for first, last in blocks(offsets):
                at = offsets[first : last + 1]
                starts, ends, keys, _ = stretches(data[at[0] : at[-1]], at - at[0], length, run_lengths(length)[0])
                marked = marks[mark_offsets[first] : mark_offsets[last]] + np.repeat(
                    at[:-1] - at[0], np.diff(mark_offsets[first : last + 1]))
                use = np.isin(starts, marked)
                starts, ends, keys = starts[use], ends[use], keys[use]
                owner = np.searchsorted(at - at[0], starts, side="right") - 1
                places = starts - (at - at[0])[owner]
                content = data[at[0] : at[-1]].tobytes()
                found: list[bytes | None] = [content[a : b + length] for a, b in zip(starts.tolist(), ends.tolist())]
                owners, versions = docs[first:last][owner], digests[first:last][owner]
                for i, row in enumerate(zip(owners.tolist(), versions.tolist(), places.tolist())):
                    if seen.setdefault(found[i], row) != row:
                        found[i] = None
                spread = mix(keys + places.view(np.uint64) + owners.view(np.uint64))
                known = np.fromiter((f is None for f in found), bool, len(found))
                yield pa.record_batch({
                    "key": np.where(known, spread, keys).view(np.int64), "doc": owners, "digest": versions, "place": places,
                    "strings": ends - starts + 1, "passage": pa.array(found, pa.binary())})
    return passages


def _repeats(length: int, finer: int | None, array_bytes: int):
    """Repeats among passages in the order of their keys: rows without bytes, one a run of removed strings.

    Where the passages of one key outgrow an array, the first ones with each string come back instead,
    divided by runs of ``finer`` bytes. Without ``finer``, the strings of a key are equal and only the first is held.
    """
    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, divided = None, None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            known = pc.is_null(table.column("passage"))
            yield from table.filter(known).to_batches()
            table = table.filter(pc.invert(known))
            if divided is not None:
                same = pc.equal(table.column("key"), divided)
                yield from _divided(table.filter(same), length, finer)
                table = table.filter(pc.invert(same))
            if not table.num_rows:
                continue
            held = pa.concat_tables([held, table]) if held is not None else table
            if held.column("passage").nbytes < array_bytes:
                continue
            keys = held.column("key").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
            if cut:
                yield _search(held.slice(0, cut), length)[0]
                held = held.slice(cut)
            if held.column("passage").nbytes >= array_bytes // 2:
                found, held = _search(held, length)
                yield found
                if finer and held.column("passage").nbytes >= array_bytes // 2:
                    yield from _divided(held, length, finer)
                    held, divided = None, int(keys[-1])
        if held is not None:
            yield _search(held, length)[0]
    return repeats


def _divided(table: pa.Table, length: int, run: int) -> Iterator[pa.RecordBatch]:
    """The passages of ``table`` as stretches whose strings share a run of ``run`` bytes."""
    for batch in table.to_batches(max_chunksize=10_000):
        data, offsets = utf8(batch.column("passage"))
        doc, digest, place = (batch.column(c).to_numpy() for c in ("doc", "digest", "place"))
        for first, last in blocks(offsets):
            at = offsets[first : last + 1]
            content = data[at[0] : at[-1]]
            starts, ends, keys, _ = stretches(content, at - at[0], length, run)
            owner = np.searchsorted(at - at[0], starts, side="right") - 1
            content = content.tobytes()
            yield _rows(keys.view(np.int64), doc[first:last][owner], digest[first:last][owner],
                        place[first:last][owner] + starts - (at - at[0])[owner], ends - starts + 1,
                        [content[a : b + length] for a, b in zip(starts.tolist(), ends.tolist())])


def _rows(key, doc, digest, place, strings, passage) -> pa.RecordBatch:
    return pa.record_batch({"key": pa.array(key, pa.int64()), "doc": doc, "digest": digest, "place": place,
                            "strings": strings, "passage": pa.array(passage, pa.binary())})


def _search(table: pa.Table, length: int) -> tuple[pa.RecordBatch, pa.Table]:
    """Runs of strings in ``table``'s passages that also begin earlier, in the order of doc, digest and place.

    The second value holds the passages with a string that does not.
    """
    table = table.sort_by([(c, "ascending") for c in ("doc", "digest", "place")]).combine_chunks()
    doc, digest, place, strings = (table.column(c).to_numpy() for c in ("doc", "digest", "place", "strings"))
    fresh = np.ones(len(doc), bool)  # repeated rows of a table bring a passage twice
    fresh[1:] = (doc[1:] != doc[:-1]) | (digest[1:] != digest[:-1]) | (place[1:] != place[:-1])
    data, offsets = utf8(table.column("passage").chunk(0))
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, offsets[:-1][fresh], 1)
    np.add.at(change, (offsets[:-1] + strings)[fresh], -1)
    copies = later_copies(data, np.cumsum(change[:-1]) > 0, length)
    owner = np.searchsorted(offsets, copies, side="right") - 1
    new = table.filter(pa.array(fresh & (np.bincount(owner, minlength=len(doc)) < strings)))
    opens = np.ones(len(copies), bool)
    opens[1:] = (copies[1:] != copies[:-1] + 1) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(opens)
    count = np.diff(np.append(first, len(copies)))
    owner, at = owner[first], copies[first]
    return _rows([None] * len(at), doc[owner], digest[owner], place[owner] + at - offsets[owner], count, [None] * len(at)), new


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its spans, and how many bytes and separate runs were removed."""
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
            text, kept, removed, runs, at = text.as_py(), [], 0, 0, 0
            for first, end in sorted((s["first"], s["end"]) for s in spans):
                if first > at or not runs:
                    kept.append(text[at:first])
                    runs += 1
                    at = first
                removed += max(0, end - at)
                at = max(at, end)
            kept.append(text[at:])
            rows.append((removed, runs, b"".join(kept)))
        removed, runs, kept = zip(*rows) if rows else ((), (), ())
        yield pa.record_batch({
            "doc": batch.column("doc"), "digest": batch.column("digest"), "n_removed": pa.array(removed, pa.int64()),
            "n_spans": pa.array(runs, pa.int64()), "kept": pa.array(kept, pa.binary())})


def document_key() -> tuple:
    """Columns ``doc`` and ``digest`` that name a document: its number (null counts as the smallest) and a hash of its text."""
    return F.coalesce("doc_id", F.lit(_LOWEST)).alias("doc"), F.xxhash64("text").alias("digest")


def without_repeats(docs: DataFrame, length: int = LENGTH, array_bytes: int = ARRAY_BYTES) -> DataFrame:
    """The documents that lose text, each with what is left of it.

    Reads doc_id and text of ``docs``. A byte is removed if a string of ``length`` bytes that
    covers it also begins earlier: in a document with a smaller doc_id, or further ahead in the
    same one. Strings are judged on the texts as given and never cross documents. Returns doc and
    digest (see ``document_key``), n_removed (bytes), n_spans (separate runs) and kept (the other
    bytes; a cut may fall within a character). Documents that aren't returned stay whole: among
    them null, empty and short ones. Rows with equal doc_id and text count as one document; different
    texts under one doc_id are ordered by their hash. ``array_bytes`` bounds the passages a task
    holds, not the result.
    """
    spark = docs.sparkSession
    texts = docs.select(*document_key(), F.col("text").cast("binary").alias("text")).where(F.octet_length("text") >= length)
    keyed = texts.select("doc", "text").mapInArrow(_keys(length), "key long, doc long, place long")
    marked = keyed.repartition(shuffle_partitions(spark), "key").sortWithinPartitions("key").mapInArrow(
        _repeated, "doc long, place long").groupBy("doc").agg(F.collect_set("place").alias("places"))
    candidates = materialize(texts.join(marked, "doc"), "candidates")
    passages, repeats = candidates.mapInArrow(_passages(length), _PASSAGES), []
    for finer in (*run_lengths(length)[1:], None):
        found = materialize(passages.repartition(shuffle_partitions(spark), "key").sortWithinPartitions("key").mapInArrow(
            _repeats(length, finer, array_bytes), _PASSAGES), "repeats")
        repeats.append(found.where("passage IS NULL"))
        passages = found.where("passage IS NOT NULL")
        if passages.isEmpty():
            break
    spans = reduce(DataFrame.union, repeats).groupBy("doc", "digest").agg(F.collect_list(F.struct(
        F.col("place").alias("first"), (F.col("place") + F.col("strings") + length - 1).alias("end"))).alias("spans"))
    return candidates.select("doc", "digest", "text").join(spans, ["doc", "digest"]).mapInArrow(
        _cut, "doc long, digest long, n_removed long, n_spans long, kept binary").dropDuplicates(["doc", "digest"])
