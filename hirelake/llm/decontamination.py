"""Benchmark passages in training documents, found by greedy string tiling.

A document and a benchmark item that share a run of words become a candidate
pair. For each pair the longest runs both have in common are marked as tiles,
longest first and never overlapping, with Karp-Rabin hashes to find them. An item
counts as leaked when tiles cover enough of it, in whatever order its parts stand, or
when one tile alone is a long quotation.

The benchmark is a stated set of items: it is read in blocks of bounded size, each
sent to all tasks, so documents are never shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.texts import mix

MIN_MATCH = 5
MIN_COVERAGE = 0.5
#: Words of a tile that leaks its item whatever share of it is covered.
LONG_TILE = 30
#: Characters of benchmark text that are sent to all tasks at once.
BLOCK_CHARS = 8_000_000

_WORD = re.compile(r"\w+")
_OUTPUT = "doc_id long, item_id long, coverage double, tiles long, longest long"


def tile(item: list[int], text: list[int], min_match: int) -> list[int]:
    """Lengths of the tiles that greedy string tiling finds, words of ``item`` and ``text`` given as numbers.

    The search length starts high and halves. At each length, hashes of the text's free runs
    are looked up for every free run of the item; matches are extended and marked longest first.
    """
    free_item, free_text = [True] * len(item), [True] * len(text)
    tiles: list[int] = []
    length = max(min_match, len(item) // 2)
    while True:
        runs = defaultdict(list)
        for at, key in _hashes(text, free_text, length):
            runs[key].append(at)
        matches = []
        for i, key in _hashes(item, free_item, length):
            for j in runs.get(key, ()):
                if i and j and free_item[i - 1] and free_text[j - 1] and item[i - 1] == text[j - 1]:
                    continue  # part of a match that begins earlier
                n = 0
                while (i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n]
                       and free_item[i + n] and free_text[j + n]):
                    n += 1
                if n >= length:
                    matches.append((-n, i, j))
        cut = False
        for n, i, j in sorted(matches):
            if all(free_item[i : i - n]) and all(free_text[j : j - n]):
                free_item[i : i - n] = free_text[j : j - n] = [False] * -n
                tiles.append(-n)
            else:
                cut = True
        if cut:
            continue  # what is left of an overlapped match may still be long enough
        if length == min_match:
            return tiles
        length = max(min_match, length // 2)


def _hashes(words: list[int], free: list[bool], length: int) -> Iterator[tuple[int, int]]:
    """Place and running hash of every run of ``length`` free words."""
    modulus, base = (1 << 61) - 1, 1_000_003
    top, value, run = pow(base, length - 1, modulus), 0, 0
    for at, word in enumerate(words):
        if not free[at]:
            value = run = 0
            continue
        if run == length:
            value = (value - words[at - length] * top) % modulus
            run -= 1
        value = (value * base + word) % modulus
        run += 1
        if run == length:
            yield at - length + 1, value


def _seeds(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words; 0 where it holds an unknown word."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total, known = np.zeros(n, np.uint64), np.ones(n, bool)
    for k in range(length):
        part = words[k : k + n]
        total = total * np.uint64(1_000_003) + part
        known &= part > 0
    return np.where(known, mix(total) | np.uint64(1), np.uint64(0))


class _Items:
    """A block of the benchmark, with its words numbered and its runs of words indexed."""

    def __init__(self, items: list[tuple[int, str]], min_match: int, min_coverage: float):
        self.min_match, self.min_coverage = min_match, min_coverage
        self.ids = [i for i, _ in items]
        self.numbers: dict[str, int] = {}
        self.words = [[self.numbers.setdefault(w, len(self.numbers) + 1) for w in _WORD.findall(text.lower())]
                      for _, text in items]
        seeds = [_seeds(np.array(words, np.uint64), min_match) for words in self.words]
        keys = np.concatenate([np.empty(0, np.uint64), *seeds])
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners = keys[order], np.repeat(np.arange(len(items)), [len(s) for s in seeds])[order]

    def leaks(self, text: str | None) -> Iterator[tuple[int, float, int, int]]:
        """item_id, coverage, number of tiles and longest tile of each item that ``text`` leaks."""
        if not text or not len(self.keys):
            return
        words = [self.numbers.get(w, 0) for w in _WORD.findall(text.lower())]
        found = _seeds(np.array(words, np.uint64), self.min_match)
        found = np.unique(found[found > 0])
        first, last = np.searchsorted(self.keys, found, "left"), np.searchsorted(self.keys, found, "right")
        for number in sorted({int(o) for a, b in zip(first, last) for o in self.owners[a:b]}):
            size, tiles = len(self.words[number]), tile(self.words[number], words, self.min_match)
            if tiles and (sum(tiles) >= self.min_coverage * size or max(tiles) >= LONG_TILE):
                yield self.ids[number], sum(tiles) / size, len(tiles), max(tiles)


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of about BLOCK_CHARS; one empty block if there are none."""
    items = benchmark.where("text IS NOT NULL").select("item_id", "text")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    for block in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]


def _scan(items: list[tuple[int, str]], min_match: int, min_coverage: float):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Items(items, min_match, min_coverage)
        for batch in batches:
            rows = [(doc_id, *leak) for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                    for leak in index.leaks(text.as_py())]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (
                pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()))],
                names=["doc_id", "item_id", "coverage", "tiles", "longest"])
    return scan


def _keep_clean(items: list[tuple[int, str]], min_match: int, min_coverage: float):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Items(items, min_match, min_coverage)
        for batch in batches:
            yield batch.filter(pa.array([next(index.leaks(t.as_py()), None) is None for t in batch.column("text")], pa.bool_()))
    return keep


def leaked_passages(docs: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH,
                    min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row for each document and benchmark item it leaks; clean documents have none.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of ``benchmark``.
    Returns doc_id, item_id, coverage (share of the item's words under tiles), tiles (their
    number) and longest (words of the longest). Words are runs of letters and digits in any
    case. Null and empty texts match nothing, nor do items of fewer than ``min_match`` words.
    Repeated rows of either table give repeated rows. Without items or documents the result
    is empty.
    """
    texts = docs.select("doc_id", "text")
    return reduce(DataFrame.union, (
        texts.mapInArrow(_scan(items, min_match, min_coverage), _OUTPUT) for items in _blocks(benchmark)))


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH,
                  min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """The rows of ``docs`` that leak no item, with all their columns; see ``leaked_passages``."""
    for items in _blocks(benchmark):
        docs = docs.mapInArrow(_keep_clean(items, min_match, min_coverage), docs.schema)
    return docs
