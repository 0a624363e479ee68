"""Language identification by rank-order profiles of n-grams.

A profile lists the most frequent n-grams of a language in order. A document's own
most frequent n-grams are ranked the same way; the sum of how far each stands out
of place in a profile is its distance, and the nearest profile names the language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.texts import BLOCK_BYTES, mix

MAX_N = 3
PROFILE_GRAMS = 300
#: Documents of each language that its profile is learned from, about.
SAMPLE_DOCUMENTS = 2000
UNKNOWN = "und"

_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """By code point, made once in each worker."""
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letters[0]


def _blocks(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    first, size, held = 0, 0, []
    for at, text in enumerate(texts):
        held.append((text or "").replace("\0", " "))
        size += len(held[-1])
        if size >= BLOCK_BYTES or len(held) == 1024:
            yield first, held
            first, size, held = at + 1, 0, []
    if held:
        yield first, held


def gram_counts(texts: list[str], max_n: int = MAX_N) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, n-gram hash (52 bits) and count of each n-gram of each text; 1,024 texts at most.

    Letters count in lower case, everything else as one space between words.
    """
    codes = np.frombuffer(("\0".join(texts).lower() + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = codes == 0
    codes = np.where(_is_letter()[codes] | ends, codes, 32).astype(np.uint64)
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 32) | ((codes[:-1] != 32) & (codes[:-1] != 0))
    codes, numbers = codes[keep], (np.cumsum(ends) - ends)[keep].astype(np.uint64)
    found, packed, whole = [], np.zeros(len(codes), np.uint64), np.ones(len(codes), bool)
    for n in range(1, max_n + 1):
        size = len(codes) - n + 1
        if size <= 0:
            break
        packed, whole = packed[:size] * np.uint64(0x110001) + codes[n - 1 :], whole[:size] & (codes[n - 1 :] != 0)
        if n == 1:
            use = whole & (codes != 32)
        else:
            use = whole
        found.append(numbers[:size][use] << np.uint64(52) | mix(packed[use] + np.uint64(n)) >> np.uint64(12))
    keys = np.sort(np.concatenate(found))
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    counts = np.diff(np.append(at, len(keys)))
    return (keys[at] >> np.uint64(52)).astype(np.int64), keys[at] & np.uint64((1 << 52) - 1), counts


def _count(max_n: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            for first, texts in _blocks(batch.column("text").to_pylist()):
                numbers, grams, counts = gram_counts(texts, max_n)
                own = langs[first : first + len(texts)]
                for lang in sorted(set(own)):
                    mine = (own == lang)[numbers]
                    keys, at = np.unique(grams[mine], return_inverse=True)
                    yield pa.record_batch({
                        "lang": pa.array([lang] * len(keys), pa.string()), "gram": keys.astype(np.int64),
                        "n": np.bincount(at, counts[mine], minlength=len(keys)).astype(np.int64)})
    return count


def learn_profiles(labelled: DataFrame, max_n: int = MAX_N, profile_grams: int = PROFILE_GRAMS,
                   sample_documents: int = SAMPLE_DOCUMENTS) -> dict[str, list[int]]:
    """Each language's most frequent n-grams in order, from rows of (doc_id, text, lang) with neither text nor lang null.

    Of each language about ``sample_documents`` documents are used, chosen by a hash of their number
    and text where they are read, so no language is gathered in one task.
    """
    of_lang = Window.partitionBy("lang")
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    # One row a language.
    sizes = usable.groupBy("lang").agg(F.count("*").alias("documents"))
    sample = usable.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("doc_id", "text"), F.col("documents")) < sample_documents)
    grams = sample.select("text", "lang").mapInArrow(_count(max_n), "lang string, gram long, n long").groupBy(
        "lang", "gram").agg(F.sum("n").alias("n"))
    top = grams.withColumn("rank", F.row_number().over(of_lang.orderBy(F.desc("n"), "gram"))).where(
        F.col("rank") <= profile_grams)
    profiles: dict[str, list[int]] = {}
    for lang, gram in top.orderBy("lang", "rank").select("lang", "gram").collect():
        profiles.setdefault(lang, []).append(gram)
    return profiles


def _predict(profiles: dict[str, list[int]], max_n: int, profile_grams: int):
    names = sorted(profiles)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = []
        for name in names:
            grams = np.array(profiles[name], np.uint64)
            order = np.argsort(grams)
            known.append((grams[order], order))
        for batch in batches:
            for first, texts in _blocks(batch.column("text").to_pylist()):
                numbers, grams, counts = gram_counts(texts, max_n)
                order = np.lexsort((grams, -counts, numbers))
                numbers, grams = numbers[order], grams[order]
                starts = np.searchsorted(numbers, np.arange(len(texts)))
                rank = np.arange(len(numbers)) - starts[numbers]
                top = rank < profile_grams
                numbers, grams, rank = numbers[top], grams[top], rank[top]
                sizes = np.bincount(numbers, minlength=len(texts))
                distances = np.zeros((len(names), len(texts)))
                for row, (sorted_grams, places) in enumerate(known):
                    at = np.minimum(np.searchsorted(sorted_grams, grams), len(sorted_grams) - 1)
                    off = np.where(sorted_grams[at] == grams, np.abs(places[at] - rank), profile_grams)
                    distances[row] = np.bincount(numbers, off, minlength=len(texts))
                if names:
                    best, least = distances.argmin(axis=0), distances.min(axis=0)
                    score = np.where(sizes > 0, 1 - least / np.maximum(1, sizes * profile_grams), 0.0)
                    langs = [names[b] if n else UNKNOWN for b, n in zip(best, sizes)]
                else:
                    langs, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(first, len(texts)),
                    "lang_pred": pa.array(langs, pa.string()), "score": score})
    return predict


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]], max_n: int = MAX_N,
                       profile_grams: int = PROFILE_GRAMS) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1, 1 for n-grams in the profile's very order) of every row of ``docs``.

    Reads only ``text`` to decide. A null text, one without letters, or any text when no profile
    was learned, gets ``und`` and 0. Between equally near profiles the first name wins.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _predict(profiles, max_n, profile_grams), "doc_id long, lang_pred string, score double")
