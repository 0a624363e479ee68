"""Operators on documents against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hirelake.llm import repeated_text
from hirelake.llm.language_id import identify_languages, learn_profiles
from hirelake.llm.mixing import mix_documents
from hirelake.llm.near_duplicates import near_duplicates
from hirelake.llm.quality_classifier import score_documents, train
from hirelake.llm.quality_rules import judge_documents
from hirelake.llm.repeated_text import without_repeats
from hirelake.llm.sharding import shard_documents
from hirelake.session import materialize
from tests.llm.conftest import SCHEMA, prose


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edited(text, seed, changes):
    r, parts = random.Random(seed), text.split(" ")
    for _ in range(changes):
        parts[r.randrange(len(parts))] = f"w{r.random()}"
    return " ".join(parts)


def test_repeated_text(documents):
    shared = prose(10, 40)
    rows = [(1, prose(11, 30) + shared), (2, shared + prose(12, 30)), (3, "é" * 200), (4, shared), (4, shared),
            (5, "short"), (6, None), (7, ""), (None, shared[20:200]), (8, "xyz" * 60 + prose(13, 9))]
    check_repeats(rows, without_repeats(documents(rows)))


def test_repeated_text_of_one_passage_in_many_texts(spark, documents, monkeypatch):
    """The passage's surroundings differ, fill many arrays, and sometimes agree by a few bytes or by many."""
    passes = []
    monkeypatch.setattr(repeated_text, "materialize", lambda df, label: passes.append(label) or materialize(df, label))
    shared = prose(14, 30)
    rows = [(i, f"{prose(i % 1700, 6)} {i % 10}{shared}{i % 9} {prose(i % 1300, 6)}") for i in range(4000)]
    rows += rows[:50] + [(7000 + i, "a" * (100 + i)) for i in range(30)]
    batch_rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch_rows)
    spark.conf.set(batch_rows, "200")
    try:
        check_repeats(rows, without_repeats(documents(rows), array_bytes=20_000))
    finally:
        spark.conf.set(batch_rows, before)
    assert passes.count("repeats") == 3


def check_repeats(rows, found):
    got = {r.doc: r for r in found.collect()}
    seen, lowest = set(), -(2**63)
    for doc_id, text in sorted(set(rows), key=lambda r: r[0] if r[0] is not None else lowest):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        row = got.pop(lowest if doc_id is None else doc_id, None)
        assert (row.n_removed if row else 0) == sum(gone)
        if row:
            kept = bytes(b for b, g in zip(data, gone) if not g)
            assert hashlib.sha256(row.kept).digest() == hashlib.sha256(kept).digest()
            assert row.n_spans == len(re.findall(b"\1+", bytes(gone)))
    assert not got


def test_near_duplicates(documents, odd_rows):
    base = prose(20, 120)
    rows = [(100 + i, edited(base, i, i % 9)) for i in range(60)] + [(300 + i, prose(400 + i, 60)) for i in range(10)] + [
        r[:2] for r in odd_rows]
    sets = {}
    for doc_id, text in rows:
        w = [x.lower() for x in words(text)]
        sets[doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {d: d for d in sets if d is not None}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d
    for a in root:
        for b in root:
            union = len(sets[a] | sets[b])
            if a < b and union and 100 * len(sets[a] & sets[b]) >= 75 * union:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    found = near_duplicates(documents(rows)).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.n_shingles == len(sets[r.doc_id])
        assert r.component_id == (None if r.doc_id is None else find(r.doc_id))
        assert r.kept == (r.component_id == r.doc_id)


def test_quality_rules(documents, odd_rows):
    line = "cookies are used here"
    rows = [(i, f"{line}\n{prose(i, 60)}", "en", "host") for i in range(500, 540)] + odd_rows + [
        (600, "\n".join([line] * 40), "en", "host"), (601, f"a b c # {prose(7, 60)} a b c\nx\nx", "en", "host")]
    got = judge_documents(documents(rows), max_documents=20).collect()
    texts = {(r[0], r[1]) for r in rows}
    expected = Counter()
    for doc_id, text, *_ in rows:
        w = words(text)
        grams = Counter(zip(w, w[1:], w[2:]))
        again = {i + k for i in range(len(w) - 2) if grams[tuple(w[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        expected[(doc_id, len(w), len("".join(w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                  len(again), len(w) < 50 or 100 * len(again) > 50 * len(w))] += 1
    assert Counter(tuple(r)[:7] for r in got) == expected and texts
    assert all(r.kept == (not r.base_failed) for r in got)
    assert {r.doc_id for r in got if r.removed_percent > 0} == {*range(500, 540), 600}


def test_common_lines_against_brute_force(documents, odd_rows):
    r = random.Random(8)
    common = [f"{prose(900 + i, 12)}" for i in range(30)]
    rows = [(i, "\n".join([prose(i, r.randint(20, 60)), *r.choices(common[: 1 + i % 30], k=r.randint(0, 12))]), "en", "xy"[i % 2])
            for i in range(3000, 3300)] + [(4000 + i, common[29] + "\n" + prose(5, 50), "en", "x") for i in range(80)] + odd_rows
    normal = lambda line: re.sub(r"[\x20\x09-\x0D0-9]+", " ", line.lower()).strip(" ")
    holders = {}
    for doc_id, text, _, source, *_ in set(rows):
        for line in (text or "").split("\n"):
            holders.setdefault((source, normal(line)), {}).setdefault(text, []).append((doc_id is not None, doc_id or 0))
    for spare in (False, True):
        got = {(x.doc_id, x.removed_percent.__round__(6), x.kept, x.text) for x in judge_documents(
            documents(rows), max_documents=25, spare_first=spare).collect()}
        want = set()
        for doc_id, text, _, source, *_ in rows:
            lines = (text or "").split("\n")

            def gone(line):
                found = holders[source, normal(line)]
                first = min(min(ids) for ids in found.values())
                return bool(words(line)) and len(found) > 25 and not (spare and first == (doc_id is not None, doc_id or 0))
            chars = sum(len(x) for x in lines if words(x))
            share = 100 * sum(len(x) for x in lines if gone(x)) / chars if chars else 0.0
            w = words(text)
            grams = Counter(zip(w, w[1:], w[2:]))
            again = {i + k for i in range(len(w) - 2) if grams[tuple(w[i : i + 3])] > 1 for k in range(3)}
            failed = len(w) < 50 or 100 * len(again) > 50 * len(w)
            left = text if not share else "\n".join(x for x in lines if not gone(x))
            want.add((doc_id, round(share, 6), not failed and share <= 80, left or ""))
        assert {(*g[:3], g[3] or "") for g in got} == want


def test_pages_of_boilerplate_are_rejected_but_for_the_first_if_asked(documents):
    footer = "\n".join(prose(30 + i, 20) for i in range(12))
    rows = [(i, f"{prose(i, 12)}\n{footer}", "en", "host") for i in range(400)]
    assert not any(r.kept for r in judge_documents(documents(rows)).collect())
    assert [r.doc_id for r in judge_documents(documents(rows), spare_first=True).where("kept").collect()] == [0]


def test_sharding(documents, odd_rows):
    rows = [(i, f"t{i}") for i in range(1000, 1333)] + odd_rows
    docs = documents(rows)
    first, again = (sorted(shard_documents(d, 7).collect(), key=str) for d in (docs, docs.repartition(5)))
    assert first == again and len(first) == len(rows)
    counts = Counter(r.shard for r in first)
    assert len(counts) == 7 and max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r.slot for r in first if r.shard == s) == list(range(n)) for s, n in counts.items())


def test_growing_the_ring_moves_few_documents(documents):
    docs = documents([(i, "") for i in range(4000)])
    before, after = ({r.doc_id: r.shard for r in shard_documents(docs, n, slack=0.25).collect()} for n in (8, 9))
    assert sum(before[d] != after[d] for d in before) < 0.35 * len(before)


def test_mixing(documents, odd_rows):
    rows = [(i, prose(i, 1 + i % 37), "en", "abcd"[min(3, i % 11)]) for i in range(2000, 2400)] + odd_rows
    got = mix_documents(documents(rows)).collect()
    assert len(got) == len(rows) and got and all(0 <= r.copies <= 2 for r in got)
    sizes = Counter()
    for r in got:
        assert r.size == len(words(r.text))
        sizes[r.source] += r.size
    names = sorted((s for s in sizes if s is not None)) + [None]
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    targets, left, free = {}, 1.5 * sum(sizes.values()), set(names)
    while True:
        share = left / sum(weights[s] for s in free)
        full = {s for s in free if share * weights[s] > 2 * sizes[s]}
        if not full:
            break
        targets |= {s: 2 * sizes[s] for s in full}
        left, free = left - sum(2 * sizes[s] for s in full), free - full
    targets |= {s: share * weights[s] for s in free}
    for s in names:
        own = [r for r in got if r.source == s]
        assert own[0].target == pytest.approx(targets[s]) and own[0].source_size == sizes[s]
        # Whole copies can miss a target by half of the longest document.
        gap = abs(sum(r.size * r.copies for r in own) - targets[s])
        assert gap <= max(0.03 * targets[s], max(r.size for r in own) / 2)


def test_mixing_and_sharding_keep_every_other_column(documents):
    names = ["_at", "_arc", "_rank", "_key", "_lot", "arc", "rank", "lot", "n", "document", "of_source"]
    docs = documents([(i, prose(i, 5), "en", "ab"[i % 2]) for i in range(40)]).select(
        "*", *(F.concat(F.lit(name), "doc_id").alias(name) for name in names),
        F.struct(F.create_map("lang", "doc_id").alias("map")).alias("nested"))
    for result, new in ((shard_documents(docs, 3), ["shard", "slot"]),
                        (mix_documents(docs), ["size", "source_size", "target", "copies"])):
        assert result.columns == docs.columns + new
        assert sorted(map(str, result.select(docs.columns).collect())) == sorted(map(str, docs.collect()))


def test_language_id_on_held_out_documents(documents, odd_rows):
    r = random.Random(5)
    sounds = {"xx": ["ka", "to", "mi", "ra"], "yy": ["schn", "eu", "ßt", "ern"]}
    make = lambda lang: " ".join("".join(r.choices(sounds[lang], k=3)) for _ in range(60))
    rows = [(i, make(lang), lang) for i in range(120) for lang in [("xx", "yy")[i % 2]]]
    profiles = learn_profiles(documents(rows[:80]))
    assert sorted(profiles) == ["xx", "yy"]
    found = {x.doc_id: x for x in identify_languages(documents(rows[80:]), profiles).collect()}
    assert all(found[d].lang_pred == lang and 0 < found[d].score <= 1 for d, _, lang in rows[80:])
    odd = identify_languages(documents(odd_rows), profiles).collect()
    assert len(odd) == len(odd_rows) and {x.lang_pred for x in odd if x.doc_id in (2, 3, 4)} == {"und"}


def test_quality_classifier_on_held_out_documents(spark, documents, odd_rows):
    good = lambda i: prose(i, 80)
    bad = lambda i: (prose(i, 2) + "!! ").upper() * 40
    rows = [(i, (good, bad)[i % 3 == 0](i), "en", "a") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(150)] + [(0, None)], "doc_id long, quality long")
    found = score_documents(documents(rows), train(documents(rows), labels)).collect()
    assert sum(r.kept == (r.doc_id % 3 != 0) for r in found if r.doc_id >= 150) >= 0.95 * 250
    odd = score_documents(documents(odd_rows), train(documents(odd_rows), labels.limit(0))).collect()
    assert len(odd) == len(odd_rows) and {r.score for r in odd} == {0.5}


@pytest.mark.parametrize("operator", [
    without_repeats, near_duplicates, judge_documents, shard_documents, mix_documents, lambda d: identify_languages(d, {})])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
