"""Spelling variants against a brute-force version."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from hirelake.llm.spelling import LetterTree, letter_counts, letters_of, spelling_variants
from tests.llm.conftest import SCHEMA


def edits(word, letters):
    """Every string that differs from ``word`` by one inserted, deleted or replaced letter."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {
        a + c + b[1:] for a, b in cuts if b for c in letters} - {word}


def expected(texts):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    letters = {c for w in counts for c in w}
    near = {w: [v for v in edits(w, letters) if v in counts and v != w] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) if vs else None for w, vs in near.items()}
    form = {w: v if v and counts[v] >= 5 * counts[w] else None for w, v in best.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w
    return sorted((w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items())


def slips(seed, words, letters):
    """Made-up texts in which common words are sometimes misspelt, also in ways that lead on from slip to slip."""
    r = random.Random(seed)
    out = []
    for word in words:
        out += [word] * r.randint(5, 400)
        for _ in range(4):
            near = r.choice(sorted(edits(word, letters)))
            out += [near] * r.randint(3, 30)
            out += [r.choice(sorted(edits(near, letters)))] * r.randint(3, 9)
    r.shuffle(out)
    return [r.choice([" ", ", ", "\n", "7", "_"]).join(out[i : i + 50]) for i in range(0, len(out), 50)]


@pytest.mark.parametrize("letters,count", [("abcdé", 120), ("ab", 12)])
def test_spelling_variants(documents, odd_rows, letters, count):
    r = random.Random(len(letters))
    texts = slips(1, ["".join(r.choices(letters, k=r.randint(5, 10))) for _ in range(count)], letters)
    texts += ["Straßen STRAßEN straßen " * 3, "ÉCOLES écoles " * 6, "\0" * 9, "x" * 300 + " " + "x" * 299, "abcabc×÷ " * 5]
    texts += ["x" * 300] * 30 + ["x" * 299] * 4
    rows = [(i, t) for i, t in enumerate(texts)] + [r[:2] for r in odd_rows]
    got = sorted((tuple(r) for r in spelling_variants(documents(rows)).collect()))
    assert [tuple(g) for g in got] == expected([t for _, t in rows])
    assert any(g[2] not in (g[0], g[1]) for g in got) or letters == "ab"


def test_small_parts_change_nothing(documents, monkeypatch):
    monkeypatch.setattr("hirelake.llm.spelling.SAMPLE_WORDS", 40)
    monkeypatch.setattr("hirelake.llm.spelling.near_words.__defaults__", (25,))
    r = random.Random(3)
    texts = slips(2, ["".join(r.choices("abcde", k=r.randint(6, 8))) for _ in range(150)], "abcde")
    got = spelling_variants(documents(list(enumerate(texts)))).collect()
    assert sorted(map(tuple, got)) == expected(texts)


def test_boxes_hold_every_word_once():
    r = random.Random(4)
    vectors = letter_counts(letters_of(["".join(r.choices("abcdef", k=7)) for _ in range(500)]))
    tree = LetterTree(vectors, 10)
    found = np.concatenate([rows for _, rows in tree.reach(vectors, 0, 0)])
    assert sorted(found) == list(range(500))
    assert all(set(rows) == set(tree.nodes[leaf]) for leaf, rows in tree.reach(vectors, 0, 0))


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
    assert spelling_variants(spark.createDataFrame([(1, None, None, None, None)], SCHEMA)).count() == 0
