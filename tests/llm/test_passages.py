"""Benchmark passages, page text, licences, suffix arrays and the pipeline."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

import corpus_pipeline
from hirelake.llm.decontamination import leaked_passages, tile, without_leaks
from hirelake.llm.licenses import known_texts, scan_licenses
from hirelake.llm.page_text import main_text, pieces
from hirelake.llm.suffix_array import later_copies
from tests.llm.conftest import SCHEMA, prose


def test_suffix_array_finds_later_copies():
    for seed in range(400):
        r = random.Random(seed)
        data = bytes(r.choice(b"ab\0\xff"[: r.randint(1, 4)]) for _ in range(r.randint(6, 60)))
        length = r.randint(1, 6)
        wanted = np.array([i + length <= len(data) and r.random() < 0.7 for i in range(len(data))])
        places = np.flatnonzero(wanted).tolist()
        copies = [i for i in places if any(data[j : j + length] == data[i : i + length] for j in places if j < i)]
        assert later_copies(np.frombuffer(data, np.uint8), wanted, length).tolist() == copies


def test_tiles_cover_reordered_parts_longest_first():
    item = list(range(1, 31))
    assert tile(item, [99, *item[20:], 98, *item[:20]], 5) == [20, 10]
    assert tile(item, item[:4] + [0] + item[4:8], 5) == []
    assert tile([7] * 12, [7] * 9, 5) == [9]


def test_leaked_passages(spark, documents, odd_rows):
    item, parts = prose(50, 30), prose(50, 30).split(" ")
    moved = " ".join([*parts[15:], "and", *parts[:15]]).upper()
    rows = [(20, prose(51, 90) + " " + item), (21, moved), (22, " ".join(parts[:9]) + prose(52, 50)), *odd_rows]
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "too short"), (5, prose(53, 20))], "item_id long, text string")
    found = leaked_passages(documents(rows), items).collect()
    assert {(r.doc_id, r.item_id, r.tiles) for r in found} == {(20, 1, 1), (21, 1, 2)}
    assert without_leaks(documents(rows), items).count() == len(rows) - 2
    assert leaked_passages(documents(rows), items.limit(0)).count() == 0


def test_a_long_quotation_leaks_a_longer_item(spark, documents):
    item = prose(54, 400).split(" ")
    rows = [(1, prose(55, 20) + " " + " ".join(item[100:290])), (2, prose(56, 20) + " " + " ".join(item[100:120]))]
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert [(r.doc_id, r.longest) for r in leaked_passages(documents(rows), items).collect()] == [(1, 190)]


def test_page_text(spark):
    page = lambda i: (f'<html><head><title>T{i}</title><style>p{{}}</style></head><body><nav><a href="/">home</a></nav>'
                      f'<div class="ad">buy</div><article><h1>Head {i}</h1><p>one&amp;<b>two</b>\n three<br>four {i}'
                      f'<div class="comments"><p>first!</p></div></article><script>var a="</p>"</script><footer>&copy;')
    rows = [(i, f"https://h.example/{i}", page(i)) for i in range(5)] + [
        (5, "https://h.example/x", None), (6, None, ""), (7, None, "plain text"), (7, None, "plain text")]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Head {i} one&two three four {i}" for i in range(5)} | {5: "", 6: "", 7: "plain text"}


@pytest.mark.parametrize("html", [
    '<body><div class="content has-sidebar"><p>{0}</p><div class="sidebar">links</div></div>',
    '<body><form id="aspnetForm"><nav>menu</nav><div><p>{0}</p></div><div class="ad">buy</div></form>',
    '<body><div class="with-banner"><article>{0}</article></div><div class="related"><article>more</article></div>'])
def test_containers_of_the_article_are_not_hidden(html):
    text = prose(61, 40)
    assert "".join(t for _, _, t in pieces(html.format(text))) == text


def test_a_rare_template_keeps_its_article(spark):
    rows = [(i, f"https://h.example/{i}", f'<body><div class="post">{prose(i, 90)}</div>') for i in range(20)]
    rows.append((20, "https://h.example/20", f'<body><div class="post">Head</div><div class="story">{prose(20, 90)}</div>'))
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: prose(i, 90) for i in range(20)} | {20: "Head " + prose(20, 90)}


@pytest.mark.parametrize("menu,footer", [("<ul><li>Home</li><li><a href='/x'>News</a></li></ul>", "<p>All rights reserved</p>"),
                                         ("<div>Home | <b>News</b></div>", "<div>Imprint</div>Contact")])
def test_unmarked_menus_and_footers_go_and_headlines_stay(spark, menu, footer):
    text = {i: [f"Title {i % 17}", f"Body &amp; more {i}", "Repeated by most" if i % 5 else "or not"] for i in range(20)}
    plain = [(i, f"https://a.example/{i}", f"<html><body>{menu}<div><h1>{a}</h1><p>{b}<p>{c}</div>{footer}</body></html>") for i, (a, b, c) in text.items()]
    marked = [(100 + i, f"https://b.example/{i}", f"<body>{menu}<article><header class='entry-header'><h1>{a}</h1></header><h2>Summary</h2><p>{b}<p>{c}"
               f"</article>{footer}</body>") for i, (a, b, c) in text.items()]
    copies = [(200 + i, f"https://c.example/{i}", plain[0][2]) for i in range(9)]
    odd = [(300, None, None), (301, None, ""), (302, "https://d.example", "<p>only one")]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(plain + marked + copies + odd, "page_id long, url string, html string")).collect()}
    clean = lambda parts: " ".join(parts).replace("&amp;", "&")
    assert {i: got[i] for i in text} == {i: clean(parts) for i, parts in text.items()}
    assert {i: got[100 + i] for i in text} == {i: clean([parts[0], "Summary", *parts[1:]]) for i, parts in text.items()}
    assert all("Body & more 0" in got[200 + i] for i in range(9)) and (got[300], got[301], got[302]) == ("", "", "only one")


def test_no_pages(spark):
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_licenses(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/x.c", prose(60, 9)), ("a/b/c/y.c", None),
            ("a/b/z.c", "int a;\n// Licensed under the Apache License, Version 2.0.\n"), ("q.c", "the license of the work"), (None, "")]
    got = {r.path: (r.license, r.found_in) for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", "a/LICENSE"), "a/x.c": ("MIT", "a/LICENSE"), "a/b/c/y.c": ("MIT", "a/LICENSE"),
                   "a/b/z.c": ("Apache-2.0", "a/b/z.c"), "q.c": (None, None)}


def test_license_texts_headers_and_spdx_lines(spark):
    # Made-up files around real licence texts.
    full = {name: texts[-1] for name, texts in known_texts().items()}
    header = "\n * ".join(re.findall(r".{1,60}(?:\s|$)", known_texts()["GPL-2.0"][2]))
    wanted = {"mit/LICENSE": ("MIT", "Copyright (c) 2020 Foo\n\n" + full["MIT"].replace("AUTHORS", "WRITERS")), "mit/x.c": ("MIT", "int a;")}
    wanted |= {f"{name}/LICENSE.txt": (name, f"Copyright 2021, Foo\n\n{text}") for name, text in full.items()}
    wanted |= {"a.c": ("MIT", "// SPDX-License-Identifier: MIT\nint a;"), "b.c": ("MIT OR Apache-2.0", "/* SPDX-License-Identifier: MIT OR Apache-2.0 */"),
               "c.c": ("Apache-2.0", "# Copyright 2020 Foo. Licensed under the Apache License, Version 2.0."),
               "d.c": ("GPL-2.0", f"/* Foo, a tool for bars\n * Copyright 2020 Foo\n *\n * {header}\n */\nint a;"),
               "f.c": ("AGPL-3.0", "/* Copyright 2020 Foo\n\n" + known_texts()["AGPL-3.0"][2] + "\n*/\nint a;"),
               "g.c": ("CC-BY-SA-4.0", "# Licensed under CC BY-SA 4.0"),
               "e.c": (None, "You need permission to enter the hall.")}
    files = spark.createDataFrame([(path, text) for path, (_, text) in wanted.items()], "path string, text string")
    assert {r.path: r.license for r in scan_licenses(files).collect()} == {path: name for path, (name, _) in wanted.items()}


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([(1, prose(70, 30))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_kept_documents_lose_their_boilerplate_lines(spark, documents, folder):
    line = "all rights reserved by the host"
    rows = [(i, f"{line} {i}\n{prose(i, 60)}\n\n{prose(-i, 9)}\n{line}", "en", "host", 7) for i in range(700, 850)]
    rows.append((1, prose(1, 60), "en", "other", 7))
    kept = corpus_pipeline.keep_good(spark, documents(rows), folder).collect()
    texts = {i: f"{prose(i, 60)}\n\n{prose(-i, 9)}" for i in range(701, 850)}
    # The first document with the line keeps it.
    assert sorted(map(tuple, kept)) == [(1, prose(1, 60), "en", "other", 7), rows[0], *(
        (i, text, "en", "host", len(text)) for i, text in texts.items())]


def test_one_of_many_near_copies_stays(spark, documents, folder):
    article = "\n".join(prose(30 + i, 20) for i in range(10))
    rows = [(i, f"{article}\n{prose(i, 3)}", "en", "host", 7) for i in range(300)] + [(999, prose(999, 60), "en", "host", 7)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, corpus_pipeline.keep_good(spark, documents(rows), folder), folder)
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[-1]]


def test_stages_keep_columns_whatever_their_names(spark, documents, odd_rows, folder):
    extra = ", size string, copies string, digest string, row string, node long, shard string, slot string"
    rows = [*odd_rows, *((i, prose(i, 70), "en", "a") for i in range(80, 90)), (95, prose(70, 30) + " " + prose(71, 40), "en", "a")]
    docs = documents(rows, SCHEMA + extra)
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, folder)
        if number < 4:
            assert result.columns == docs.columns
        kept = {r.doc_id for r in result.select("doc_id").collect()}
        docs = result if number < 3 else docs
        if number == 2:
            assert kept == {1, 5, None, *range(80, 90)}
        assert stage(spark, docs.limit(0), folder).count() == 0
