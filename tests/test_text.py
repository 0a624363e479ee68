"""Text jobs compared with Python's html.parser and re, plus edge cases."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from hirelake.functions.html import visible_text
from hirelake.functions.text import any_keyword
from hirelake.plans import text
from tests import brute
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def _py_lines(s, width=134):
    return [m.strip() for m in re.findall(r".{1," + str(width) + r"}(?:\s+|$)", s)]


def _requirements(folder):
    vac = brute.load(data_dir(folder), "vacancies")
    return {r["vac_id"]: r["vac_requirements"] for r in vac.to_dict("records") if r["vac_requirements"] is not None}


def test_visible_text_cases():
    assert visible_text("<p>a &amp; <b>b</b></p><p>c</p>") == "a & bc"
    assert visible_text("x<script>var a = 1 < 2;</script>y<style>p{}</style>z<!-- c -->") == "xyz"
    assert visible_text("a &nbsp; b") == "a \u00a0 b"
    assert visible_text("fish &amp chips &#65;") == "fish & chips A"
    assert visible_text("1 < 2 and < b") == "1 < 2 and < b"
    assert visible_text("plain text") == "plain text"


@pytest.mark.parametrize("folder", FOLDERS)
def test_wrap_text_matches_python_re(spark, folder):
    want = sorted((k, i + 1, line) for k, v in _requirements(folder).items() for i, line in enumerate(_py_lines(v)))
    got = sorted((r["vac_id"], r["line_no"], r["line"]) for r in text.wrap_text(spark, data_dir(folder)).collect())
    assert got == want


def test_wrap_text_edge_cases(spark):
    rows = [(1, "x" * 140 + " y"), (2, "a " * 100), (3, "line one\nline two"), (4, "   ")]
    df = spark.createDataFrame(rows, "vac_id long, vac_requirements string")
    from hirelake.plans.text import _lines
    got = sorted((r["vac_id"], r["line_no"], r["line"]) for r in _lines(df, "vac_requirements", 134).collect())
    want = sorted((k, i + 1, line) for k, v in rows for i, line in enumerate(_py_lines(v)))
    assert got == want
    assert (1, 1, "x" * 134) in got


@pytest.mark.parametrize("folder", FOLDERS)
def test_requirement_lines(spark, folder):
    want = sorted((k, i + 1, line) for k, v in _requirements(folder).items()
                  for i, line in enumerate(_py_lines(visible_text(v))))
    got = sorted((r["vac_id"], r["line_no"], r["line"])
                 for r in text.requirement_lines(spark, data_dir(folder)).collect())
    assert got == want
    assert not any("<highlighttext>" in line or "&amp;" in line for _, _, line in got)


def test_strip_html(spark):
    reqs = _requirements("sf0.01")
    got = {r["vac_id"]: r["plain"] for r in text.strip_html(spark, data_dir("sf0.01")).collect()}
    assert got == {k: visible_text(v) for k, v in reqs.items()}


def test_visible_text_of_cut_off_markup():
    cases = {"salary <b": "salary ", "a<!-- open": "a", "a<!-- <b> --> c": "a c", "1 < 2": "1 < 2", "<p>a</p": "a", "a &lt b": "a < b"}
    assert {markup: visible_text(markup) for markup in cases} == cases


def test_keywords_ignore_where_a_sigma_stands(spark):
    found = spark.createDataFrame([("ΟΔΟΣΑ",), ("οδος",)], "name string").select(any_keyword([F.col("name")], "ΟΔΟΣ")).collect()
    assert [r[0] for r in found] == [True, False]
