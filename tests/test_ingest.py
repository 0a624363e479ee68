"""Landed-response jobs compared with brute-force Python versions."""

from __future__ import annotations

import datetime
import json

import pytest

from hirelake.operators import ingest as I
from hirelake.plans import ingest as P
from hirelake.schemas import TABLE_SCHEMAS
from tests import brute
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_dedupe_page_fetches(spark, folder):
    d = data_dir(folder)
    got = _rows(P.dedupe_page_fetches(spark, d), ["request_key", "page", "fetch_id", "item_count", "declared_pages"])
    assert got == sorted(brute.dedupe_page_fetches(d), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_vacancies(spark, folder):
    d = data_dir(folder)
    cols = ["fetch_id", "request_key", "page", "pos", "vac_outid", "vac_name", "vac_url", "sal_from", "sal_to",
            "sal_currency", "sal_gross", "area_name", "address", "vac_requirements"]
    assert _rows(P.ingest_vacancies(spark, d), cols) == sorted(brute.ingest_vacancies(d), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_employers(spark, folder):
    d = data_dir(folder)
    cols = ["fetch_id", "request_key", "page", "pos", "employer_outid", "empl_name", "empl_url"]
    assert _rows(P.ingest_employers(spark, d), cols) == sorted(brute.ingest_employers(d), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_scan_json_pages(spark, folder):
    d = data_dir(folder)
    cols = ["fetch_id", "request_key", "page", "pos", "item_id"]
    assert _rows(P.scan_json_pages(spark, d), cols) == sorted(brute.scan_json_pages(d), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_summary(spark, folder):
    d = data_dir(folder)
    cols = ["request_key", "responses", "unusable", "pages_landed", "pages_declared", "records"]
    assert _rows(P.load_summary(spark, d), cols) == sorted(brute.load_summary(d), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_pages_to_refetch(spark, folder):
    d = data_dir(folder)
    assert _rows(P.pages_to_refetch(spark, d), ["request_key", "page", "reason"]) == \
        sorted(brute.pages_to_refetch(d), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_filter_active(spark, folder):
    d = data_dir(folder)
    assert _rows(P.filter_active(spark, d), ["fetch_id", "pos", "vac_outid"]) == \
        sorted(brute.filter_active(d), key=repr)


def test_approx_distinct_within_two_percent(spark):
    d = data_dir("sf0.01")
    exact = len({brute.whole(i) for (_, _, _, _, i) in brute.scan_json_pages(d)} - {None})
    estimate = P.approx_distinct_vacancy_ids(spark, d).collect()[0]["estimate"]
    assert abs(estimate - exact) <= 0.02 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_project_paths(spark, folder):
    d = data_dir(folder)
    paths = ["id", "name", "alternate_url", "salary|from", "salary|to", "salary|currency", "salary|gross",
             "area|name", "address|raw", "snippet|requirement", "snippet|requirement|x", "archived", "missing"]
    got = _rows(P.project_paths(spark, d, paths), ["fetch_id", "pos", "path", "value"])
    assert got == sorted(brute.project_paths(d, paths), key=repr)


def test_scan_items_round_trip(spark):
    import json
    d = data_dir("sf0.01")
    got = {(r["fetch_id"], r["pos"]): json.loads(r["item"]) for r in P.scan_json_pages(spark, d).collect()}
    want = {(r["fetch_id"], pos): it for r in brute.responses(d, "vacancy_pages") if r["usable"]
            for pos, it in enumerate(r["json"]["items"])}
    assert got == want


def test_numbers_keep_their_written_form(spark):
    # Made-up bodies with numbers in unusual forms, next to texts that look like numbers.
    body = r'{"items":[{"id": 1.50, "name":"a \"2.50\" \\", "salary":{"from":1e5,"to":-0.0,"x":[1.10,"2.20",true,null]},"b":true},' \
           r'{"id":"007","salary":12,"snippet":{"requirement":null}}, 5],"pages":1e0}'
    again = '{"items": [{"id": 1, "id": 2.0}]}'
    at = datetime.datetime(2026, 1, 1)
    pages = spark.createDataFrame([(1, "k", 0, at, 200, body), (1, "k", 0, at, 200, body), (2, "k", 1, at, 200, again),
                                   (3, "k", 2, at, 200, body + " trailing")], TABLE_SCHEMAS["vacancy_pages"])
    items = {(r.fetch_id, r.pos): (r.item_id, r.item) for r in I.scan_json_pages(pages).collect()}
    assert {k: v[0] for k, v in items.items()} == {(1, 0): "1.50", (1, 1): "007", (1, 2): None, (2, 0): "2.0"}
    assert json.loads(items[1, 0][1]) == json.loads(body)["items"][0] and "1e5" in items[1, 0][1] and items[1, 2][1] == "5"
    paths = ["id", "name", "salary", "salary|from", "salary|to", "salary|x", "b", "snippet|requirement", "SALARY", "salary|from|a|b"]
    got = {(r.fetch_id, r.pos, r.path): r.value for r in I.project_paths(pages, paths).collect()}
    assert len(got) == 4 * len(paths)
    assert [got[1, 0, p] for p in paths if p != "salary"] == ["1.50", 'a "2.50" \\', "1e5", "-0.0", '[1.10,"2.20",true,null]', "true", *[None] * 3]
    assert json.loads(got[1, 0, "salary"])["from"] == 1e5 and got[1, 1, "salary"] == "12" and got[1, 1, "id"] == "007"
    assert got[2, 0, "id"] == "2.0" and not any(v for (f, i, _), v in got.items() if (f, i) == (1, 2))
