"""Rates, crawl checks and loads compared with brute-force Python versions."""

from __future__ import annotations

import pytest

from hirelake.plans import crawl, loads, rates
from hirelake.plans import ingest as ingest_jobs
from tests import brute
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_exchange_rates(spark, folder):
    d = data_dir(folder)
    assert _rows(rates.exchange_rate_history(spark, d), ["fetch_id", "cur_code", "cur_rate"]) == \
        sorted(brute.exchange_rate_history(d), key=repr)
    assert _rows(rates.ingest_exchange_rates(spark, d), ["cur_code", "cur_rate", "fetch_id"]) == \
        sorted(brute.ingest_exchange_rates(d), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_check_columns(spark, folder):
    d = data_dir(folder)
    want = sorted(((r["fetch_id"], r["pos"], brute.violations(r)) for r in brute.records(d)
                   if brute.violations(r)), key=repr)
    assert _rows(crawl.check_columns(spark, d), ["fetch_id", "pos", "violations"]) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_attach_and_unique(spark, folder):
    d = data_dir(folder)
    pairs = brute.attach(d)
    assert _rows(ingest_jobs.attach_employer(spark, d), ["fetch_id", "pos", "employer_id", "vac_outid"]) == \
        sorted(((r["fetch_id"], r["pos"], r["employer_id"], r["vac_outid"]) for r in pairs), key=repr)
    triples = {(r["employer_id"], r["vac_outid"], r["vac_url"]) for r in pairs if r["vac_url"] is not None}
    holders = {}
    for _, _, url in triples:
        holders[url] = holders.get(url, 0) + 1
    assert _rows(crawl.check_unique(spark, d), ["vac_url", "holders"]) == \
        sorted(((u, n) for u, n in holders.items() if n > 1), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine(spark, folder):
    d = data_dir(folder)
    got = [(f, p, o, g, tuple(r)) for f, p, o, g, r in
           _rows(crawl.quarantine_bad_vacancies(spark, d), ["fetch_id", "pos", "vac_outid", "good", "reasons"])]
    assert sorted(got, key=repr) == sorted(brute.quarantine(d), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_vacancies(spark, folder):
    d = data_dir(folder)
    loaded, _ = brute.load_vacancies(d)
    df = loads.load_vacancies(spark, d)
    got = {(r["employer_id"], r["vac_outid"]): tuple(r[c] for c in brute.FIELDS) for r in df.collect()}
    assert got == {k: tuple(r[c] for c in brute.FIELDS) for k, r in loaded.items()}
    ids = [r["vac_id"] for r in df.select("vac_id").collect()]
    assert len(ids) == len(set(ids)) and None not in ids
    # A rerun finds its commit and returns the same rows.
    again = loads.load_vacancies(spark, d)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, df.collect()))
