"""Landed-page audits, rate snapshots and stored-table checks against their reference SQL."""

from __future__ import annotations

import pytest

from hirelake.plans import employers, ingest, rates
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (ingest.dedupe_page_fetches, ingest.DEDUPE_PAGE_FETCHES_SQL),
    (ingest.load_summary, ingest.LOAD_SUMMARY_SQL),
    (ingest.filter_employer_url, ingest.FILTER_EMPLOYER_URL_SQL),
    (ingest.scan_table, ingest.SCAN_TABLE_SQL),
    (ingest.union_pages, ingest.UNION_PAGES_SQL),
    (rates.exchange_rate_history, rates.EXCHANGE_RATE_HISTORY_SQL),
    (rates.ingest_exchange_rates, rates.INGEST_EXCHANGE_RATES_SQL),
    (employers.search_employers, employers.SEARCH_EMPLOYERS_SQL),
    (employers.repeated_employer_outids, employers.REPEATED_EMPLOYER_OUTIDS_SQL),
    (lambda spark, d: employers.validate_stored_tables(spark, d, fail=False), employers.VALIDATE_STORED_TABLES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[getattr(c[0], "__name__", "validate") for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duck(d), sql)
