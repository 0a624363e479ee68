"""Validation with injected faults, key assignment, crawl changes, appends, merges and refreshes."""

from __future__ import annotations

import datetime

import duckdb
import pandas as pd
import pytest

from hirelake.operators import loads as L
from hirelake.operators import quality as Q
from hirelake.operators.rates import MissingCurrencyError, check_currencies_known
from hirelake.plans import crawl, employers as employer_jobs, loads
from hirelake.schemas import EMPLOYERS, EXCHANGE_RATE, VACANCIES
from tests import brute
from tests.conftest import data_dir, rows_of_duck, rows_of_spark


def _vacancy(vac_id, **kw):
    row = dict(vac_id=vac_id, vac_outid=9000 + (vac_id or 0), vac_name=f"v{vac_id}", employer_id=1,
               vac_url=f"https://jobs.example/vacancy/{vac_id}", sal_from=None, sal_to=None, sal_currency="RUR",
               sal_gross=None, area_name="Москва", address=None, vac_requirements=None)
    row.update(kw)
    return row


def test_validation_finds_injected_faults(spark):
    # Made-up rows, each breaking one declared rule.
    emp = [dict(employer_id=1, employer_outid=100, empl_name="A", empl_url="https://jobs.example/e/100"),
           dict(employer_id=1, employer_outid=101, empl_name="B", empl_url=None),
           dict(employer_id=None, employer_outid=102, empl_name="C", empl_url=None),
           dict(employer_id=3, employer_outid=None, empl_name="D", empl_url=None)]
    vac = [_vacancy(1), _vacancy(1, vac_url="https://jobs.example/vacancy/x"), _vacancy(2, vac_name=None),
           _vacancy(3, vac_name="n" * 256), _vacancy(4, vac_url="https://jobs.example/vacancy/dup"),
           _vacancy(5, vac_url="https://jobs.example/vacancy/dup"), _vacancy(6, employer_id=99),
           _vacancy(7, sal_currency="XXX"), _vacancy(8, area_name="a" * 201), _vacancy(9, address="д" * 256),
           _vacancy(10, vac_url=None), _vacancy(11, vac_url=None), _vacancy(12, vac_outid=None)]
    rates = [dict(cur_code="RUR", cur_rate=1.0), dict(cur_code="USD", cur_rate=0.01),
             dict(cur_code="USD", cur_rate=0.02), dict(cur_code=None, cur_rate=1.0)]
    got = Q.validate_stored_tables(spark.createDataFrame(emp, EMPLOYERS), spark.createDataFrame(vac, VACANCIES),
                                   spark.createDataFrame(rates, EXCHANGE_RATE))
    con = duckdb.connect()
    frames = {"employers": pd.DataFrame(emp, columns=EMPLOYERS.names),
              "vacancies": pd.DataFrame(vac, columns=VACANCIES.names),
              "exchange_rate": pd.DataFrame(rates, columns=EXCHANGE_RATE.names)}
    for name, frame in frames.items():
        frame = frame.astype({c: "Int64" for c in ("employer_id", "employer_outid", "vac_id", "vac_outid")
                              if c in frame.columns})
        con.register(f"{name}_df", frame)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM {name}_df")
    want = rows_of_duck(con, employer_jobs.VALIDATE_STORED_TABLES_SQL)
    assert rows_of_spark(got) == want
    checks = {(r[0], r[1], r[2]) for r in want}
    assert ("vacancies", "unique", "vac_url") in checks and ("exchange_rate", "pk", "cur_code") in checks
    assert len(checks) >= 11


def test_every_offending_row_is_listed(spark):
    rows = [_vacancy(1, vac_url=None)] * 3 + [_vacancy(2)]
    got = Q.validate_stored_tables(spark.createDataFrame([(1, 1, "a", None)], EMPLOYERS), spark.createDataFrame(rows, VACANCIES),
                                   spark.createDataFrame([("RUR", 1.0)], EXCHANGE_RATE))
    assert [tuple(r) for r in got.collect()] == [("vacancies", "pk", "vac_id", "1")] * 3


def test_assign_keys_continue_after_largest(spark):
    d = data_dir("sf0.01")
    top = int(brute.load(d, "vacancies")["vac_id"].max())
    pairs = sorted(brute.attach(d), key=lambda r: (r["employer_id"], r["page"], r["pos"], r["fetch_id"]))
    want = sorted(((r["fetch_id"], r["pos"], r["employer_id"], top + k + 1) for k, r in enumerate(pairs)), key=repr)
    got = sorted((tuple(r) for r in crawl.assign_keys(spark, d).collect()), key=repr)
    assert got == want


def _brute_changes(d):
    """Change kind and employer of every vacancy id, computed row by row in Python."""
    latest = {}  # the rows of each id's latest record, one for each employer that shares its external id
    for r in brute.attach(d):
        k, at = r["vac_outid"], (r["fetched_at"], r["fetch_id"], r["pos"])
        if k is not None and (k not in latest or at >= latest[k][0]):
            latest[k] = (at, [*(latest[k][1] if k in latest and latest[k][0] == at else []), r])
    stored = {}
    for r in brute.load(d, "vacancies").to_dict("records"):
        stored.setdefault(r["vac_outid"], []).append(r)
    fields = ["employer_id", *brute.FIELDS[1:]]

    def same(a, b):
        return all((pd.isna(a[f]) and pd.isna(b[f])) or a[f] == b[f] for f in fields)

    def stored_employer(rows):
        ids = [int(r["employer_id"]) for r in rows if not pd.isna(r["employer_id"])]
        return min(ids) if ids else None

    want = {}
    for k in set(latest) | set(stored):
        if k not in stored:
            want[k] = ("new", min(r["employer_id"] for r in latest[k][1]))
        elif k not in latest:
            want[k] = ("closed", stored_employer(stored[k]))
        else:
            equal = [r for r in latest[k][1] if any(same(r, s) for s in stored[k])]
            want[k] = ("same" if equal else "changed", min(r["employer_id"] for r in equal or latest[k][1]))
    return want


def test_crawl_changes(spark):
    d = data_dir("sf0.01")
    want = {k: kind for k, (kind, _) in _brute_changes(d).items()}
    got = {r["vac_outid"]: r["change"] for r in crawl.crawl_changes(spark, d).collect()}
    assert got == want
    assert {"new", "changed", "same", "closed"} <= set(got.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_employer_churn(spark, folder):
    d = data_dir(folder)
    names = {int(r["employer_id"]): r["empl_name"] for r in brute.load(d, "employers").to_dict("records")}
    kinds = ["new", "changed", "same", "closed"]
    want = {}
    for kind, employer in _brute_changes(d).values():
        employer = None if employer is None or pd.isna(employer) else int(employer)
        counts = want.setdefault(employer, dict.fromkeys(kinds, 0))
        counts[kind] += 1
    want_rows = sorted(((e, names.get(e), *[c[k] for k in kinds]) for e, c in want.items()), key=repr)
    got_rows = sorted((tuple(r) for r in crawl.employer_churn(spark, d).collect()), key=repr)
    assert got_rows == want_rows


def test_append_keeps_stored_rows_and_urls_unique(spark):
    d = data_dir("sf0.01")
    stored = {tuple(r) for r in spark.read.parquet(f"{d}/vacancies.parquet")
              .select(*[c for c in VACANCIES.names]).collect()}
    out = loads.append_records(spark, d)
    rows = out.collect()
    assert stored <= {tuple(r[c] for c in VACANCIES.names) for r in rows}
    urls = [r["vac_url"] for r in rows if r["vac_url"] is not None]
    assert len(urls) == len(set(urls))
    ids = [r["vac_id"] for r in rows]
    assert len(ids) == len(set(ids))
    new_ids = sorted(i for i in ids if i > max(s[0] for s in stored))
    assert new_ids == list(range(new_ids[0], new_ids[0] + len(new_ids)))
    assert loads.append_records(spark, d).count() == len(rows)


def test_upsert_rows_and_keys(spark):
    d = data_dir("sf0.01")
    merged = loads.upsert_vacancy_crawl(spark, d).collect()
    crawl_rows, _ = brute.load_vacancies(d)
    crawl_outids = {k[1] for k in crawl_rows}
    stored = brute.load(d, "vacancies")
    unmatched = stored[~stored["vac_outid"].isin(crawl_outids)]
    assert len(merged) == len(unmatched) + len(crawl_rows)
    ids = [r["vac_id"] for r in merged]
    assert len(ids) == len(set(ids)) and None not in ids


def test_refresh_fails_on_missing_currency(spark):
    vac = spark.createDataFrame([_vacancy(1, sal_currency="BYR"), _vacancy(2)], VACANCIES)
    new = spark.createDataFrame([dict(cur_code="RUR", cur_rate=1.0)], EXCHANGE_RATE)
    with pytest.raises(MissingCurrencyError, match="BYR"):
        check_currencies_known(vac, new)


def test_crawl_changes_with_an_id_held_by_many_stored_rows(spark):
    # Made-up rows: id 1 is held by 300 stored rows, one of them equal to the
    # crawl row; id 5 has an older crawl row equal to the store and a newer one
    # that differs.
    base = dict(employer_id=7, vac_name="a", vac_url=None, sal_from=None, sal_to=100.0, sal_currency="RUR",
                sal_gross=None, area_name=None, address=None, vac_requirements=None)
    stored = [_vacancy(i, vac_outid=1, **{**base, "employer_id": 7 + i % 3, "vac_name": f"s{i}"})
              for i in range(1, 300)]
    stored += [_vacancy(300, vac_outid=1, **base), _vacancy(301, vac_outid=2, **base),
               _vacancy(302, vac_outid=3, **base), _vacancy(303, vac_outid=5, **base)]
    ts = datetime.datetime(2026, 1, 1)

    def crawled(outid, fetch_id, **kw):
        return dict(fetched_at=ts, fetch_id=fetch_id, pos=0, vac_outid=outid, **{**base, **kw})

    crawl_rows = [crawled(1, 1), crawled(2, 2), crawled(4, 3, employer_id=9), crawled(5, 4),
                  crawled(5, 5, vac_name="b")]
    crawl_df = spark.createDataFrame(crawl_rows, "fetched_at timestamp, fetch_id bigint, pos int, vac_outid bigint, "
                                                 "employer_id bigint, vac_name string, vac_url string, "
                                                 "sal_from double, sal_to double, sal_currency string, "
                                                 "sal_gross boolean, area_name string, address string, "
                                                 "vac_requirements string")
    stored_df = spark.createDataFrame(stored, VACANCIES)
    out = L.classified_changes(crawl_df, stored_df)
    got = {r["vac_outid"]: (r["change"], r["employer_id"]) for r in out.collect()}
    assert got == {1: ("same", 7), 2: ("same", 7), 3: ("closed", 7), 4: ("new", 9), 5: ("changed", 7)}
    assert "Join" not in out._jdf.queryExecution().executedPlan().toString()
