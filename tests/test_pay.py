"""Pay comparisons against reference SQL, brute force and rows worked out by hand, on small tables made up for the test."""

from __future__ import annotations

import datetime
import json
import math
import random
from statistics import median

import pytest

from hirelake.operators import pay as P
from hirelake.operators.ingest import BOARD_HOST
from hirelake.operators.rates import exchange_rate_history
from hirelake.plans import employers, pay
from hirelake.schemas import TABLE_SCHEMAS
from hirelake.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir, duck

AT = datetime.datetime(2026, 3, 1)


def put(spark, folder, table, rows):
    names = TABLE_SCHEMAS[table].names
    rows = [tuple(r.get(n) for n in names) if isinstance(r, dict) else r for r in rows]
    spark.createDataFrame(rows, TABLE_SCHEMAS[table]).write.parquet(f"{folder}/{table}.parquet")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(pay.peer_pay_gap, pay.PEER_PAY_GAP_SQL),
                                     (pay.salary_range_spread_by_title_word, pay.SALARY_RANGE_SPREAD_BY_TITLE_WORD_SQL)])
def test_matches_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duck(d), sql)


def test_peers_with_a_dominant_title(spark, tmp_path):
    r = random.Random(1)
    titles = ["Водитель", " водитель ", "ВОДИТЕЛЬ"] * 300 + ["a  b", "a b", "a b", "a-b", None, None]
    pays = [float(r.randrange(1, 50)) for _ in titles]
    put(spark, tmp_path, "exchange_rate", [("RUR", 1.0)])
    put(spark, tmp_path, "vacancies", [{"vac_id": i, "vac_outid": i, "vac_name": t, "sal_to": p, "sal_gross": False}
                                       for i, (t, p) in enumerate(zip(titles, pays))] + [{"vac_id": 5000, "vac_name": "a b", "sal_to": 0.0}])
    groups = {}
    for t, p in zip(titles, pays):
        groups.setdefault(t and " ".join(t.lower().split()), []).append(p)
    got = {x.vac_id: x for x in pay.peer_pay_gap(spark, str(tmp_path)).collect()}
    named = {i: groups[" ".join(t.lower().split())] for i, t in enumerate(titles) if t}
    assert {i: (x.peers, x.median_income, x.gap) for i, x in got.items() if i in named} == {
        i: (len(g), median(g), pays[i] - median(g)) for i, g in named.items()}


def test_words_of_titles(spark, tmp_path):
    put(spark, tmp_path, "exchange_rate", [("USD", 0.5)])
    put(spark, tmp_path, "vacancies", [{"vac_id": 1, "vac_name": "C++ (Удалённо) c++ 1-2", "sal_from": 30.0, "sal_to": 10.0, "sal_currency": "USD", "sal_gross": False},
                                       {"vac_id": 2, "vac_name": "C++", "sal_from": 0.0, "sal_to": 10.0}])
    got = sorted(tuple(r) for r in pay.salary_range_spread_by_title_word(spark, str(tmp_path)).collect())
    assert got == [(None, "c++", 1, 40.0, 3.0), (None, "удалённо", 1, 40.0, 3.0)]


def test_rates_of_the_publication_time(spark, tmp_path):
    day = lambda n, hour=12: datetime.datetime(2026, 3, n, hour)
    rate = lambda n, hour, fetch_id, value: (fetch_id, day(n, hour), json.dumps({"currency": [{"code": "USD", "rate": value}]}))
    put(spark, tmp_path, "currency_dicts", [rate(5, 12, 1, 4), rate(5, 12, 2, 5), rate(5, 18, 3, None), rate(5, 20, 4, 8), rate(9, 12, 5, 10)])
    item = lambda i, published, currency="USD": {"id": i, "published_at": published, "area": {"name": "A"},
                                                 "salary": {"to": 400, "currency": currency, "gross": False}}
    cases = {"2026-03-05T11:59:59Z": 100, "2026-02-01T00:00:00+0300": 100, "2026-03-05T15:00:00+0300": 80, "2026-03-05T19:00:00.5Z": 80,
             "2026-03-05T20:00:00+00": 50, "2026-03-07T00:00:00+00:00": 50, "2026-03-09T11:00:00Z": 50, "2026-03-09T12:00Z": 40,
             "2026-12-31T23:30:00-0100": 40, "2026-03-05": None, "soon": None, None: None}
    history = exchange_rate_history(read_table(spark, str(tmp_path), "currency_dicts"))
    records = spark.createDataFrame([(i, published, str(i), None, 400.0, False, "USD", AT, 1, 0) for i, published in enumerate(cases)],
                                    "vac_outid long, published_at string, area_name string, sal_from double, sal_to double, sal_gross boolean, "
                                    "sal_currency string, fetched_at timestamp, fetch_id long, pos int")
    alone = {int(r.area_name): r.avg_income for r in P.pay_by_month(records, history).collect()}
    assert alone == {i: income for i, income in enumerate(cases.values()) if income}
    items = [item(i, published) for i, published in enumerate(cases)] + [item(50, "2026-03-05T12:00:00Z", "XXX"), item(51, "2026-03-05T12:00:00Z", None)]
    older = [item(50, "2026-01-01T00:00:00Z")]
    page = lambda n, items: (n, "7", n, day(n), 200, json.dumps({"items": items}))
    put(spark, tmp_path, "vacancy_pages", [page(2, items), page(1, older)])
    got = {r.month: (r.vacancies, r.paid, r.avg_income) for r in pay.pay_by_publication_month(spark, str(tmp_path)).collect()}
    march = [v for k, v in cases.items() if v and k.startswith("2026-03")] + [400, 400]
    assert got["2026-03"] == (len(march), len(march), pytest.approx(sum(march) / len(march)))
    assert got["2026-01"] == (1, 1, 100.0) and got["2027-01"] == (1, 1, 40.0) and len(got) == 3


def test_pay_changes(spark, tmp_path):
    put(spark, tmp_path, "exchange_rate", [("RUR", 1.0)])
    put(spark, tmp_path, "employers", [(1, 7, "Company", f"https://{BOARD_HOST}/7"), (2, 8, "Other", None)])
    stored = [(1, 51, 1, 100.0), (2, 52, 1, 100.0), (3, 53, 1, None), (4, 51, 1, 70.0), (5, 54, 2, 5.0), (6, 55, None, 5.0)]
    put(spark, tmp_path, "vacancies", [{"vac_id": i, "vac_outid": o, "employer_id": e, "vac_name": "old", "sal_to": p, "sal_gross": False} for i, o, e, p in stored])
    items = [{"id": i, "name": "new", "salary": p and {"to": p, "gross": False}} for i, p in ((51, 70), (52, 100), (53, 9), (54, 1), (55, 1))]
    put(spark, tmp_path, "vacancy_pages", [(1, "7", 0, AT, 200, json.dumps({"items": items}))])
    assert sorted(map(tuple, pay.pay_changes(spark, str(tmp_path)).collect())) == [
        (1, 51, "Company", "new", 100.0, 70.0), (3, 53, "Company", "new", 0.0, 9.0)]


def priced(spark, folder, rows):
    put(spark, folder, "exchange_rate", [("RUR", 1.0)])
    put(spark, folder, "vacancies", [{"vac_id": i, "vac_name": t, "area_name": a, "sal_to": p, "sal_gross": False} for i, (t, a, p) in enumerate(rows)])
    return {r.vac_id: r.estimate for r in pay.estimate_missing_pay(spark, str(folder)).collect()}


def test_estimates_follow_title_and_city_but_not_the_own_salary(spark, tmp_path):
    r = random.Random(2)
    scale = {"Врач": 3.0, "Водитель": 1.0, "Повар": 0.5, "Москва": 2.0, "Омск": 1.0}
    rows = [(t, a, round(50_000 * scale[t] * scale[a] * math.exp(r.gauss(0, 0.2)), 2) if i % 3 else None)
            for i in range(900) for t, a in [(r.choice(["Врач", "Водитель", "Повар"]), r.choice(["Москва", "Омск"]))]]
    got = priced(spark, tmp_path / "a", rows + [(None, None, None), ("неизвестно", "нигде", None)])
    paid = {i: p for i, (_, _, p) in enumerate(rows) if p}
    middle = median(paid.values())
    error = lambda guess: sum(abs(math.log(guess(i) / p)) for i, p in paid.items()) / len(paid)
    assert len(got) == 902 and all(0 < e < math.inf for e in got.values())
    assert error(got.get) < 0.5 * error(lambda _: middle)
    changed = priced(spark, tmp_path / "b", [(t, a, 1.0 if i == 7 else p) for i, (t, a, p) in enumerate(rows)])
    assert changed[7] == pytest.approx(got[7], rel=1e-6)


def test_estimates_from_very_few(spark, tmp_path):
    assert priced(spark, tmp_path / "a", [("a", None, 10.0), ("b", None, None), ("c", None, 40.0)]).keys() == {0, 1, 2}
    with pytest.raises(P.NothingToLearnFrom):
        priced(spark, tmp_path / "b", [("a", None, 10.0), ("b", None, None)])


def test_employers_in_russian_order(spark, tmp_path):
    names = ["Alpha", "Яна", "ёлка", "Ель", "еда", None, " a", "«Я»", "елка", "еда"]
    put(spark, tmp_path, "employers", [(i, i, n, None) for i, n in enumerate(names)])
    put(spark, tmp_path, "vacancies", [{"vac_id": i, "employer_id": e} for i, e in enumerate([3, 3, None, 99])])
    rows = sorted(employers.employer_directory(spark, str(tmp_path)).collect(), key=lambda r: r.n)
    assert [r.empl_name for r in rows] == [" a", "«Я»", "еда", "еда", "елка", "ёлка", "Ель", "Яна", "Alpha", None]
    assert [r.n for r in rows] == list(range(1, 11)) and [r.employer_id for r in rows[2:4]] == [4, 9]
    assert {r.employer_id: r.vacancies for r in rows if r.vacancies} == {3: 2}
