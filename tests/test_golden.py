"""Golden results on a nine-vacancy fixture built in the test (all rows are made up)."""

from __future__ import annotations

import pytest

from hirelake.functions.income import take_home_pay
from hirelake.functions.text import contains_terms
from hirelake.operators import reports as R

RATES = [("RUR", 1.0), ("USD", 0.01), ("KZT", 5.0)]
EMPLOYERS = [(1, 101, "Альфа", "https://jobs.example/e/101"), (2, 102, "Бета", "https://jobs.example/e/102"),
             (3, 103, "Альфа", "https://jobs.example/e/103"), (4, 104, "Гамма", "https://jobs.example/e/104"),
             (5, 105, "Дельта", None)]
# (vac_id, name, employer, sal_from, sal_to, currency, gross, requirements)
VACANCIES = [
    (1, "Python разработчик", 1, 100000.0, 200000.0, "RUR", True, "Django"),
    (2, "ПРОГРАММИСТ C++", 2, 150000.0, None, "RUR", False, None),
    (3, "Аналитик", 3, None, 3000.0, "USD", None, "SQL, Python"),
    (4, "Курьер", 2, None, None, None, None, None),
    (5, "Кассир", 1, 50000.0, 0.0, "RUR", False, None),
    (6, "Водитель", 2, 250000.0, 500000.0, "KZT", False, None),
    (7, "Тестировщик", 1, None, 150000.0, None, False, None),
    (8, "Стажёр", None, 55000.0, None, "RUR", False, None),
    (9, "Инженер", 2, None, 160000.0, "RUR", False, None),
]


@pytest.fixture(scope="module")
def tables(spark):
    rates = spark.createDataFrame(RATES, "cur_code string, cur_rate double")
    employers = spark.createDataFrame(EMPLOYERS, "employer_id long, employer_outid long, empl_name string, "
                                                 "empl_url string")
    rows = [(k, 9000 + k, name, e, f"https://jobs.example/v/{9000 + k}", lo, hi, cur, gross, "Москва", None, req)
            for k, name, e, lo, hi, cur, gross, req in VACANCIES]
    vacancies = spark.createDataFrame(rows, "vac_id long, vac_outid long, vac_name string, employer_id long, "
                                            "vac_url string, sal_from double, sal_to double, sal_currency string, "
                                            "sal_gross boolean, area_name string, address string, "
                                            "vac_requirements string")
    return vacancies, employers, rates


def _ids_in_order(df):
    return [r["vac_id"] for r in sorted(df.collect(), key=lambda r: r["n"])]


def test_incomes(tables):
    vac, _, rates = tables
    got = {r["vac_id"]: r["income"] for r in R.net_income_table(vac, rates).collect()}
    want = {1: 174000, 2: 150000, 3: 261000, 4: 0, 5: 0, 6: 100000, 7: 150000, 8: 55000, 9: 160000}
    assert got == pytest.approx(want)


def test_reports(tables):
    vac, emp, rates = tables
    counts = sorted(tuple(r) for r in R.company_vacancy_counts(vac, emp).collect())
    assert counts == [(1, "Альфа", 4), (2, "Бета", 4)]
    assert _ids_in_order(R.all_vacancies(vac, emp, rates)) == [3, 1, 9, 7, 2, 6, 5, 4]
    assert R.average_income(vac, rates).collect()[0]["avg_income"] == pytest.approx(150000)
    assert _ids_in_order(R.above_average_vacancies(vac, emp, rates)) == [3, 1, 9]


@pytest.mark.parametrize("keywords,want", [
    ("программист+разработчик+Python", [3, 1, 2]),
    ("sql + python", [3]),
    ("к_ссир", [5]),
    ("C++", [3, 1, 9, 7, 2, 6, 5, 4]),
    ("o'brien", []),
    ("a\\b", []),
])
def test_keyword_search(tables, keywords, want):
    vac, emp, rates = tables
    assert _ids_in_order(R.keyword_vacancies(vac, emp, rates, keywords)) == want


def test_take_home_and_terms(spark):
    df = spark.createDataFrame([(50000.0, 0.0), (None, 99.0), (None, None)], "lo double, hi double")
    got = [r[0] for r in df.select(take_home_pay(df["lo"], df["hi"], 0.13)).collect()]
    assert got == [43500, 86, 0]
    t = spark.createDataFrame([("ab",), ("a",), (None,)], "t string")
    all_mode = [r[0] for r in t.select(contains_terms(t["t"], ["a*b", "z"], "all")).collect()]
    any_mode = [r[0] for r in t.select(contains_terms(t["t"], ["a*b", "z"], "any")).collect()]
    assert all_mode == [False, False, True] and any_mode == [True, False, False]
    assert [r[0] for r in t.select(contains_terms(t["t"], ["A"], "all")).collect()] == [False, False, True]
