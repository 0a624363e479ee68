"""Reports compared with their reference SQL on the scaled tables and on the odd copy."""

from __future__ import annotations

import pytest

from hirelake.plans import reports as P
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (P.net_income, P.NET_INCOME_SQL),
    (P.rank_rows, P.RANK_ROWS_SQL),
    (P.join_employers, P.JOIN_EMPLOYERS_SQL),
    (P.company_vacancy_counts, P.COMPANY_VACANCY_COUNTS_SQL),
    (P.all_vacancies, P.ALL_VACANCIES_SQL),
    (P.average_income, P.AVERAGE_INCOME_SQL),
    (P.above_average_vacancies, P.ABOVE_AVERAGE_VACANCIES_SQL),
    (P.keyword_vacancies, P.KEYWORD_VACANCIES_SQL),
    (P.filter_keywords, P.FILTER_KEYWORDS_SQL),
    (P.take_home_pay, P.TAKE_HOME_PAY_SQL),
    (P.filter_terms, P.FILTER_TERMS_SQL),
    (P.lookup_rate, P.LOOKUP_RATE_SQL),
    (P.filter_positive_income, P.FILTER_POSITIVE_INCOME_SQL),
    (P.mean_income, P.MEAN_INCOME_SQL),
    (P.filter_above_mean, P.FILTER_ABOVE_MEAN_SQL),
    (P.count_by_company, P.COUNT_BY_COMPANY_SQL),
    (P.sort_by_income, P.SORT_BY_INCOME_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duck(d), sql)


def test_sort_by_income_is_ordered(spark):
    rows = P.sort_by_income(spark, data_dir("sf0.01")).collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    incomes = [r["income"] for r in rows]
    assert incomes == sorted(incomes, reverse=True)


def test_rankings_have_no_gaps_and_follow_income(spark):
    d = data_dir("sf0.01")
    rows = sorted(P.rank_rows(spark, d).collect(), key=lambda r: r["n"])
    assert [r["n"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(a["income"] >= b["income"] for a, b in zip(rows, rows[1:]))
    all_rows = P.all_vacancies(spark, d).count()
    counts = sum(r["vacancy_count"] for r in P.company_vacancy_counts(spark, d).collect())
    assert counts == all_rows
    above = {r["vac_id"] for r in P.above_average_vacancies(spark, d).collect()}
    assert above <= {r["vac_id"] for r in P.all_vacancies(spark, d).collect()}


def test_numbering_does_not_depend_on_partitions(spark):
    from hirelake.operators.numbering import number_rows
    from pyspark.sql import functions as F
    df = spark.range(0, 5000).withColumn("v", (F.col("id") % 7).cast("double"))
    order = [F.col("v").desc(), F.col("id").asc()]
    a = {r["id"]: r["n"] for r in number_rows(df, order, partitions=3).collect()}
    b = {r["id"]: r["n"] for r in number_rows(df, order, partitions=17).collect()}
    assert a == b and sorted(a.values()) == list(range(1, 5001))
