"""Market summaries against their reference SQL."""

from __future__ import annotations

import pytest

from hirelake.plans import market
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [(market.income_by_area, market.INCOME_BY_AREA_SQL),
         (market.employer_income_summary, market.EMPLOYER_INCOME_SUMMARY_SQL),
         (market.currency_mix, market.CURRENCY_MIX_SQL),
         (market.salary_range_spread, market.SALARY_RANGE_SPREAD_SQL),
         (market.keyword_income_summary, market.KEYWORD_INCOME_SUMMARY_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duck(d), sql)


def test_keyword_summary_keeps_every_term_and_joins_no_term_list_to_vacancies(spark):
    d = data_dir("sf0.01")
    out = market.keyword_income_summary(spark, d, keywords="Python+zz-no-such-term+python+")
    rows = out.orderBy("term_no").collect()
    assert [(r["term_no"], r["term"]) for r in rows] == [(1, "python"), (2, "zz-no-such-term"), (3, "")]
    assert rows[1]["vacancies"] == 0 and rows[1]["avg_income"] is None
    # The empty term matches every vacancy with an employer.
    with_employer = (spark.read.parquet(f"{d}/vacancies.parquet")
                     .join(spark.read.parquet(f"{d}/employers.parquet").select("employer_id"), "employer_id",
                           "left_semi").count())
    assert rows[2]["vacancies"] == with_employer
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "BroadcastNestedLoop" not in plan
