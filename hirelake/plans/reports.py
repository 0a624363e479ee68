"""Report jobs over the stored tables of a data folder.

Given the ``store_dir`` that load and rate jobs publish to, a report reads the published versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.income import DEFAULT_TAX, take_home_pay as take_home_expr
from hirelake.functions.text import DEFAULT_KEYWORDS, contains_terms
from hirelake.operators import reports as R
from hirelake.published import current_tables


def net_income(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Take-home pay in roubles for every stored vacancy, with the rate used."""
    vac, rates = current_tables(spark, data_dir, store_dir, "vacancies", "exchange_rate")
    return R.net_income_table(vac, rates)


def rank_rows(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Every stored vacancy numbered 1..N by income, then external id, then id."""
    vac, rates = current_tables(spark, data_dir, store_dir, "vacancies", "exchange_rate")
    return R.rank_by_income(vac, rates)


def join_employers(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stored vacancies enriched with their employer's name, external id and page."""
    vac, emp = current_tables(spark, data_dir, store_dir, "vacancies", "employers")
    return R.join_employers(vac.select("vac_id", "vac_outid", "vac_name", "employer_id", "area_name"),
                            emp).select("vac_id", "vac_outid", "vac_name", "employer_id", "employer_outid",
                                        "empl_name", "empl_url", "area_name")


def company_vacancy_counts(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Company names ranked by their number of stored vacancies."""
    vac, emp = current_tables(spark, data_dir, store_dir, "vacancies", "employers")
    return R.company_vacancy_counts(vac, emp)


def all_vacancies(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Vacancies with an employer, ranked by take-home income."""
    vac, emp, rates = current_tables(spark, data_dir, store_dir, "vacancies", "employers", "exchange_rate")
    return R.all_vacancies(vac, emp, rates)


def average_income(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Mean positive take-home income over all stored vacancies (one row)."""
    vac, rates = current_tables(spark, data_dir, store_dir, "vacancies", "exchange_rate")
    return R.average_income(vac, rates)


def above_average_vacancies(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Vacancies with an employer paying strictly more than the mean positive income."""
    vac, emp, rates = current_tables(spark, data_dir, store_dir, "vacancies", "employers", "exchange_rate")
    return R.above_average_vacancies(vac, emp, rates)


def keyword_vacancies(spark: SparkSession, data_dir: str, keywords: str = DEFAULT_KEYWORDS,
                      store_dir: str | None = None) -> DataFrame:
    """Vacancies with an employer whose title or requirements mention a keyword."""
    vac, emp, rates = current_tables(spark, data_dir, store_dir, "vacancies", "employers", "exchange_rate")
    return R.keyword_vacancies(vac, emp, rates, keywords)


def filter_keywords(spark: SparkSession, data_dir: str, keywords: str = DEFAULT_KEYWORDS,
                    store_dir: str | None = None) -> DataFrame:
    """Ids of stored vacancies (with or without employer) matching any keyword."""
    (vac,) = current_tables(spark, data_dir, store_dir, "vacancies")
    return R.filter_keywords(vac, keywords)


def take_home_pay(spark: SparkSession, data_dir: str, tax: float = DEFAULT_TAX,
                  store_dir: str | None = None) -> DataFrame:
    """Whole-rouble pay after tax from salary bounds alone, zero bounds counting as missing."""
    (vac,) = current_tables(spark, data_dir, store_dir, "vacancies")
    return vac.select("vac_id", take_home_expr(F.col("sal_from"), F.col("sal_to"), tax).alias("take_home"))


def filter_terms(spark: SparkSession, data_dir: str, entries: list[str] | None = None,
                 mode: str = "all", store_dir: str | None = None) -> DataFrame:
    """Whether each vacancy's requirements contain the given terms ('*' joins parts)."""
    (vac,) = current_tables(spark, data_dir, store_dir, "vacancies")
    entries = ["Python", "SQL*Git"] if entries is None else entries
    return vac.select("vac_id", contains_terms(F.col("vac_requirements"), entries, mode).alias("matches"))


def lookup_rate(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The rate each stored vacancy is priced with: its currency's rate, else 1."""
    vac, rates = current_tables(spark, data_dir, store_dir, "vacancies", "exchange_rate")
    priced = R.price_vacancies(vac.select("vac_id", "sal_from", "sal_to", "sal_gross", "sal_currency"), rates)
    return priced.select("vac_id", "sal_currency", "rate")


def filter_positive_income(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stored vacancies with a positive take-home income (unstated salaries drop out)."""
    vac, rates = current_tables(spark, data_dir, store_dir, "vacancies", "exchange_rate")
    return R.net_income_table(vac, rates).where(F.col("income") > 0).select("vac_id", "income")


def mean_income(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Mean take-home income over every stored vacancy (NULL for an empty table)."""
    vac, rates = current_tables(spark, data_dir, store_dir, "vacancies", "exchange_rate")
    return R.net_income_table(vac, rates).agg(F.avg("income").alias("mean_income"))


def filter_above_mean(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stored vacancies, with or without employer, paid strictly above the mean positive income."""
    vac, rates = current_tables(spark, data_dir, store_dir, "vacancies", "exchange_rate")
    mean = R.average_income(vac, rates).scalar()
    return R.net_income_table(vac, rates).where(F.col("income") > mean).select("vac_id", "income")


def count_by_company(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Number of stored vacancies per company name (namesakes merge), unranked."""
    vac, emp = current_tables(spark, data_dir, store_dir, "vacancies", "employers")
    return R.count_by_company(vac, emp)


def sort_by_income(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Vacancies with an employer in income order: income descending, then name, external id, id.

    The result is a sorted DataFrame (a range-partitioned sort); ``position``
    states each row's place so the order survives any later reshuffle.
    """
    ranked = all_vacancies(spark, data_dir, store_dir)
    return (ranked.select(F.col("n").alias("position"), "vac_id", "income", "empl_name")
            .orderBy("position"))


# Reference SQL (DuckDB dialect) stating what each report returns; the tests
# run it over the same Parquet tables, registered as views under their names.
_PRICED_SQL = """
priced AS (
  SELECT v.*, COALESCE(r.cur_rate, CAST(1 AS DOUBLE)) AS rate,
         COALESCE(v.sal_to, v.sal_from, CAST(0 AS DOUBLE))
           * (CAST(1 AS DOUBLE) - CASE WHEN v.sal_gross = false THEN CAST(0 AS DOUBLE)
                                       ELSE CAST(0.13 AS DOUBLE) END)
           / COALESCE(r.cur_rate, CAST(1 AS DOUBLE)) AS income
  FROM vacancies v LEFT JOIN exchange_rate r ON v.sal_currency = r.cur_code
)"""

NET_INCOME_SQL = "WITH" + _PRICED_SQL + " SELECT vac_id, rate, income FROM priced"

RANK_ROWS_SQL = "WITH" + _PRICED_SQL + """
SELECT vac_id, income, row_number() OVER (ORDER BY income DESC, vac_outid, vac_id) AS n FROM priced"""

JOIN_EMPLOYERS_SQL = """
SELECT v.vac_id, v.vac_outid, v.vac_name, v.employer_id, e.employer_outid, e.empl_name, e.empl_url, v.area_name
FROM vacancies v JOIN employers e ON v.employer_id = e.employer_id"""

COMPANY_VACANCY_COUNTS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, e.empl_name ASC NULLS LAST) AS n,
       e.empl_name, count(*) AS vacancy_count
FROM vacancies v JOIN employers e ON v.employer_id = e.employer_id
GROUP BY e.empl_name"""

ALL_VACANCIES_SQL = "WITH" + _PRICED_SQL + """
SELECT p.vac_id,
       row_number() OVER (ORDER BY p.income DESC, e.empl_name ASC NULLS LAST, p.vac_outid, p.vac_id) AS n,
       e.empl_name, p.vac_name, p.income, p.vac_url, p.sal_currency
FROM priced p JOIN employers e ON p.employer_id = e.employer_id"""

AVERAGE_INCOME_SQL = "WITH" + _PRICED_SQL + " SELECT avg(income) AS avg_income FROM priced WHERE income > 0"

ABOVE_AVERAGE_VACANCIES_SQL = "WITH" + _PRICED_SQL + """
SELECT p.vac_id,
       row_number() OVER (ORDER BY p.income DESC, e.empl_name ASC NULLS LAST, p.vac_outid, p.vac_id) AS n,
       p.income, p.vac_name, e.empl_name, p.area_name, p.vac_url, p.sal_currency
FROM priced p JOIN employers e ON p.employer_id = e.employer_id
WHERE p.income > (SELECT avg(income) FROM priced WHERE income > 0)"""

# Default keywords; DuckDB's LIKE has no escape character by default, so the
# terms (free of '\\') are used as they are.
KEYWORD_VACANCIES_SQL = "WITH" + _PRICED_SQL + """
SELECT p.vac_id,
       row_number() OVER (ORDER BY p.income DESC, e.empl_name ASC NULLS LAST, p.vac_outid, p.vac_id) AS n,
       p.income, p.vac_name, e.empl_name, p.area_name, p.vac_url, p.sal_currency
FROM priced p JOIN employers e ON p.employer_id = e.employer_id
WHERE lower(p.vac_name) LIKE '%программист%' OR lower(p.vac_requirements) LIKE '%программист%'
   OR lower(p.vac_name) LIKE '%разработчик%' OR lower(p.vac_requirements) LIKE '%разработчик%'
   OR lower(p.vac_name) LIKE '%python%' OR lower(p.vac_requirements) LIKE '%python%'"""

FILTER_KEYWORDS_SQL = """
SELECT vac_id FROM vacancies
WHERE lower(vac_name) LIKE '%программист%' OR lower(vac_requirements) LIKE '%программист%'
   OR lower(vac_name) LIKE '%разработчик%' OR lower(vac_requirements) LIKE '%разработчик%'
   OR lower(vac_name) LIKE '%python%' OR lower(vac_requirements) LIKE '%python%'"""

TAKE_HOME_PAY_SQL = """
WITH m AS (
  SELECT vac_id, COALESCE(NULLIF(sal_to, 0), NULLIF(sal_from, 0), CAST(0 AS DOUBLE)) AS m FROM vacancies
)
SELECT vac_id, CAST(trunc(m - m * CAST(0.13 AS DOUBLE)) AS BIGINT) AS take_home FROM m"""

FILTER_TERMS_SQL = """
SELECT vac_id,
       CASE WHEN vac_requirements IS NULL THEN true
            ELSE contains(vac_requirements, 'Python')
                 AND contains(vac_requirements, 'SQL') AND contains(vac_requirements, 'Git') END AS matches
FROM vacancies"""

LOOKUP_RATE_SQL = "WITH" + _PRICED_SQL + " SELECT vac_id, sal_currency, rate FROM priced"

FILTER_POSITIVE_INCOME_SQL = "WITH" + _PRICED_SQL + " SELECT vac_id, income FROM priced WHERE income > 0"

MEAN_INCOME_SQL = "WITH" + _PRICED_SQL + " SELECT avg(income) AS mean_income FROM priced"

FILTER_ABOVE_MEAN_SQL = "WITH" + _PRICED_SQL + """
SELECT vac_id, income FROM priced WHERE income > (SELECT avg(income) FROM priced WHERE income > 0)"""

COUNT_BY_COMPANY_SQL = """
SELECT e.empl_name, count(*) AS vacancy_count
FROM vacancies v JOIN employers e ON v.employer_id = e.employer_id GROUP BY e.empl_name"""

SORT_BY_INCOME_SQL = "WITH" + _PRICED_SQL + """
SELECT row_number() OVER (ORDER BY p.income DESC, e.empl_name ASC NULLS LAST, p.vac_outid, p.vac_id) AS position,
       p.vac_id, p.income, e.empl_name
FROM priced p JOIN employers e ON p.employer_id = e.employer_id"""
