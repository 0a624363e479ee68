"""Ranked reports over the stored tables.

All rankings number rows 1..N in one total order, so ties never make the output
depend on partitioning. Income is derived on read from salaries and the rate
table; nothing stores it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.income import DEFAULT_TAX, effective_rate, net_income
from hirelake.functions.text import DEFAULT_KEYWORDS, any_keyword
from hirelake.operators.numbering import number_rows

# Total order shared by the income rankings: income descending, then company
# name (NULL last), external id and surrogate id.
def income_order() -> list:
    return [F.col("income").desc(), F.col("empl_name").asc_nulls_last(),
            F.col("vac_outid").asc(), F.col("vac_id").asc()]


def price_vacancies(vacancies: DataFrame, rates: DataFrame, tax: float = DEFAULT_TAX) -> DataFrame:
    """Add ``rate`` and ``income`` to every vacancy.

    The rate table lists currencies (ISO 4217 has fewer than 200 codes). The
    planner broadcasts it because its file statistics are far below
    ``spark.sql.autoBroadcastJoinThreshold``, so the vacancies are never
    shuffled for it; a rate table above the threshold would get a sort-merge
    join instead.
    """
    rate_side = rates.select(F.col("cur_code").alias("_code"), F.col("cur_rate").alias("_rate"))
    joined = vacancies.join(rate_side, vacancies["sal_currency"] == F.col("_code"), "left")
    rate = effective_rate(F.col("_rate"), F.col("sal_currency"))
    return (joined.withColumn("rate", rate)
            .withColumn("income", net_income(F.col("sal_from"), F.col("sal_to"), F.col("sal_gross"),
                                             F.col("rate"), tax))
            .drop("_code", "_rate"))


def net_income_table(vacancies: DataFrame, rates: DataFrame) -> DataFrame:
    return price_vacancies(vacancies, rates).select("vac_id", "rate", "income")


def rank_by_income(vacancies: DataFrame, rates: DataFrame) -> DataFrame:
    priced = price_vacancies(vacancies.select("vac_id", "vac_outid", "sal_from", "sal_to",
                                              "sal_gross", "sal_currency"), rates)
    order = [F.col("income").desc(), F.col("vac_outid").asc(), F.col("vac_id").asc()]
    return number_rows(priced.select("vac_id", "income", "vac_outid"), order).select("vac_id", "income", "n")


def join_employers(vacancies: DataFrame, employers: DataFrame) -> DataFrame:
    """Inner equi-join on employer_id; NULL or unmatched keys drop out.

    Spark broadcasts the employers when their files are small; otherwise the join
    shuffles, and adaptive execution splits the partition of a dominant employer.
    """
    return vacancies.join(employers, "employer_id")


def count_by_company(vacancies: DataFrame, employers: DataFrame) -> DataFrame:
    """Vacancy counts per company name.

    Vacancies are counted per employer_id before the join, so a dominant
    employer is reduced to one row by map-side partial aggregation and the join
    handles at most one row per employer.
    """
    per_employer = (vacancies.where(F.col("employer_id").isNotNull())
                    .groupBy("employer_id").agg(F.count(F.lit(1)).alias("_cnt")))
    return (per_employer.join(employers.select("employer_id", "empl_name"), "employer_id")
            .groupBy("empl_name").agg(F.sum("_cnt").cast("long").alias("vacancy_count")))


def company_vacancy_counts(vacancies: DataFrame, employers: DataFrame) -> DataFrame:
    """Vacancy counts per company name, ranked by count then name."""
    order = [F.col("vacancy_count").desc(), F.col("empl_name").asc_nulls_last()]
    return number_rows(count_by_company(vacancies, employers), order).select("n", "empl_name", "vacancy_count")


def _priced_with_employer(vacancies: DataFrame, employers: DataFrame, rates: DataFrame,
                          columns: list[str]) -> DataFrame:
    needed = ["vac_id", "vac_outid", "employer_id", "sal_from", "sal_to", "sal_gross", "sal_currency"]
    extra = [c for c in columns if c in vacancies.columns and c not in needed]
    priced = price_vacancies(vacancies.select(*needed, *extra), rates)
    return join_employers(priced, employers.select("employer_id", "empl_name"))


def all_vacancies(vacancies: DataFrame, employers: DataFrame, rates: DataFrame) -> DataFrame:
    cols = ["vac_id", "empl_name", "vac_name", "income", "vac_url", "sal_currency", "vac_outid"]
    rows = _priced_with_employer(vacancies, employers, rates, cols).select(*cols)
    return number_rows(rows, income_order()).select(
        "vac_id", "n", "empl_name", "vac_name", "income", "vac_url", "sal_currency")


def average_income(vacancies: DataFrame, rates: DataFrame) -> DataFrame:
    """Mean of positive incomes over all vacancies; always exactly one row."""
    priced = price_vacancies(vacancies.select("sal_from", "sal_to", "sal_gross", "sal_currency"), rates)
    return priced.where(F.col("income") > 0).agg(F.avg("income").alias("avg_income"))


_DETAIL_COLUMNS = ["vac_id", "n", "income", "vac_name", "empl_name", "area_name", "vac_url", "sal_currency"]


def above_average_vacancies(vacancies: DataFrame, employers: DataFrame, rates: DataFrame) -> DataFrame:
    """Vacancies with an employer whose income is strictly above the mean positive income.

    The mean is an uncorrelated scalar subquery over all vacancies, evaluated
    once; the filter runs before the employer join.
    """
    mean = average_income(vacancies, rates).scalar()
    cols = ["vac_id", "vac_outid", "income", "vac_name", "empl_name", "area_name", "vac_url", "sal_currency"]
    rows = (_priced_with_employer(vacancies, employers, rates, cols)
            .where(F.col("income") > mean).select(*cols))
    return number_rows(rows, income_order()).select(*_DETAIL_COLUMNS)


def keyword_vacancies(vacancies: DataFrame, employers: DataFrame, rates: DataFrame,
                      keywords: str = DEFAULT_KEYWORDS) -> DataFrame:
    cols = ["vac_id", "vac_outid", "income", "vac_name", "empl_name", "area_name", "vac_url", "sal_currency"]
    matching = vacancies.where(any_keyword([F.col("vac_name"), F.col("vac_requirements")], keywords))
    rows = _priced_with_employer(matching, employers, rates, cols).select(*cols)
    return number_rows(rows, income_order()).select(*_DETAIL_COLUMNS)


def filter_keywords(vacancies: DataFrame, keywords: str = DEFAULT_KEYWORDS) -> DataFrame:
    return vacancies.where(any_keyword([F.col("vac_name"), F.col("vac_requirements")], keywords)).select("vac_id")
