"""Market summaries over the stored tables: where pay is, who pays, in which currency.

Each summary aggregates vacancies by its key before any join, so a dominant
employer or city is combined map-side, and incomes use the same derivation as
the ranked reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.income import net_income
from hirelake.functions.text import DEFAULT_KEYWORDS, any_keyword, keyword_terms
from hirelake.operators import reports as R
from hirelake.operators.numbering import number_rows
from hirelake.sources.tables import read_table


def _priced(spark: SparkSession, data_dir: str, extra: list[str]) -> DataFrame:
    vac = read_table(spark, data_dir, "vacancies")
    cols = ["sal_from", "sal_to", "sal_gross", "sal_currency", *[c for c in extra if c != "sal_currency"]]
    return R.price_vacancies(vac.select(*cols), read_table(spark, data_dir, "exchange_rate"))


def _pay_stats() -> list:
    positive = F.col("income") > 0
    return [F.count(F.lit(1)).alias("vacancies"),
            F.count_if(positive).alias("paid_vacancies"),
            F.avg(F.when(positive, F.col("income"))).alias("avg_income"),
            F.max("income").alias("max_income")]


def income_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vacancy counts and positive take-home income per area, ranked by mean income (NULL last)."""
    per_area = _priced(spark, data_dir, ["area_name"]).groupBy("area_name").agg(*_pay_stats())
    order = [F.col("avg_income").desc_nulls_last(), F.col("area_name").asc_nulls_last()]
    return number_rows(per_area, order).select("n", "area_name", "vacancies", "paid_vacancies", "avg_income",
                                               "max_income")


def employer_income_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored employer with vacancies: counts, share with a stated salary and income figures."""
    priced = _priced(spark, data_dir, ["employer_id", "sal_from", "sal_to"])
    stated = F.col("sal_from").isNotNull() | F.col("sal_to").isNotNull()
    per_employer = (priced.where(F.col("employer_id").isNotNull()).groupBy("employer_id")
                    .agg(*_pay_stats(), F.count_if(stated).alias("_stated")))
    employers = read_table(spark, data_dir, "employers").select("employer_id", "empl_name")
    return (per_employer.join(employers, "employer_id")
            .select("employer_id", "empl_name", "vacancies", "paid_vacancies",
                    (F.col("_stated") / F.col("vacancies")).alias("stated_share"), "avg_income", "max_income"))


def currency_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per salary currency (NULL for none stated): vacancies, their share and mean positive income in roubles."""
    per_code = _priced(spark, data_dir, ["sal_currency"]).groupBy("sal_currency").agg(*_pay_stats())
    total = per_code.agg(F.sum("vacancies")).scalar()
    return (per_code.withColumn("share", F.col("vacancies") / total)
            .select("sal_currency", "vacancies", "share", "paid_vacancies", "avg_income", "max_income"))



def salary_range_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area: how wide stated salary ranges are, as room for negotiation.

    Only vacancies stating both bounds with 0 < sal_from <= sal_to count. The
    spread is the take-home gap between the bounds in roubles (tax and rate as
    for income); the ratio is sal_to / sal_from, free of currency. Areas are
    ranked by mean spread (NULL last), then name.
    """
    vac = read_table(spark, data_dir, "vacancies").select("area_name", "sal_from", "sal_to", "sal_gross",
                                                          "sal_currency")
    ranged = vac.where((F.col("sal_from") > 0) & (F.col("sal_to") >= F.col("sal_from")))
    priced = R.price_vacancies(ranged, read_table(spark, data_dir, "exchange_rate"))
    gap = net_income(F.lit(None).cast("double"), F.col("sal_to") - F.col("sal_from"), F.col("sal_gross"),
                     F.col("rate"))
    per_area = (priced.withColumn("_spread", gap)
                .groupBy("area_name")
                .agg(F.count(F.lit(1)).alias("ranged_vacancies"),
                     F.avg("_spread").alias("avg_spread"),
                     F.max("_spread").alias("max_spread"),
                     F.avg(F.col("sal_to") / F.col("sal_from")).alias("avg_ratio")))
    order = [F.col("avg_spread").desc_nulls_last(), F.col("area_name").asc_nulls_last()]
    return number_rows(per_area, order).select("n", "area_name", "ranged_vacancies", "avg_spread", "max_spread",
                                               "avg_ratio")


def keyword_income_summary(spark: SparkSession, data_dir: str, keywords: str = DEFAULT_KEYWORDS) -> DataFrame:
    """Per search term: how many vacancies with an employer mention it, and what they pay.

    Terms follow the keyword search: the query is lower-cased and split on
    '+', and a vacancy mentions a term when its lower-cased title or
    requirements contain it. Each vacancy carries the array of terms it
    mentions, which is exploded and aggregated by term (combined map-side), so
    the vacancies are never joined to the term list; the small per-term result
    is. Every term of the query gets a row, in query order, repeated terms once.
    """
    terms = list(dict.fromkeys(keyword_terms(keywords)))
    vac = read_table(spark, data_dir, "vacancies").select("employer_id", "vac_name", "vac_requirements", "sal_from",
                                                          "sal_to", "sal_gross", "sal_currency")
    with_employer = vac.join(read_table(spark, data_dir, "employers").select("employer_id"), "employer_id",
                             "left_semi")
    columns = [F.col("vac_name"), F.col("vac_requirements")]
    mentioned = F.filter(F.array(*[F.when(any_keyword(columns, t), F.lit(t)) for t in terms]),
                         lambda t: t.isNotNull())
    priced = R.price_vacancies(with_employer, read_table(spark, data_dir, "exchange_rate"))
    per_term = (priced.select(F.explode(mentioned).alias("term"), "income").groupBy("term").agg(*_pay_stats()))
    term_list = spark.createDataFrame([(i + 1, t) for i, t in enumerate(terms)], "term_no int, term string")
    counts = ["vacancies", "paid_vacancies"]
    return (term_list.join(per_term, "term", "left")
            .select("term_no", "term", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts],
                    "avg_income", "max_income"))

# Reference SQL (DuckDB dialect); incomes as in the reports.
_PRICED_SQL = """
priced AS (
  SELECT v.*, COALESCE(v.sal_to, v.sal_from, CAST(0 AS DOUBLE))
           * (CAST(1 AS DOUBLE) - CASE WHEN v.sal_gross = false THEN CAST(0 AS DOUBLE)
                                       ELSE CAST(0.13 AS DOUBLE) END)
           / COALESCE(r.cur_rate, CAST(1 AS DOUBLE)) AS income
  FROM vacancies v LEFT JOIN exchange_rate r ON v.sal_currency = r.cur_code
)"""

INCOME_BY_AREA_SQL = "WITH" + _PRICED_SQL + """,
a AS (SELECT area_name, count(*) AS vacancies, count(*) FILTER (WHERE income > 0) AS paid_vacancies,
             avg(income) FILTER (WHERE income > 0) AS avg_income, max(income) AS max_income
      FROM priced GROUP BY area_name)
SELECT row_number() OVER (ORDER BY avg_income DESC NULLS LAST, area_name ASC NULLS LAST) AS n, * FROM a"""

EMPLOYER_INCOME_SUMMARY_SQL = "WITH" + _PRICED_SQL + """
SELECT p.employer_id, e.empl_name, count(*) AS vacancies, count(*) FILTER (WHERE income > 0) AS paid_vacancies,
       CAST(count(*) FILTER (WHERE sal_from IS NOT NULL OR sal_to IS NOT NULL) AS DOUBLE) / count(*) AS stated_share,
       avg(income) FILTER (WHERE income > 0) AS avg_income, max(income) AS max_income
FROM priced p JOIN employers e ON p.employer_id = e.employer_id
GROUP BY p.employer_id, e.empl_name"""

CURRENCY_MIX_SQL = "WITH" + _PRICED_SQL + """
SELECT sal_currency, count(*) AS vacancies, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM vacancies) AS share,
       count(*) FILTER (WHERE income > 0) AS paid_vacancies,
       avg(income) FILTER (WHERE income > 0) AS avg_income, max(income) AS max_income
FROM priced GROUP BY sal_currency"""


SALARY_RANGE_SPREAD_SQL = """
WITH r AS (
  SELECT v.area_name, v.sal_from, v.sal_to,
         (v.sal_to - v.sal_from)
           * (CAST(1 AS DOUBLE) - CASE WHEN v.sal_gross = false THEN CAST(0 AS DOUBLE) ELSE CAST(0.13 AS DOUBLE) END)
           / COALESCE(x.cur_rate, CAST(1 AS DOUBLE)) AS spread
  FROM vacancies v LEFT JOIN exchange_rate x ON v.sal_currency = x.cur_code
  WHERE v.sal_from > 0 AND v.sal_to >= v.sal_from
),
a AS (SELECT area_name, count(*) AS ranged_vacancies, avg(spread) AS avg_spread,
             max(spread) AS max_spread, avg(sal_to / sal_from) AS avg_ratio
      FROM r GROUP BY area_name)
SELECT row_number() OVER (ORDER BY avg_spread DESC NULLS LAST, area_name ASC NULLS LAST) AS n, * FROM a"""

KEYWORD_INCOME_SUMMARY_SQL = "WITH" + _PRICED_SQL + """,
terms(term_no, term) AS (VALUES (1, 'программист'), (2, 'разработчик'), (3, 'python')),
m AS (SELECT t.term, p.income
      FROM priced p JOIN terms t
        ON lower(p.vac_name) LIKE '%' || t.term || '%' OR lower(p.vac_requirements) LIKE '%' || t.term || '%'
      WHERE p.employer_id IN (SELECT employer_id FROM employers)),
a AS (SELECT term, count(*) AS vacancies, count(*) FILTER (WHERE income > 0) AS paid_vacancies,
             avg(income) FILTER (WHERE income > 0) AS avg_income, max(income) AS max_income
      FROM m GROUP BY term)
SELECT t.term_no, t.term, COALESCE(a.vacancies, 0) AS vacancies, COALESCE(a.paid_vacancies, 0) AS paid_vacancies,
       a.avg_income, a.max_income
FROM terms t LEFT JOIN a ON t.term = a.term"""
