"""Jobs that compare what vacancies pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators import ingest as I
from hirelake.operators import loads as L
from hirelake.operators import pay as P
from hirelake.operators.rates import exchange_rate_history
from hirelake.published import current_tables
from hirelake.schemas import PUBLISHED_VACANCY_ITEM
from hirelake.session import materialize
from hirelake.sources.landed import current_items, parse_pages
from hirelake.sources.tables import read_table


def peer_pay_gap(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """How far each vacancy's take-home pay is from the median of all vacancies with its title."""
    peers = P.peer_pay(*current_tables(spark, data_dir, store_dir, "vacancies", "exchange_rate"))
    return peers.withColumn("gap", F.col("income") - F.col("median_income"))


def salary_range_spread_by_title_word(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Gap and ratio between stated salary bounds per city and title word, to show where pay is negotiable."""
    return P.spread_by_title_word(*current_tables(spark, data_dir, store_dir, "vacancies", "exchange_rate"))


def pay_by_publication_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean advertised take-home pay per month and city, each salary at the exchange rate of its publication."""
    responses = parse_pages(read_table(spark, data_dir, "vacancy_pages"), PUBLISHED_VACANCY_ITEM)
    records = I.vacancy_fields(current_items(responses), F.col("rec.published_at").alias("published_at"))
    return P.pay_by_month(records, exchange_rate_history(read_table(spark, data_dir, "currency_dicts")))


def pay_changes(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stored vacancies that the new crawl shows with other take-home pay, with old and new amounts."""
    employers, rates, vacancies = current_tables(spark, data_dir, store_dir, "employers", "exchange_rate", "vacancies")
    records = materialize(I.vacancy_records(read_table(spark, data_dir, "vacancy_pages")), "crawl-records")
    crawl, _ = L.split_loadable(records, employers, rates)
    return P.changed_pay(crawl, vacancies, employers, rates)


def estimate_missing_pay(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Every vacancy's take-home pay and an estimate of it, learned from the vacancies that state a salary."""
    return P.estimate_pay(*current_tables(spark, data_dir, store_dir, "vacancies", "exchange_rate"))


# Reference SQL (DuckDB dialect) of the jobs over the stored tables.
_INCOME_SQL = """
priced AS (SELECT v.*, coalesce(r.cur_rate, 1) AS rate, CASE WHEN sal_gross = false THEN 1.0 ELSE 0.87 END AS share
           FROM vacancies v LEFT JOIN exchange_rate r ON r.cur_code = v.sal_currency)"""

PEER_PAY_GAP_SQL = "WITH" + _INCOME_SQL + """,
paid AS (SELECT vac_id, coalesce(sal_to, sal_from, 0) * share / rate AS income,
                trim(regexp_replace(lower(vac_name), '[\\s\\x{85}\\p{Z}]+', ' ', 'g')) AS title FROM priced
         WHERE coalesce(sal_to, sal_from, 0) > 0)
SELECT vac_id, income, count(*) OVER t AS peers, median(income) OVER t AS median_income, income - median(income) OVER t AS gap
FROM paid WINDOW t AS (PARTITION BY title)"""

SALARY_RANGE_SPREAD_BY_TITLE_WORD_SQL = "WITH" + _INCOME_SQL + """,
words AS (SELECT area_name, share / rate AS factor, least(sal_from, sal_to) AS low, greatest(sal_from, sal_to) AS high,
                 unnest(list_distinct(regexp_extract_all(lower(vac_name), '[\\p{L}\\p{M}\\p{Nd}+#-]+'))) AS word
          FROM priced WHERE sal_from > 0 AND sal_to > 0)
SELECT area_name, word, count(*) AS vacancies, avg(factor * (high - low)) AS avg_gap, avg(high / low) AS avg_ratio
FROM words WHERE regexp_matches(word, '\\p{L}') GROUP BY area_name, word"""
