"""Exchange-rate jobs: snapshots, history, refresh and repricing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators import rates as RT
from hirelake.operators import reports as R
from hirelake.published import current_tables, publish
from hirelake.session import materialize, releasing_copies
from hirelake.sources.tables import read_table


def ingest_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate table of the newest usable currency dictionary response."""
    return RT.ingest_exchange_rates(read_table(spark, data_dir, "currency_dicts"))


def exchange_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates per code for every usable currency dictionary response."""
    return RT.exchange_rate_history(read_table(spark, data_dir, "currency_dicts"))


def _checked_new_rates(spark: SparkSession, data_dir: str, vacancies: DataFrame) -> DataFrame:
    new = materialize(RT.ingest_exchange_rates(read_table(spark, data_dir, "currency_dicts"))
                      .select("cur_code", "cur_rate"), "new-rates")
    RT.check_currencies_known(vacancies, new)
    return new


@releasing_copies
def refresh_exchange_rates(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Replace the rate table with the newest snapshot once every used currency is known in it."""
    (vacancies,) = current_tables(spark, data_dir, store_dir, "vacancies")
    return publish(spark, store_dir, {"exchange_rate": _checked_new_rates(spark, data_dir, vacancies)})["exchange_rate"]


@releasing_copies
def reprice_vacancies(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Refresh the rates and recompute every stored vacancy's income with them.

    The new rate table and the repriced incomes are published together.
    """
    (vacancies,) = current_tables(spark, data_dir, store_dir, "vacancies")
    new = _checked_new_rates(spark, data_dir, vacancies)
    priced = R.price_vacancies(vacancies.select("vac_id", "sal_from", "sal_to", "sal_gross", "sal_currency"), new)
    return publish(spark, store_dir, {
        "exchange_rate": new, "vacancy_income": priced.select("vac_id", "sal_currency", "rate", "income")})["vacancy_income"]


def reprice_and_average(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Reprice all vacancies, then report the mean positive income under the new rates."""
    incomes = reprice_vacancies(spark, data_dir, store_dir)
    return incomes.where(F.col("income") > 0).agg(F.avg("income").alias("avg_income"))


# Reference SQL (DuckDB dialect). A dictionary response is usable when its body
# is valid JSON with a currency array; the last entry listing a code wins.
_RATE_ENTRIES_SQL = """
r AS (SELECT DISTINCT ON (fetch_id) fetch_id, fetched_at, body FROM currency_dicts),
u AS (SELECT fetch_id, timezone('UTC', fetched_at) AS fetched_at, body FROM r
      WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.currency') = 'ARRAY' END, false)),
e AS (SELECT fetch_id, fetched_at, i, json_extract(body, '$.currency[' || CAST(i AS VARCHAR) || ']') AS entry
      FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.currency') AS BIGINT))) AS i FROM u)),
c AS (SELECT fetch_id, fetched_at, i, json_extract_string(entry, '$.code') AS cur_code,
             CASE WHEN json_type(entry, '$.rate') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  THEN CAST(json_extract(entry, '$.rate') AS DOUBLE) END AS cur_rate
      FROM e),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fetch_id, cur_code ORDER BY i DESC) AS rn
                        FROM c WHERE cur_code IS NOT NULL) WHERE rn = 1)"""

EXCHANGE_RATE_HISTORY_SQL = "WITH" + _RATE_ENTRIES_SQL + """
SELECT fetch_id, fetched_at, cur_code, cur_rate FROM last"""

INGEST_EXCHANGE_RATES_SQL = "WITH" + _RATE_ENTRIES_SQL + """,
newest AS (SELECT fetch_id FROM u ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1)
SELECT cur_code, cur_rate, fetch_id FROM last WHERE fetch_id IN (SELECT fetch_id FROM newest)"""
