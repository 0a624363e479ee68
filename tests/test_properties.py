"""Round trip and plan properties."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import Window
from pyspark.sql import functions as F

from hirelake.operators import ingest as I
from hirelake.operators import reports as R
from hirelake.plans import reports, text
from hirelake.schemas import LANDED_PAGES
from hirelake.sources.tables import read_table
from tests.conftest import data_dir

FIELDS = ["vac_outid", "vac_name", "vac_url", "sal_from", "sal_to", "sal_currency", "sal_gross", "area_name",
          "address", "vac_requirements"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _nest(vacancies, per_page: int = 5):
    """Stored vacancies as landed vacancy pages, five items per page, one request per employer."""
    ranked = vacancies.where(F.col("employer_id").isNotNull()).withColumn(
        "_rn", F.row_number().over(Window.partitionBy("employer_id").orderBy("vac_id")) - 1)
    salary = F.when(F.coalesce(F.col("sal_from"), F.col("sal_to")).isNotNull() | F.col("sal_currency").isNotNull()
                    | F.col("sal_gross").isNotNull(),
                    F.struct(F.col("sal_from").alias("from"), F.col("sal_to").alias("to"),
                             F.col("sal_currency").alias("currency"), F.col("sal_gross").alias("gross")))
    item = F.struct(F.col("vac_outid").cast("string").alias("id"), F.col("vac_name").alias("name"),
                    F.col("vac_url").alias("alternate_url"), salary.alias("salary"),
                    F.struct(F.col("area_name").alias("name")).alias("area"),
                    F.when(F.col("address").isNotNull(), F.struct(F.col("address").alias("raw"))).alias("address"),
                    F.struct(F.col("vac_requirements").alias("requirement")).alias("snippet"))
    pages = (ranked.withColumn("page", (F.col("_rn") / per_page).cast("int"))
             .groupBy("employer_id", "page")
             .agg(F.sort_array(F.collect_list(F.struct("_rn", item.alias("item")))).alias("_items")))
    return pages.select(
        (F.col("employer_id") * 100000 + F.col("page")).alias("fetch_id"),
        F.col("employer_id").cast("string").alias("request_key"), "page",
        F.lit("2026-01-01 00:00:00").cast("timestamp").alias("fetched_at"), F.lit(200).alias("http_status"),
        F.to_json(F.struct(F.transform("_items", lambda x: x["item"]).alias("items"))).alias("body"))


def test_nesting_then_ingesting_returns_the_flat_table(spark):
    vac = read_table(spark, data_dir("sf0.01"), "vacancies")
    landed = _nest(vac).select(*LANDED_PAGES.names)
    got = sorted(tuple(r) for r in I.ingest_vacancies(landed).select("request_key", *FIELDS).collect())
    want = sorted(tuple(r) for r in vac.where(F.col("employer_id").isNotNull())
                  .select(F.col("employer_id").cast("string"), *FIELDS).collect())
    assert got == want


def test_rates_are_broadcast_and_python_stays_out_of_reports(spark):
    d = data_dir("sf0.01")
    vac, rates = read_table(spark, d, "vacancies"), read_table(spark, d, "exchange_rate")
    assert "BroadcastHashJoin" in _plan(R.price_vacancies(vac, rates))
    for job in (reports.all_vacancies, reports.keyword_vacancies, reports.above_average_vacancies,
                reports.company_vacancy_counts, reports.net_income):
        plan = _plan(job(spark, d))
        assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "ArrowEvalPython" in _plan(text.strip_html(spark, d))


def test_report_filters_reach_the_scan(spark):
    d = data_dir("sf0.01")
    plan = _plan(reports.filter_keywords(spark, d))
    assert "ReadSchema: struct<vac_id:bigint,vac_name:string,vac_requirements:string>" in plan
