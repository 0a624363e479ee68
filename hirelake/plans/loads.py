"""Load jobs: validate, key and publish tables.

Each job computes its tables, writes them as a new version and returns them as written (see
``hirelake.published``). Given a ``store_dir``, it builds on the tables last published there and publishes
its own to it; without one it reads the data folder alone, and no later job sees what it wrote. The
intermediate copies that a job wrote to the checkpoint folder are removed when it returns.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.text import lower_text
from hirelake.operators import ingest as I
from hirelake.operators import loads as L
from hirelake.operators import quality as Q
from hirelake.operators import rates as RT
from hirelake.operators import reports as R
from hirelake.published import current_tables, publish, published_folders
from hirelake.schemas import EMPLOYER_ITEM, VACANCY_ITEM
from hirelake.session import materialize, releasing_copies
from hirelake.sources.landed import current_items, parse_pages
from hirelake.sources.tables import read_table, table_path


class ValidationError(RuntimeError):
    """Rows about to be published break a declared table rule."""


def input_identity(spark: SparkSession, data_dir: str, table: str) -> str:
    """Identity of a table's current files: their names, sizes and times of change, hashed on the executors."""
    file = [f"_metadata.file_{part}" for part in ("path", "size", "modification_time")]
    files = read_table(spark, data_dir, table).select(*file).distinct()
    seen = files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    return hashlib.sha1(f"{data_dir}|{table}|{seen[0]}|{seen[1]}".encode()).hexdigest()


def _require_valid(employers: DataFrame, rates: DataFrame):
    """A check of the newly written vacancies; other tables' faults don't count."""
    def check(written: dict[str, DataFrame]) -> None:
        violations = Q.validate_stored_tables(employers, written["vacancies"], rates).where("table_name = 'vacancies'")
        found = violations.limit(20).collect()
        if found:
            raise ValidationError(f"loaded vacancies break table rules {violations.count()} times, among them: " + "; ".join(
                f"{r['check']}({r['column_name']})={r['key_value']}" for r in found))
    return check


def _parsed_vacancies(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse the vacancy responses once; return (current records, load audit)."""
    responses = materialize(parse_pages(read_table(spark, data_dir, "vacancy_pages"), VACANCY_ITEM), "vacancy-pages")
    return materialize(I.vacancy_fields(current_items(responses)), "crawl-records"), I.summary_of(responses)


def _vacancy_tables(records: DataFrame, employers: DataFrame, rates: DataFrame, summary: DataFrame):
    keyed, quarantined = L.load_vacancy_rows(records, employers, rates)
    return {"vacancies": L.vacancy_table(keyed),
            "vacancy_quarantine": quarantined,
            "load_summary": summary}


@releasing_copies
def load_vacancies(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load crawled vacancies of eligible stored employers, with bad records quarantined."""
    employers, rates = current_tables(spark, data_dir, store_dir, "employers", "exchange_rate")
    records, summary = _parsed_vacancies(spark, data_dir)
    return publish(spark, store_dir, _vacancy_tables(records, employers, rates, summary),
                   check=_require_valid(employers, rates))["vacancies"]


def _loaded_employers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The employers table made from the landed searches, its quarantine and the load audit."""
    responses = materialize(parse_pages(read_table(spark, data_dir, "employer_pages"), EMPLOYER_ITEM), "employer-pages")
    employers, quarantined = L.employer_rows(I.employer_fields(current_items(responses)))
    return {"employers": employers, "employer_quarantine": quarantined, "employer_load_summary": I.summary_of(responses)}


@releasing_copies
def load_employers(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load one employer per external id from the current employer search responses."""
    return publish(spark, store_dir, _loaded_employers(spark, data_dir))["employers"]


@releasing_copies
def append_records(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Append accepted crawl records to the stored vacancies, keys continuing after the largest.

    The new rows become one more folder of the table, named after the crawl they come from, so a
    repeated run over the same crawl finds it and adds nothing.
    """
    employers, rates, stored = current_tables(spark, data_dir, store_dir, "employers", "exchange_rate", "vacancies")
    base = published_folders(spark, store_dir, "vacancies") or [table_path(data_dir, "vacancies")]
    crawl = f"crawl-{input_identity(spark, data_dir, 'vacancy_pages')}"
    if any(f"/{crawl}-" in folder for folder in base):
        return L.vacancy_table(stored)
    records = materialize(I.vacancy_records(read_table(spark, data_dir, "vacancy_pages")), "crawl-records")
    loadable, quarantined = L.split_loadable(records, employers, rates)
    new_rows, clashes = L.append_rows(loadable, stored)
    tables = publish(spark, store_dir, {"vacancies": L.vacancy_table(new_rows),
                                        "vacancy_quarantine": quarantined.unionByName(clashes)},
                     label=crawl, behind={"vacancies": base})
    return tables["vacancies"]


@releasing_copies
def upsert_vacancy_crawl(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge accepted crawl records into the stored vacancies by external id, as a new version."""
    employers, rates, stored = current_tables(spark, data_dir, store_dir, "employers", "exchange_rate", "vacancies")
    records = materialize(I.vacancy_records(read_table(spark, data_dir, "vacancy_pages")), "crawl-records")
    crawl, quarantined = L.load_vacancy_rows(records, employers, rates)
    kept, merged = L.merge_rows(crawl, stored)
    return publish(spark, store_dir, {"vacancies": merged, "vacancy_quarantine": quarantined},
                   check=_require_valid(employers, rates), unchanged={"vacancies": kept})["vacancies"]


@releasing_copies
def rebuilt_tables(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> dict[str, DataFrame]:
    """Build employers, rates and vacancies from landed responses alone and publish them together."""
    loaded = _loaded_employers(spark, data_dir)
    employers = materialize(loaded["employers"], "rebuild-employers")
    rates = materialize(RT.ingest_exchange_rates(read_table(spark, data_dir, "currency_dicts")), "rebuild-rates")
    records, summary = _parsed_vacancies(spark, data_dir)
    return publish(spark, store_dir, {
        **loaded, "employers": employers, "exchange_rate": rates.select("cur_code", "cur_rate"),
        **_vacancy_tables(records, employers, rates, summary)}, check=_require_valid(employers, rates))


def rebuild_dataset(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Rebuild all stored tables from landed responses; return the new vacancies with their employer and income."""
    tables = rebuilt_tables(spark, data_dir, store_dir)
    priced = R.price_vacancies(tables["vacancies"], tables["exchange_rate"])
    return (priced.join(tables["employers"].select("employer_id", "employer_outid", "empl_name"), "employer_id")
            .select("employer_outid", "vac_outid", "vac_name", "empl_name", "sal_currency", "income"))


def rebuild_and_report(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Rebuild all stored tables, then give the five reports over exactly the tables just published.

    One row per row of each report: its name (``report``), its number in it, and what it shows. Rebuilt vacancies are
    keyed in the order of their employer's external id, so that id decides where the rankings' other values tie.
    """
    tables = rebuilt_tables(spark, data_dir, store_dir)
    vacancies, employers, rates = tables["vacancies"], tables["employers"], tables["exchange_rate"]
    reports = {
        "company_vacancy_counts": (R.company_vacancy_counts(vacancies, employers), "vacancy_count"),
        "all_vacancies": (R.all_vacancies(vacancies, employers, rates), "income"),
        "average_income": (R.average_income(vacancies, rates).withColumn("n", F.lit(1)), "avg_income"),
        "above_average_vacancies": (R.above_average_vacancies(vacancies, employers, rates), "income"),
        "keyword_vacancies": (R.keyword_vacancies(vacancies, employers, rates), "income")}
    shown = [rows.select(F.lit(name).alias("report"), F.col("n").cast("long").alias("n"), *[
        (F.col(c) if c in rows.columns else F.lit(None).cast("string")).alias(c) for c in ("empl_name", "vac_name", "vac_url")],
        F.col(value).cast("double").alias("value")) for name, (rows, value) in reports.items()]
    return reduce(DataFrame.unionByName, shown)


@releasing_copies
def merge_repeated_employers(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Keep one stored employer per external id, point the vacancies of the others to it, and publish both tables together."""
    employers, vacancies = current_tables(spark, data_dir, store_dir, "employers", "vacancies")
    kept, moved = L.merge_employers(employers, vacancies)
    tables = publish(spark, store_dir, {"employers": kept, "vacancies": L.vacancy_table(moved)})
    known = tables["employers"].select("employer_id", "employer_outid", "empl_name")
    return tables["vacancies"].select("vac_id", "vac_outid", "employer_id").join(known, "employer_id", "left").select(
        "vac_id", "vac_outid", "employer_id", "employer_outid", "empl_name")


# Employer name terms selected by default: supply, pharma and granite companies.
DEFAULT_EMPLOYER_TERMS = ["снаб", "фарм", "гранит"]


def name_matches_any(name, terms: list[str]):
    tests = [lower_text(name).contains(lower_text(F.lit(t))) for t in terms]
    out = F.lit(False)
    for t in tests:
        out = out | t
    return out


def reload_employer_selection(spark: SparkSession, data_dir: str, terms: list[str] | None = None,
                              store_dir: str | None = None) -> DataFrame:
    """Rebuild employers and vacancies for employer name terms, then count vacancies per company."""
    tables = _reload_selected_tables(spark, data_dir, DEFAULT_EMPLOYER_TERMS if terms is None else terms, store_dir)
    # The ranking writes its own copy, which the returned report reads.
    return R.company_vacancy_counts(tables["vacancies"], tables["employers"])


@releasing_copies
def _reload_selected_tables(spark: SparkSession, data_dir: str, terms: list[str],
                            store_dir: str | None) -> dict[str, DataFrame]:
    """Publish employers matching ``terms`` and their vacancies; return the published tables."""
    (rates,) = current_tables(spark, data_dir, store_dir, "exchange_rate")
    employers, _ = L.employer_rows(I.employer_records(read_table(spark, data_dir, "employer_pages")))
    records, summary = _parsed_vacancies(spark, data_dir)
    with_items = records.select("request_key").distinct()
    chosen = (employers.where(name_matches_any(F.col("empl_name"), terms))
              .withColumn("request_key", F.col("employer_outid").cast("string"))
              .join(with_items, "request_key", "left_semi").drop("request_key"))
    chosen = materialize(chosen, "selected-employers")
    return publish(spark, store_dir, {"employers": chosen, **_vacancy_tables(records, chosen, rates, summary)},
                   check=_require_valid(chosen, rates))
