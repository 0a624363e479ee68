"""Jobs that check crawled vacancy records against the stored tables.

The crawled records are parsed from the landed bodies once and written to the
checkpoint folder, because every check reads them several times (distinct keys
first, then the offending rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators import ingest as I
from hirelake.operators import loads as L
from hirelake.operators import quality as Q
from hirelake.published import current_tables, publish
from hirelake.session import materialize, releasing_copies
from hirelake.sources.tables import read_table


def crawl_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of the current vacancy responses, materialized once."""
    return materialize(I.vacancy_records(read_table(spark, data_dir, "vacancy_pages")), "crawl-records")


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawled records breaking the NOT NULL and length rules, with the rule names."""
    return Q.check_columns(I.vacancy_records(read_table(spark, data_dir, "vacancy_pages")))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vacancy URLs held by two or more attached (employer, vacancy) pairs."""
    attached = I.attach_records(I.vacancy_records(read_table(spark, data_dir, "vacancy_pages")),
                                read_table(spark, data_dir, "employers"))
    return Q.check_unique(attached)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawled records whose currency or requested employer has no stored parent."""
    return Q.check_foreign_keys(crawl_records(spark, data_dir), read_table(spark, data_dir, "employers"),
                                read_table(spark, data_dir, "exchange_rate"))


@releasing_copies
def quarantine_bad_vacancies(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Every crawled record marked good or quarantined with all its reasons.

    Good and quarantined records are written as two tables, published together; the returned rows are read from them.
    """
    employers, rates = current_tables(spark, data_dir, store_dir, "employers", "exchange_rate")
    checked = Q.quarantine(crawl_records(spark, data_dir), employers, rates)
    cols = ["fetch_id", "request_key", "page", "pos", "fetched_at", "good", "reasons", *L.RECORD_FIELDS]
    tables = publish(spark, store_dir, {"good_vacancy_records": checked.where(F.col("good")).select(*cols),
                                        "quarantined_vacancy_records": checked.where(~F.col("good")).select(*cols)})
    both = tables["good_vacancy_records"].unionByName(tables["quarantined_vacancy_records"])
    return both.select("fetch_id", "pos", "vac_outid", "good", "reasons")


def assign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate keys after the largest stored vac_id for every attached crawl row."""
    attached = I.attach_records(crawl_records(spark, data_dir), read_table(spark, data_dir, "employers"))
    stored = read_table(spark, data_dir, "vacancies")
    top = stored.agg(F.coalesce(F.max("vac_id"), F.lit(0)).alias("m")).scalar()
    order = [F.col("employer_id").asc(), F.col("page").asc(), F.col("pos").asc(), F.col("fetch_id").asc()]
    keyed = L.with_vacancy_keys(attached.select("fetch_id", "pos", "employer_id", "page"), order, top)
    return keyed.select("fetch_id", "pos", "employer_id", "vac_id")


def crawl_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """new / changed / same / closed for every vacancy id of the stored table or the crawl."""
    attached = I.attach_records(crawl_records(spark, data_dir), read_table(spark, data_dir, "employers"))
    return L.crawl_changes(attached, read_table(spark, data_dir, "vacancies"))


def employer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employer: vacancies new, changed, unchanged and closed between the stored table and the crawl.

    Rolls the per-id classification up by employer, so a data team sees which
    employers' listings moved since the last load. Counts are combined map-side
    before the shuffle on employer_id; the employer name comes from the stored
    employers (NULL for an id without a stored employer).
    """
    employers = read_table(spark, data_dir, "employers")
    attached = I.attach_records(crawl_records(spark, data_dir), employers)
    classified = L.classified_changes(attached, read_table(spark, data_dir, "vacancies"))
    per_employer = L.changes_per_employer(classified)
    named = per_employer.join(employers.select("employer_id", "empl_name"), "employer_id", "left")
    return named.select("employer_id", "empl_name", *L.CHANGE_KINDS)
