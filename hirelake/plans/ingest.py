"""Jobs over landed responses: scans, current pages, flattened records and audits.

``table`` names the landed table of the data folder: ``vacancy_pages`` or
``employer_pages``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators import ingest as I
from hirelake.sources.tables import read_table


def scan_json_pages(spark: SparkSession, data_dir: str, table: str = "vacancy_pages") -> DataFrame:
    """Every item of every usable landed response, with its position."""
    return I.scan_json_pages(read_table(spark, data_dir, table))


def project_paths(spark: SparkSession, data_dir: str, paths: Sequence[str] = tuple(I.DEFAULT_PATHS)) -> DataFrame:
    """Values of '|'-separated member paths in every landed vacancy item."""
    return I.project_paths(read_table(spark, data_dir, "vacancy_pages"), paths)


def dedupe_page_fetches(spark: SparkSession, data_dir: str, table: str = "vacancy_pages") -> DataFrame:
    """The current response of every landed request page."""
    return I.dedupe_page_fetches(read_table(spark, data_dir, table))


def ingest_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed vacancy records from the current vacancy responses."""
    return I.ingest_vacancies(read_table(spark, data_dir, "vacancy_pages"))


def ingest_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed employer records from the current employer search responses."""
    return I.ingest_employers(read_table(spark, data_dir, "employer_pages"))


def attach_employer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawled vacancy records stamped with the stored employer that was requested."""
    return I.attach_employer(read_table(spark, data_dir, "vacancy_pages"),
                             read_table(spark, data_dir, "employers"))


def filter_active(spark: SparkSession, data_dir: str, flag: str = "archived") -> DataFrame:
    """Current vacancy items that are not flagged as archived."""
    return I.filter_active(read_table(spark, data_dir, "vacancy_pages"), flag)


def load_summary(spark: SparkSession, data_dir: str, table: str = "vacancy_pages") -> DataFrame:
    """Per-request audit of responses, pages and records."""
    return I.load_summary(read_table(spark, data_dir, table))


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vacancy request pages that must be fetched again."""
    return I.pages_to_refetch(read_table(spark, data_dir, "vacancy_pages"))


def approx_distinct_vacancy_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct vacancy ids in the whole landed crawl."""
    return I.approx_distinct_vacancy_ids(read_table(spark, data_dir, "vacancy_pages"))


def filter_employer_url(spark: SparkSession, data_dir: str, host: str = I.BOARD_HOST) -> DataFrame:
    """Stored employers whose page is on the board's host."""
    return I.filter_employer_url(read_table(spark, data_dir, "employers"), host)


def scan_table(spark: SparkSession, data_dir: str, table: str = "vacancies",
               columns: Sequence[str] = ("vac_id", "vac_outid", "vac_name", "employer_id")) -> DataFrame:
    """Chosen columns of a stored table; only those columns are read from the files."""
    return read_table(spark, data_dir, table).select(*columns)


def union_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed page rows of both landed tables as one table, duplicates kept."""
    return I.union_pages({name: read_table(spark, data_dir, name) for name in ("vacancy_pages", "employer_pages")})


# Reference SQL (DuckDB dialect, views named after the tables). A response is
# usable when its body is valid JSON with an items array; copies share fetch_id.
_LANDED_META_SQL = """
r AS (SELECT DISTINCT ON (fetch_id) fetch_id, request_key, page, fetched_at, body FROM vacancy_pages),
p AS (SELECT fetch_id, request_key, page, fetched_at, body,
             coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.items') = 'ARRAY' END, false) AS usable
      FROM r),
m AS (SELECT fetch_id, request_key, page, timezone('UTC', fetched_at) AS fetched_at, usable,
             CASE WHEN usable THEN CAST(json_array_length(body, '$.items') AS INTEGER) END AS item_count,
             CASE WHEN usable THEN TRY_CAST(json_extract(body, '$.pages') AS INTEGER) END AS declared_pages
      FROM p),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_key, page
                                                  ORDER BY fetched_at DESC, fetch_id DESC) AS rn
                       FROM m WHERE usable) WHERE rn = 1)"""

DEDUPE_PAGE_FETCHES_SQL = "WITH" + _LANDED_META_SQL + """
SELECT request_key, page, fetch_id, fetched_at, item_count, declared_pages FROM cur"""

LOAD_SUMMARY_SQL = "WITH" + _LANDED_META_SQL + """,
newest AS (SELECT request_key, declared_pages
           FROM (SELECT *, row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC, fetch_id DESC) AS rn
                 FROM m WHERE usable) WHERE rn = 1),
recs AS (SELECT request_key, CAST(sum(item_count) AS BIGINT) AS records FROM cur GROUP BY request_key),
per AS (SELECT request_key, count(*) AS responses, count(*) FILTER (WHERE NOT usable) AS unusable,
               count(DISTINCT page) FILTER (WHERE usable) AS pages_landed
        FROM m GROUP BY request_key)
SELECT per.request_key, per.responses, per.unusable, per.pages_landed, newest.declared_pages AS pages_declared,
       coalesce(recs.records, CAST(0 AS BIGINT)) AS records
FROM per LEFT JOIN newest USING (request_key) LEFT JOIN recs USING (request_key)"""

FILTER_EMPLOYER_URL_SQL = """
SELECT employer_id, employer_outid, empl_name FROM employers WHERE contains(empl_url, 'jobs.example')"""

SCAN_TABLE_SQL = "SELECT vac_id, vac_outid, vac_name, employer_id FROM vacancies"

UNION_PAGES_SQL = """
SELECT 'vacancy_pages' AS source, fetch_id, request_key, page, timezone('UTC', fetched_at) AS fetched_at, http_status
FROM vacancy_pages
UNION ALL
SELECT 'employer_pages', fetch_id, request_key, page, timezone('UTC', fetched_at), http_status FROM employer_pages"""
