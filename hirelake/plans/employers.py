"""Jobs over the stored employers table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators import quality as Q
from hirelake.operators.numbering import number_rows
from hirelake.plans.loads import DEFAULT_EMPLOYER_TERMS, name_matches_any
from hirelake.published import current_tables, publish


class TableRuleViolation(RuntimeError):
    """The stored tables break a declared key, NOT NULL, length or reference rule."""


def search_employers(spark: SparkSession, data_dir: str, terms: list[str] | None = None,
                     store_dir: str | None = None) -> DataFrame:
    """Employers whose name contains a term (ignoring case) and that have a stored vacancy.

    Vacancies are reduced to their distinct employer ids before the semi join,
    so a dominant employer adds one row, not its whole share of the table.
    """
    terms = DEFAULT_EMPLOYER_TERMS if terms is None else terms
    employers, vacancies = current_tables(spark, data_dir, store_dir, "employers", "vacancies")
    with_vacancies = (vacancies.where(F.col("employer_id").isNotNull())
                      .select("employer_id").distinct())
    return (employers.where(name_matches_any(F.col("empl_name"), terms))
            .join(with_vacancies, "employer_id", "left_semi")
            .select("employer_id", "empl_name"))


def repeated_employer_outids(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """External employer ids held by more than one stored employer row."""
    (employers,) = current_tables(spark, data_dir, store_dir, "employers")
    return (employers.groupBy("employer_outid").agg(
        F.count(F.lit(1)).alias("rows_held"),
        F.count_distinct("empl_name").alias("names"),
        F.min("employer_id").alias("min_employer_id"))
        .where(F.col("rows_held") > 1)
        .where(F.col("employer_outid").isNotNull()))


def employer_directory(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """All stored employers numbered in Russian alphabetical order, with their page and number of vacancies.

    Names follow the Unicode collation for Russian, then employer_id; employers without a name come last. Vacancies are
    counted before the join, so a dominant employer is one row there.
    """
    employers, vacancies = current_tables(spark, data_dir, store_dir, "employers", "vacancies")
    counts = vacancies.where("employer_id IS NOT NULL").groupBy("employer_id").agg(F.count("*").alias("vacancies"))
    listed = employers.join(counts, "employer_id", "left").withColumn("vacancies", F.coalesce("vacancies", F.lit(0)))
    order = [F.collate("empl_name", "ru").asc_nulls_last(), F.col("employer_id").asc()]
    return number_rows(listed, order).select("employer_id", "n", "empl_name", "empl_url", "vacancies")


def validate_stored_tables(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                           fail: bool = True) -> DataFrame:
    """Check the stored tables against every declared rule.

    The violation list is written to the store first; the job then fails when
    the list is not empty (unless ``fail`` is false).
    """
    violations = Q.validate_stored_tables(*current_tables(spark, data_dir, store_dir, "employers", "vacancies", "exchange_rate"))
    written = publish(spark, store_dir, {"table_violations": violations})["table_violations"]
    if fail:
        found = written.limit(20).collect()
        if found:
            raise TableRuleViolation("stored tables break declared rules: " + "; ".join(
                f"{r['table_name']}.{r['column_name']} {r['check']} at {r['key_value']}" for r in found))
    return written


# Reference SQL (DuckDB dialect) for the stored-table jobs.
SEARCH_EMPLOYERS_SQL = """
SELECT e.employer_id, e.empl_name FROM employers e
WHERE (contains(lower(e.empl_name), 'снаб') OR contains(lower(e.empl_name), 'фарм')
       OR contains(lower(e.empl_name), 'гранит'))
  AND EXISTS (SELECT 1 FROM vacancies v WHERE v.employer_id = e.employer_id)"""

REPEATED_EMPLOYER_OUTIDS_SQL = """
SELECT employer_outid, count(*) AS rows_held, count(DISTINCT empl_name) AS names, min(employer_id) AS min_employer_id
FROM employers WHERE employer_outid IS NOT NULL GROUP BY employer_outid HAVING count(*) > 1"""

VALIDATE_STORED_TABLES_SQL = """
SELECT * FROM (
  SELECT 'employers' AS table_name, 'pk' AS "check", 'employer_id' AS column_name,
         CAST(employer_id AS VARCHAR) AS key_value FROM employers
  WHERE employer_id IS NULL OR employer_id IN (SELECT employer_id FROM employers GROUP BY 1 HAVING count(*) > 1)
  UNION ALL
  SELECT 'employers', 'not_null', 'employer_outid', CAST(employer_id AS VARCHAR) FROM employers
  WHERE employer_outid IS NULL
  UNION ALL
  SELECT 'vacancies', 'pk', 'vac_id', CAST(vac_id AS VARCHAR) FROM vacancies
  WHERE vac_id IS NULL OR vac_id IN (SELECT vac_id FROM vacancies GROUP BY 1 HAVING count(*) > 1)
  UNION ALL
  SELECT 'vacancies', 'not_null', 'vac_outid', CAST(vac_id AS VARCHAR) FROM vacancies WHERE vac_outid IS NULL
  UNION ALL
  SELECT 'vacancies', 'not_null', 'vac_name', CAST(vac_id AS VARCHAR) FROM vacancies WHERE vac_name IS NULL
  UNION ALL
  SELECT 'vacancies', 'length', 'vac_name', CAST(vac_id AS VARCHAR) FROM vacancies WHERE length(vac_name) > 255
  UNION ALL
  SELECT 'vacancies', 'length', 'vac_url', CAST(vac_id AS VARCHAR) FROM vacancies WHERE length(vac_url) > 255
  UNION ALL
  SELECT 'vacancies', 'length', 'area_name', CAST(vac_id AS VARCHAR) FROM vacancies WHERE length(area_name) > 200
  UNION ALL
  SELECT 'vacancies', 'length', 'address', CAST(vac_id AS VARCHAR) FROM vacancies WHERE length(address) > 255
  UNION ALL
  SELECT 'vacancies', 'unique', 'vac_url', CAST(vac_id AS VARCHAR) FROM vacancies
  WHERE vac_url IN (SELECT vac_url FROM vacancies WHERE vac_url IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL
  SELECT 'vacancies', 'fk', 'employer_id', CAST(vac_id AS VARCHAR) FROM vacancies v
  WHERE employer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employers e WHERE e.employer_id = v.employer_id)
  UNION ALL
  SELECT 'vacancies', 'fk', 'sal_currency', CAST(vac_id AS VARCHAR) FROM vacancies v
  WHERE sal_currency IS NOT NULL AND NOT EXISTS (SELECT 1 FROM exchange_rate r WHERE r.cur_code = v.sal_currency)
  UNION ALL
  SELECT 'exchange_rate', 'pk', 'cur_code', cur_code FROM exchange_rate
  WHERE cur_code IS NULL OR cur_code IN (SELECT cur_code FROM exchange_rate GROUP BY 1 HAVING count(*) > 1)
)"""
