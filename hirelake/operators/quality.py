"""Integrity checks: the stored tables' declared rules, applied as validation jobs.

Checks against a parent table first reduce the child to its distinct keys, so
a key shared by a large share of rows costs one row per task before any
shuffle, and only the offending keys travel back to the rows. Those key sets
are usually tiny; Spark broadcasts them when adaptive execution measures them
below ``spark.sql.adaptive.autoBroadcastJoinThreshold`` and uses a sort-merge
join otherwise, so no size is assumed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators.ingest import BOARD_HOST, eligible_employers
from hirelake.schemas import VACANCY_LENGTH_LIMITS
from hirelake.sources.landed import whole_number

def column_violations(vac_outid: Column, vac_name: Column, columns: dict[str, Column]) -> Column:
    """Names of the broken NOT NULL and length rules, in a fixed order."""
    named = [F.when(vac_outid.isNull(), F.lit("vac_outid_null")),
             F.when(vac_name.isNull(), F.lit("vac_name_null"))]
    for name, limit in VACANCY_LENGTH_LIMITS:
        named.append(F.when(F.length(columns[name]) > limit, F.lit(f"{name}_too_long")))
    return F.filter(F.array(*named), lambda x: x.isNotNull())


def check_columns(records: DataFrame) -> DataFrame:
    cols = {n: F.col(n) for n, _ in VACANCY_LENGTH_LIMITS}
    return (records.select("fetch_id", "pos",
                           column_violations(F.col("vac_outid"), F.col("vac_name"), cols).alias("violations"))
            .where(F.size("violations") > 0))


def check_unique(attached: DataFrame) -> DataFrame:
    """Non-NULL vac_url values held by two or more distinct (employer, vacancy) pairs."""
    triples = (attached.where(F.col("vac_url").isNotNull())
               .select("employer_id", "vac_outid", "vac_url").distinct())
    return (triples.groupBy("vac_url").agg(F.count(F.lit(1)).alias("holders"))
            .where(F.col("holders") > 1))


def _request_outids(records: DataFrame) -> DataFrame:
    return records.select("request_key").distinct().withColumn("_outid", whole_number(F.col("request_key")))


def unknown_currency_flags(records: DataFrame, rates: DataFrame) -> DataFrame:
    """Distinct non-NULL currency codes of the records that no rate row lists exactly."""
    codes = records.where(F.col("sal_currency").isNotNull()).select("sal_currency").distinct()
    known = rates.select(F.col("cur_code").alias("sal_currency")).distinct()
    return codes.join(known, "sal_currency", "left_anti")


def request_keys_without(records: DataFrame, parent_outids: DataFrame) -> DataFrame:
    """Distinct request keys whose whole-number value matches no given outid."""
    keys = _request_outids(records)
    parents = parent_outids.select(F.col("employer_outid").alias("_outid")).distinct()
    matched = keys.join(parents, "_outid", "left_semi")
    return keys.join(matched.select("request_key"), "request_key", "left_anti").select("request_key")


def check_foreign_keys(records: DataFrame, employers: DataFrame, rates: DataFrame) -> DataFrame:
    bad_codes = unknown_currency_flags(records, rates)
    currency = (records.join(bad_codes, "sal_currency", "left_semi")
                .select("fetch_id", "pos", F.lit("sal_currency").alias("check"), F.col("sal_currency").alias("value")))
    bad_keys = request_keys_without(records, employers)
    employer = (records.join(bad_keys, "request_key", "left_semi")
                .select("fetch_id", "pos", F.lit("employer").alias("check"), F.col("request_key").alias("value")))
    return currency.unionByName(employer)


def quarantine(records: DataFrame, employers: DataFrame, rates: DataFrame,
               host: str = BOARD_HOST) -> DataFrame:
    """Every record with ``good`` and the sorted, distinct ``reasons`` that block its load."""
    known = rates.where("cur_code IS NOT NULL").select(F.col("cur_code").alias("_code")).distinct()
    parents = eligible_employers(employers, host).select(F.col("employer_outid").alias("_outid")).distinct()
    cols = {n: F.col(n) for n, _ in VACANCY_LENGTH_LIMITS}
    flagged = (records.join(known, F.col("sal_currency") == F.col("_code"), "left")
               .join(parents, whole_number(F.col("request_key")) == F.col("_outid"), "left"))
    bad_currency = F.col("sal_currency").isNotNull() & F.col("_code").isNull()
    no_employer = F.col("request_key").isNotNull() & F.col("_outid").isNull()
    reasons = F.array_sort(F.array_distinct(F.concat(
        column_violations(F.col("vac_outid"), F.col("vac_name"), cols),
        F.filter(F.array(F.when(bad_currency, F.lit("unknown_currency")),
                         F.when(no_employer, F.lit("no_employer"))), lambda x: x.isNotNull()))))
    return (flagged.withColumn("reasons", reasons)
            .withColumn("good", F.size("reasons") == 0)
            .drop("_code", "_outid"))


def _violation_rows(df: DataFrame, table: str, check: str, column: str, first: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(check).alias("check"),
                     F.lit(column).alias("column_name"), F.col(first).cast("string").alias("key_value"))


def _null_or_repeated(df: DataFrame, key: str) -> DataFrame:
    repeated = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select(key))
    return df.where(F.col(key).isNull()).unionByName(
        df.join(repeated, key, "left_semi"))


def _missing_parent(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    keys = child.where(F.col(key).isNotNull()).select(key).distinct()
    missing = keys.join(parent.select(F.col(parent_key).alias(key)).distinct(), key, "left_anti")
    return child.join(missing, key, "left_semi")


def _row_rules(vacancies: DataFrame) -> DataFrame:
    """NOT NULL and length rules of vacancies, checked in one pass over the table."""
    rules = [F.when(F.col("vac_outid").isNull(), F.struct(F.lit("not_null").alias("check"),
                                                          F.lit("vac_outid").alias("column_name"))),
             F.when(F.col("vac_name").isNull(), F.struct(F.lit("not_null").alias("check"),
                                                         F.lit("vac_name").alias("column_name")))]
    for name, limit in VACANCY_LENGTH_LIMITS:
        rules.append(F.when(F.length(name) > limit, F.struct(F.lit("length").alias("check"),
                                                             F.lit(name).alias("column_name"))))
    broken = F.filter(F.array(*rules), lambda x: x.isNotNull())
    return (vacancies.select("vac_id", F.explode(broken).alias("_rule"))
            .select(F.lit("vacancies").alias("table_name"), "_rule.check", "_rule.column_name",
                    F.col("vac_id").cast("string").alias("key_value")))


def validate_stored_tables(employers: DataFrame, vacancies: DataFrame, rates: DataFrame) -> DataFrame:
    """One row per offending row and check; empty when the tables are valid.

    Row-level rules take one pass; each key rule reduces its column to
    distinct or counted keys before anything travels back to the rows.
    """
    with_url = vacancies.where(F.col("vac_url").isNotNull())
    shared_urls = (with_url.groupBy("vac_url").agg(F.count(F.lit(1)).alias("_n"))
                   .where(F.col("_n") > 1).select("vac_url"))
    parts = [
        _violation_rows(_null_or_repeated(employers, "employer_id"), "employers", "pk", "employer_id", "employer_id"),
        _violation_rows(employers.where(F.col("employer_outid").isNull()), "employers", "not_null",
                        "employer_outid", "employer_id"),
        _violation_rows(_null_or_repeated(vacancies, "vac_id"), "vacancies", "pk", "vac_id", "vac_id"),
        _row_rules(vacancies),
        _violation_rows(with_url.join(shared_urls, "vac_url", "left_semi"), "vacancies", "unique", "vac_url",
                        "vac_id"),
        _violation_rows(_missing_parent(vacancies, "employer_id", employers, "employer_id"),
                        "vacancies", "fk", "employer_id", "vac_id"),
        _violation_rows(_missing_parent(vacancies, "sal_currency", rates, "cur_code"),
                        "vacancies", "fk", "sal_currency", "vac_id"),
        _violation_rows(_null_or_repeated(rates, "cur_code"), "exchange_rate", "pk", "cur_code", "cur_code"),
    ]
    return reduce(DataFrame.unionByName, parts)
