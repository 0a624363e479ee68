"""Turning crawled records into loadable tables: keys, latest records, merges.

Every choice of "the latest record" is a keyed aggregate (``max_by`` over the
fetch time, fetch id and position), partially aggregated map-side; surrogate
keys come from the gap-free global numbering, so reruns give the same keys.

Records are wide, and a pair of ``employer_id`` and ``vac_outid`` names one latest record. So
duplicates, numbers and stored keys are worked out for the pairs alone and joined to the records at the end: all
these joins use the pair, so the records are shuffled once for them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators.ingest import BOARD_HOST, attach_records
from hirelake.operators.numbering import number_rows
from hirelake.operators.quality import quarantine
from hirelake.schemas import VACANCY_OUTPUT_COLUMNS
from hirelake.session import materialize

RECORD_FIELDS = ["vac_outid", "vac_name", "vac_url", "sal_from", "sal_to", "sal_currency", "sal_gross",
                 "area_name", "address", "vac_requirements"]

PAIR = ["employer_id", "vac_outid"]

QUARANTINE_COLUMNS = ["fetch_id", "request_key", "page", "pos", "employer_id", "reasons", *RECORD_FIELDS]


def _latest(df: DataFrame) -> Column:
    ties = [(-F.col("employer_id")).alias("tie")] if "employer_id" in df.columns else []
    return F.struct("fetched_at", "fetch_id", "pos", *ties)


def latest_per(df: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """For each key, the row with the greatest (fetched_at, fetch_id, pos), then the smallest employer_id where rows have one.

    A record belongs to every stored employer that shares its external id, so the first three can tie.
    """
    carried = [c for c in fields if c not in keys]
    picked = F.max_by(F.struct(*[F.col(c) for c in carried]), _latest(df))
    return df.groupBy(*keys).agg(picked.alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in carried])


def join_same(rows: DataFrame, others: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal ``keys``, with NULL equal to NULL."""
    renamed = others.withColumnsRenamed({k: f"_other_{k}" for k in keys})
    equal = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_other_{k}")) for k in keys])
    return rows.join(renamed, equal, how).drop(*[f"_other_{k}" for k in keys])


def split_loadable(records: DataFrame, employers: DataFrame, rates: DataFrame,
                   host: str = BOARD_HOST) -> tuple[DataFrame, DataFrame]:
    """Loadable vacancy rows (without keys) and quarantined records with their reasons.

    Good records are paired with their eligible employers; per (employer_id,
    vac_outid) the latest record wins; a non-NULL URL held by more than one
    remaining pair sends all of them to quarantine as 'duplicate_url'.

    The latest records are written once to the checkpoint folder, and so are the pairs that share a URL,
    which are usually few: the loadable rows and the duplicates both read these copies.
    """
    checked = quarantine(records, employers, rates, host)
    bad = checked.where(~F.col("good")).withColumn("employer_id", F.lit(None).cast("long"))
    good = checked.where(F.col("good")).drop("good", "reasons")
    paired = attach_records(good, employers, host)
    carried = ["fetched_at", "fetch_id", "pos", "request_key", "page", *RECORD_FIELDS]
    latest = materialize(latest_per(paired, PAIR, carried), "latest-pairs")
    named = latest.where(F.col("vac_url").isNotNull()).select(*PAIR, "vac_url")
    shared = named.groupBy("vac_url").agg(F.count(F.lit(1)).alias("_holders")).where(F.col("_holders") > 1)
    clashing = materialize(named.join(shared, "vac_url", "left_semi").select(*PAIR), "shared-urls")
    duplicates = join_same(latest, clashing, PAIR, "left_semi").withColumn("reasons", F.array(F.lit("duplicate_url")))
    loadable = join_same(latest, clashing, PAIR, "left_anti")
    quarantined = bad.select(*QUARANTINE_COLUMNS).unionByName(duplicates.select(*QUARANTINE_COLUMNS))
    return loadable, quarantined


def with_vacancy_keys(rows: DataFrame, order: list[Column], start: Column | int = 0) -> DataFrame:
    """Number rows 1..N in ``order`` and add ``start`` to give vac_id."""
    numbered = number_rows(rows, order, column="_k")
    return numbered.withColumn("vac_id", (F.col("_k") + F.lit(start) if isinstance(start, int)
                                          else F.col("_k") + start).cast("long")).drop("_k")


def vacancy_table(rows: DataFrame) -> DataFrame:
    return rows.select(*VACANCY_OUTPUT_COLUMNS)


def load_vacancy_rows(records: DataFrame, employers: DataFrame, rates: DataFrame,
                      host: str = BOARD_HOST) -> tuple[DataFrame, DataFrame]:
    """Loadable rows with surrogate keys in (employer_id, vac_outid) order, and the quarantine."""
    loadable, quarantined = split_loadable(records, employers, rates, host)
    keys = with_vacancy_keys(loadable.select(*PAIR), [F.col(k).asc() for k in PAIR])
    return join_same(loadable, keys, PAIR), quarantined


def latest_employers(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Name and page of each external id from its latest record; records without an id are quarantined."""
    usable = records.where(F.col("employer_outid").isNotNull())
    quarantined = (records.where(F.col("employer_outid").isNull())
                   .select("fetch_id", "request_key", "page", "pos", "empl_name", "empl_url",
                           F.array(F.lit("employer_outid_not_whole_number")).alias("reasons")))
    latest = latest_per(usable, ["employer_outid"], ["fetched_at", "fetch_id", "pos", "empl_name", "empl_url"])
    return latest.select("employer_outid", "empl_name", "empl_url"), quarantined


def employer_rows(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The employers table, keyed in the order of external ids, and the quarantine of ``latest_employers``."""
    latest, quarantined = latest_employers(records)
    keyed = number_rows(latest, [F.col("employer_outid").asc()], column="employer_id")
    return keyed.select("employer_id", "employer_outid", "empl_name", "empl_url"), quarantined


def append_rows(loadable: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New rows for an append: URLs already stored are quarantined; keys continue after max(vac_id)."""
    stored_urls = stored.where(F.col("vac_url").isNotNull()).select("vac_url").distinct()
    clash = loadable.join(stored_urls, "vac_url", "left_semi").withColumn("reasons", F.array(F.lit("duplicate_url")))
    fresh = loadable.join(stored_urls, "vac_url", "left_anti")
    top = stored.agg(F.coalesce(F.max("vac_id"), F.lit(0)).alias("m")).scalar()
    order = [F.col("employer_id").asc(), F.col("page").asc(), F.col("pos").asc(), F.col("fetch_id").asc()]
    keyed = with_vacancy_keys(fresh, order, top)
    return keyed, clash.select(*QUARANTINE_COLUMNS)


def merge_rows(crawl: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert by vac_outid: the stored rows whose id the crawl lacks, which stay, and the crawl rows, which replace the rest.

    A crawl row takes over the vac_id of a stored row with its vac_outid and employer_id. Failing that, the
    only crawl row of a vac_outid takes over the smallest vac_id stored for it. Others get fresh keys after the
    largest stored one, in (employer_id, vac_outid) order. So merging a crawl again changes nothing.
    """
    own = stored.groupBy("vac_outid", "employer_id").agg(F.min("vac_id").alias("_own"))
    any_id = stored.groupBy("vac_outid").agg(F.min("vac_id").alias("_any"))
    per_id = crawl.groupBy("vac_outid").agg(F.count(F.lit(1)).alias("_rows"))
    kept = stored.join(per_id.select("vac_outid"), "vac_outid", "left_anti")
    matched = materialize(crawl.select(*PAIR).join(own, ["vac_outid", "employer_id"], "left").join(per_id, "vac_outid").join(
        any_id, "vac_outid", "left").select(
        *PAIR, F.coalesce("_own", F.when(F.col("_rows") == 1, F.col("_any"))).alias("vac_id")), "matched-keys")
    top = stored.agg(F.coalesce(F.max("vac_id"), F.lit(0)).alias("m")).scalar()
    fresh = with_vacancy_keys(matched.where("vac_id IS NULL").select(*PAIR), [F.col(k).asc() for k in PAIR], top)
    keys = matched.where("vac_id IS NOT NULL").unionByName(fresh)
    return vacancy_table(kept), vacancy_table(join_same(crawl.drop("vac_id"), keys, PAIR))


def merge_employers(employers: DataFrame, vacancies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Employers with one row per employer_outid, the one with the smallest employer_id, and vacancies that point to them.

    Employers without an employer_outid all stay. Only the removed keys meet the vacancies; other employer_ids,
    unknown ones among them, are left as they are.
    """
    first = employers.where("employer_outid IS NOT NULL").groupBy("employer_outid").agg(
        F.min("employer_id").alias("_kept"), F.count("*").alias("_rows")).where("_rows > 1").drop("_rows")
    removed = employers.join(first, "employer_outid").where("employer_id <> _kept").select("employer_id", "_kept")
    kept = employers.join(removed, "employer_id", "left_anti").select(*employers.columns)
    moved = vacancies.join(removed, "employer_id", "left").withColumn("employer_id", F.coalesce("_kept", "employer_id"))
    return kept, moved.select(*vacancies.columns)


def classified_changes(crawl: DataFrame, stored: DataFrame) -> DataFrame:
    """new / changed / same / closed per vac_outid, with the employer the id belongs to.

    The latest record of an id counts once for each stored employer that shares its external id, and equals
    the store if any of these rows does. The employer of an id is the smallest employer_id among the rows of its latest
    record that equal a stored row, else among all of them; for a closed id, the smallest stored one.

    No join: the crawl rows and the stored rows are tagged and unioned, then grouped twice. Grouping by
    (vac_outid, every compared field) finds a stored row equal to a crawl row (grouping treats NULLs as
    equal, as the comparison requires); grouping by vac_outid then decides the kind. Both aggregates
    combine map-side, so an id held by very many stored rows never sends them all to one task.
    """
    fields = ["employer_id", "vac_name", "vac_url", "sal_from", "sal_to", "sal_currency", "sal_gross",
              "area_name", "address", "vac_requirements"]
    # Per employer the latest record; of these, those that are the id's latest.
    place = ["fetched_at", "fetch_id", "pos"]
    per_employer = latest_per(crawl.where(F.col("vac_outid").isNotNull()), ["vac_outid", "employer_id"], [*place, *fields])
    tagged = (per_employer.select("vac_outid", *fields, F.struct(*place).alias("_at"))
              .unionByName(stored.select("vac_outid", *fields), allowMissingColumns=True))
    per_version = tagged.groupBy("vac_outid", *fields).agg(
        F.max("_at").alias("_at"), F.bool_or(F.col("_at").isNull()).alias("_in_store"))
    per_id = per_version.groupBy("vac_outid").agg(
        F.max("_at").alias("_latest"), F.bool_or("_in_store").alias("in_store"),
        F.min(F.when(F.col("_in_store"), F.col("employer_id"))).alias("_stored_employer"),
        F.max_by(F.struct("_in_store", "employer_id"),
                 F.when(F.col("_at").isNotNull(), F.struct("_at", "_in_store", -F.col("employer_id")))).alias("_best"))
    change = (F.when(~F.col("in_store"), F.lit("new"))
              .when(F.col("_latest").isNull(), F.lit("closed"))
              .when(F.col("_best._in_store"), F.lit("same"))
              .otherwise(F.lit("changed")))
    employer = F.when(F.col("_latest").isNotNull(), F.col("_best.employer_id")).otherwise(F.col("_stored_employer"))
    return per_id.select("vac_outid", change.alias("change"), employer.alias("employer_id"))


def crawl_changes(crawl: DataFrame, stored: DataFrame) -> DataFrame:
    """new / changed / same / closed per vac_outid between the stored table and the crawl."""
    return classified_changes(crawl, stored).select("vac_outid", "change")


CHANGE_KINDS = ["new", "changed", "same", "closed"]


def changes_per_employer(classified: DataFrame) -> DataFrame:
    """Counts of each change kind per employer_id (NULL for ids without an employer)."""
    return classified.groupBy("employer_id").agg(
        *[F.count_if(F.col("change") == F.lit(kind)).alias(kind) for kind in CHANGE_KINDS])
