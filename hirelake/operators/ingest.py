"""Flattening landed responses into typed records, and load audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.schemas import EMPLOYER_ITEM, VACANCY_ITEM
from hirelake.sources.landed import (JSON_OPTIONS, PAGE_KEYS, as_written, current_items, current_responses, page_stats,
                                     parse_pages, raw_items, usable_items, whole_number)

# Host of the job board; only employers with a page there have crawlable vacancies.
BOARD_HOST = "jobs.example"

# Member paths the vacancy loader reads from each item, '|' separating levels.
DEFAULT_PATHS = ["id", "name", "alternate_url", "salary|from", "salary|to", "salary|currency",
                 "salary|gross", "area|name", "address|raw", "snippet|requirement"]

_ITEM_ID = T.StructType([T.StructField("id", T.StringType())])


def scan_json_pages(landed: DataFrame) -> DataFrame:
    """Every element of every usable response, with its 0-based position."""
    return raw_items(landed).select(
        "fetch_id", *PAGE_KEYS, F.col("pos").cast("int").alias("pos"),
        as_written(F.from_json("item", _ITEM_ID, JSON_OPTIONS)["id"]).alias("item_id"), as_written(F.col("item")).alias("item"))


def _member_trees(paths: Sequence[str]) -> list[tuple[dict, list[str]]]:
    """Paths that one parse can look up together, as nested dictionaries of member names with None for a value.

    A path that needs as a value what another one goes through, or differs from it in case only,
    belongs to the next tree.
    """
    trees: list[tuple[dict, list[str]]] = []
    for path in paths:
        names = path.split("|", 2)
        for tree, members in [*trees, ({}, [])]:
            at: dict | None = tree
            for name in names[:-1]:
                clash = any(name != known and name.lower() == known.lower() for known in at)
                at = None if clash else at.get(name, {})
                if at is None:
                    break
            if at is not None and not any(names[-1].lower() == known.lower() for known in at):
                break
        if not members:
            trees.append((tree, members))
        for name in names[:-1]:
            tree = tree.setdefault(name, {})
        tree[names[-1]] = None
        members.append(path)
    return trees


def _struct(tree: dict) -> T.StructType:
    return T.StructType([T.StructField(name, T.StringType() if below is None else _struct(below)) for name, below in tree.items()])


def project_paths(landed: DataFrame, paths: Sequence[str] = tuple(DEFAULT_PATHS)) -> DataFrame:
    """Look up '|'-separated member paths in every item of every usable response.

    Strings are decoded, numbers are as written in the body and objects come back as JSON text. A missing
    member, a non-object on the way or a JSON null gives NULL; segments are never array indexes.
    """
    paths = list(dict.fromkeys(paths))
    trees = _member_trees(paths)
    items = raw_items(landed).select("fetch_id", F.col("pos").cast("int").alias("pos"), F.explode(F.array(F.struct(*[
        F.from_json("item", _struct(tree), JSON_OPTIONS).alias(f"t{i}") for i, (tree, _) in enumerate(trees)]))).alias("found"))
    lookups = []
    for i, (_, members) in enumerate(trees):
        for path in members:
            value = F.col("found")[f"t{i}"]
            for name in path.split("|", 2):
                value = value.getField(name)
            lookups.append(F.struct(F.lit(path).alias("path"), as_written(value).alias("value")))
    return items.select("fetch_id", "pos", F.inline(F.array(*lookups)))


def union_pages(landed: dict[str, DataFrame]) -> DataFrame:
    """UNION ALL of landed page tables (or batches of one), each row tagged with its source."""
    parts = [df.select(F.lit(name).alias("source"), "fetch_id", "request_key", "page", "fetched_at", "http_status")
             for name, df in landed.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dedupe_page_fetches(landed: DataFrame) -> DataFrame:
    """The one current response of every request page that has a usable response."""
    return current_responses(landed).select("request_key", "page", "fetch_id", "fetched_at",
                                            "item_count", "declared_pages")


def vacancy_records(landed: DataFrame) -> DataFrame:
    """Typed vacancy records of the current responses, one per item."""
    return vacancy_fields(current_items(parse_pages(landed, VACANCY_ITEM)))


def vacancy_fields(items: DataFrame, *more: Column) -> DataFrame:
    """Map typed vacancy items (``rec``) to record columns, and ``more`` columns taken from them."""
    r = F.col("rec")
    return items.select(
        *more,
        "fetch_id", "request_key", "page", F.col("pos").cast("int").alias("pos"), "fetched_at",
        whole_number(r["id"]).alias("vac_outid"),
        r["name"].alias("vac_name"),
        r["alternate_url"].alias("vac_url"),
        r["salary"]["from"].alias("sal_from"),
        r["salary"]["to"].alias("sal_to"),
        r["salary"]["currency"].alias("sal_currency"),
        r["salary"]["gross"].alias("sal_gross"),
        r["area"]["name"].alias("area_name"),
        r["address"]["raw"].alias("address"),
        r["snippet"]["requirement"].alias("vac_requirements"))


INGEST_VACANCY_COLUMNS = ["fetch_id", "request_key", "page", "pos", "vac_outid", "vac_name", "vac_url",
                          "sal_from", "sal_to", "sal_currency", "sal_gross", "area_name", "address",
                          "vac_requirements"]


def ingest_vacancies(landed: DataFrame) -> DataFrame:
    return vacancy_records(landed).select(*INGEST_VACANCY_COLUMNS)


def employer_records(landed: DataFrame) -> DataFrame:
    """Typed employer records of the current responses, one per item."""
    return employer_fields(current_items(parse_pages(landed, EMPLOYER_ITEM)))


def employer_fields(items: DataFrame) -> DataFrame:
    """Map typed employer items (``rec``) to record columns."""
    r = F.col("rec")
    return items.select("fetch_id", "request_key", "page", F.col("pos").cast("int").alias("pos"),
                        "fetched_at", whole_number(r["id"]).alias("employer_outid"),
                        r["name"].alias("empl_name"), r["alternate_url"].alias("empl_url"))


def ingest_employers(landed: DataFrame) -> DataFrame:
    return employer_records(landed).select("fetch_id", "request_key", "page", "pos", "employer_outid",
                                           "empl_name", "empl_url")


def eligible_employers(employers: DataFrame, host: str = BOARD_HOST) -> DataFrame:
    """Employers whose page is on the board's host (case-sensitive substring)."""
    return employers.where(F.col("empl_url").contains(host))


def filter_employer_url(employers: DataFrame, host: str = BOARD_HOST) -> DataFrame:
    return eligible_employers(employers, host).select("employer_id", "employer_outid", "empl_name")


def attach_records(records: DataFrame, employers: DataFrame, host: str = BOARD_HOST) -> DataFrame:
    """Pair each record with every eligible employer whose outid equals its request key.

    A dominant employer makes one request key hot: where Spark doesn't broadcast
    the employers, adaptive execution splits that key's partition.
    """
    keys = eligible_employers(employers, host).select("employer_id", F.col("employer_outid").alias("_req_outid"))
    keyed = records.withColumn("_req_outid", whole_number(F.col("request_key")))
    return keyed.join(keys, "_req_outid").drop("_req_outid")


def attach_employer(landed: DataFrame, employers: DataFrame) -> DataFrame:
    return attach_records(vacancy_records(landed), employers).select("fetch_id", "pos", "employer_id", "vac_outid")


def filter_active(landed: DataFrame, flag: str = "archived") -> DataFrame:
    """Current items unless the flag member is the JSON value true."""
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField(flag, T.BooleanType())])
    items = current_items(parse_pages(landed, schema))
    archived = F.col("rec").getField(flag)
    return (items.where(~F.coalesce(archived == F.lit(True), F.lit(False)))
            .select("fetch_id", F.col("pos").cast("int").alias("pos"),
                    whole_number(F.col("rec")["id"]).alias("vac_outid")))


def load_summary(landed: DataFrame) -> DataFrame:
    """Per request: responses, unusable responses, pages landed and declared, records."""
    return summary_of(parse_pages(landed))


def summary_of(responses: DataFrame) -> DataFrame:
    """Per-request audit of parsed responses.

    Aggregates per page first, then per request, so a request with a very large
    number of pages is combined map-side rather than in one task.
    """
    newest = F.when(F.col("has_usable"), F.struct("current.fetched_at", "current.fetch_id"))
    return (page_stats(responses).groupBy("request_key").agg(
        F.sum("responses").cast("long").alias("responses"),
        F.sum("unusable").cast("long").alias("unusable"),
        F.count_if(F.col("has_usable")).cast("long").alias("pages_landed"),
        F.max_by(F.col("current.declared_pages"), newest).cast("int").alias("pages_declared"),
        F.coalesce(F.sum(F.when(F.col("has_usable"), F.col("current.item_count"))), F.lit(0))
        .cast("long").alias("records")))


# Declared page ranges are expanded in chunks of this many pages, so a request
# declaring a huge page count is spread over many tasks.
_PAGE_CHUNK = 4096


def pages_to_refetch(landed: DataFrame) -> DataFrame:
    """Request pages to fetch again: declared but never landed, or landed only as failures."""
    stats = page_stats(parse_pages(landed))
    newest = F.when(F.col("has_usable"), F.struct("current.fetched_at", "current.fetch_id"))
    per_request = stats.groupBy("request_key").agg(
        F.max_by(F.col("current.declared_pages"), newest).alias("declared"),
        F.bool_or(F.col("has_usable")).alias("any_usable"))
    declared = per_request.where(F.col("any_usable") & (F.coalesce(F.col("declared"), F.lit(0)) > 0))
    chunks = declared.select(
        "request_key", "declared",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("declared") - 1) / _PAGE_CHUNK).cast("int"))).alias("chunk"))
    wanted = (chunks.repartition("request_key", "chunk")
              .select("request_key", F.explode(F.sequence(
                  F.col("chunk") * _PAGE_CHUNK,
                  F.least(F.col("declared"), (F.col("chunk") + 1) * _PAGE_CHUNK) - 1)).alias("page")))
    landed_pages = stats.select(*PAGE_KEYS, "has_usable")
    missing = (wanted.join(landed_pages, PAGE_KEYS, "left")
               .where(~F.coalesce(F.col("has_usable"), F.lit(False)))
               .select(*PAGE_KEYS, F.when(F.col("has_usable").isNull(), F.lit("missing"))
                       .otherwise(F.lit("failed")).alias("reason")))
    never_usable = (stats.join(per_request.where(~F.col("any_usable")).select("request_key"), "request_key")
                    .select(*PAGE_KEYS, F.lit("failed").alias("reason")))
    return missing.unionByName(never_usable).select("request_key", F.col("page").cast("int").alias("page"),
                                                    "reason")


def approx_distinct_vacancy_ids(landed: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct whole-number item ids over every usable response.

    Copies and retries need no removal, since repeats do not change a distinct
    count. The sketch merges map-side, so only one small buffer per task is
    shuffled.
    With a relative standard deviation of 0.5%, the estimate stays within 2% of
    the exact count in well over 95% of runs.
    """
    items = usable_items(parse_pages(landed, _ITEM_ID))
    ids = whole_number(F.col("rec.id"))
    return items.agg(F.approx_count_distinct(ids, rsd).cast("double").alias("estimate"))
