"""Streaming loads of landed page responses.

Responses arrive as Parquet files in a landing folder. The stream parses each body once and appends
what it holds to a folder of parsed responses; its progress and the commits of that folder are Structured
Streaming's own, so a stop loses and repeats nothing. When all that has landed is parsed, the tables are derived
from the parsed responses by the same steps as a batch load. So late responses never replace newer
ones, and the result equals a batch load. Rows that were published before keep their keys, and new
rows continue after the largest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.operators import ingest as I
from hirelake.operators import loads as L
from hirelake.operators.numbering import number_rows
from hirelake.published import publish, published_folders
from hirelake.schemas import EMPLOYER_ITEM, LANDED_PAGES, VACANCY_ITEM
from hirelake.session import materialize, releasing_copies
from hirelake.sources.landed import current_items, parse_pages


# Files that one micro-batch takes in. They are parsed side by side, so a batch needs at least as many as there are cores.
FILES_PER_TRIGGER = 1000


def parse_landed(spark: SparkSession, landing: str, schema: T.StructType, parse: Callable[[DataFrame], DataFrame],
                 parsed: str, progress: str, files_per_trigger: int) -> DataFrame:
    """Append ``parse`` of every new file in ``landing`` to the folder ``parsed``; return all that it holds.

    ``progress`` is the stream's checkpoint folder. ``parse`` must work row by row.
    """
    arriving = parse(spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing))
    arriving.writeStream.format("parquet").option("path", parsed).option("checkpointLocation", progress).trigger(
        availableNow=True).start().awaitTermination()
    try:
        return spark.read.schema(arriving.schema).parquet(parsed)
    except AnalysisException:  # nothing has landed yet
        return spark.createDataFrame([], arriving.schema)


def with_lasting_keys(spark: SparkSession, store_dir: str, table: str, rows: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Give each row in ``column`` the key that its ``keys`` have in the published table, or the next free one.

    ``rows`` has one row for each combination of ``keys``. Only these are matched and numbered; the rows are joined once.
    """
    folders = published_folders(spark, store_dir, table)
    order = [F.col(k).asc() for k in keys]
    wanted = rows.select(*keys)
    if not folders:
        return L.join_same(rows, number_rows(wanted, order, column=column), keys)
    published = spark.read.parquet(*folders)
    known = materialize(wanted.join(published.groupBy(*keys).agg(F.min(column).alias(column)), keys, "left"), "known-keys")
    top = published.agg(F.coalesce(F.max(column), F.lit(0))).scalar()
    fresh = number_rows(known.where(F.col(column).isNull()).drop(column), order, column=column)
    found = known.where(F.col(column).isNotNull()).unionByName(fresh.withColumn(column, F.col(column) + top))
    return L.join_same(rows, found, keys)


@releasing_copies
def stream_vacancy_pages(spark: SparkSession, landing: str, employers: DataFrame, rates: DataFrame, store_dir: str,
                         files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Take in every vacancy response that landed since the last run; return the loaded vacancies, as published."""
    responses = parse_landed(spark, landing, LANDED_PAGES, lambda rows: parse_pages(rows, VACANCY_ITEM),
                             f"{store_dir}/parsed/vacancy_pages", f"{store_dir}/progress/vacancy_pages", files_per_trigger)
    records = materialize(I.vacancy_fields(current_items(responses)), "crawl-records")
    loadable, quarantined = L.split_loadable(records, employers, rates)
    keyed = with_lasting_keys(spark, store_dir, "vacancies", loadable, L.PAIR, "vac_id")
    return publish(spark, store_dir, {"vacancies": L.vacancy_table(keyed), "vacancy_quarantine": quarantined,
                                      "load_summary": I.summary_of(responses)}, label="stream")["vacancies"]


@releasing_copies
def stream_employer_pages(spark: SparkSession, landing: str, store_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Take in every employer response that landed since the last run; return the loaded employers, as published."""
    responses = parse_landed(spark, landing, LANDED_PAGES, lambda rows: parse_pages(rows, EMPLOYER_ITEM),
                             f"{store_dir}/parsed/employer_pages", f"{store_dir}/progress/employer_pages", files_per_trigger)
    latest, quarantined = L.latest_employers(I.employer_fields(current_items(responses)))
    latest = materialize(latest, "latest-employers")
    keyed = with_lasting_keys(spark, store_dir, "employers", latest, ["employer_outid"], "employer_id")
    return publish(spark, store_dir, {
        "employers": keyed.select("employer_id", "employer_outid", "empl_name", "empl_url"),
        "employer_quarantine": quarantined}, label="stream")["employers"]
