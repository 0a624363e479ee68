"""Currency dictionaries: rate snapshots, their history and the refresh check.

A dictionary response is usable when its body parses as JSON and has a
top-level ``currency`` array. Within one response the last entry listing a code
gives its rate. The newest usable response (greatest ``fetched_at``, then
``fetch_id``) is the current snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql import types as T

from hirelake.schemas import CURRENCY_ENTRY
from hirelake.sources.landed import JSON_OPTIONS, with_document


def _envelope(element: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("currency", T.ArrayType(element))])


class MissingCurrencyError(RuntimeError):
    """A currency used by stored vacancies is absent from the new snapshot."""


def parse_dictionaries(dicts: DataFrame) -> DataFrame:
    """Usable responses with typed ``currency`` entries, copies included.

    Malformed JSON leaves no partial result; an entry that is not an object
    fails the typed array, so only then is the body parsed again with entries
    as raw JSON text and each entry parsed on its own.
    """
    typed = with_document(dicts, "_t", _envelope(CURRENCY_ENTRY)).withColumn(
        "body", F.when(F.col("_t.currency").isNull(), F.col("body")))
    parsed = with_document(typed, "_r", _envelope(T.StringType()))
    entries = F.coalesce(F.col("_t.currency"),
                         F.transform(F.col("_r.currency"), lambda x: F.from_json(x, CURRENCY_ENTRY, JSON_OPTIONS)))
    return (parsed.withColumn("currency", entries)
            .where(F.col("currency").isNotNull())
            .select("fetch_id", "fetched_at", "currency"))


def _rates_per_response(usable: DataFrame) -> DataFrame:
    entries = (usable.select("fetch_id", "fetched_at", F.posexplode("currency").alias("pos", "e"))
               .where(F.col("e.code").isNotNull()))
    last = F.max_by(F.struct(F.col("e.rate").alias("rate")), F.col("pos"))
    return (entries.groupBy("fetch_id", "fetched_at", F.col("e.code").alias("cur_code"))
            .agg(last.alias("_last"))
            .select("fetch_id", "fetched_at", "cur_code", F.col("_last.rate").alias("cur_rate")))


def exchange_rate_history(dicts: DataFrame) -> DataFrame:
    """Codes and their last listed rate for every usable dictionary response."""
    return _rates_per_response(parse_dictionaries(dicts).dropDuplicates(["fetch_id"]))


def newest_rates(responses: DataFrame) -> DataFrame:
    """Rate table of the newest of ``parse_dictionaries``: cur_code, cur_rate and its fetch_id."""
    newest = responses.agg(F.max_by(F.struct("fetch_id", "fetched_at", "currency"), F.struct("fetched_at", "fetch_id")).alias("m"))
    return _rates_per_response(newest.select("m.*")).select("cur_code", "cur_rate", "fetch_id")


def ingest_exchange_rates(dicts: DataFrame) -> DataFrame:
    """Rate table of the newest usable response."""
    return newest_rates(parse_dictionaries(dicts))


def missing_currencies(vacancies: DataFrame, new_rates: DataFrame) -> DataFrame:
    used = vacancies.where(F.col("sal_currency").isNotNull()).select("sal_currency").distinct()
    known = new_rates.select(F.col("cur_code").alias("sal_currency")).distinct()
    return used.join(known, "sal_currency", "left_anti")


def check_currencies_known(vacancies: DataFrame, new_rates: DataFrame) -> None:
    """Fail, naming the codes, when a currency in use is missing from the new rates."""
    missing = [r["sal_currency"] for r in
               missing_currencies(vacancies, new_rates).orderBy("sal_currency").collect()]
    if missing:
        raise MissingCurrencyError(
            "currencies used by stored vacancies are missing from the newest rate snapshot: "
            + ", ".join(missing))
