"""Streaming refresh of the rate table from currency dictionary responses.

The stream appends each response's parsed entries to a folder. The rate table then comes from the newest usable
response by fetch time, so late or repeated responses never replace a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators.rates import newest_rates, parse_dictionaries
from hirelake.published import publish
from hirelake.schemas import CURRENCY_DICTS
from hirelake.streaming.pages import FILES_PER_TRIGGER, parse_landed


def stream_exchange_rates(spark: SparkSession, landing: str, store_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Take in every dictionary response that landed since the last run; return the current rate table, as published."""
    responses = parse_landed(spark, landing, CURRENCY_DICTS, parse_dictionaries, f"{store_dir}/parsed/currency_dicts",
                             f"{store_dir}/progress/currency_dicts", files_per_trigger)
    return publish(spark, store_dir, {"exchange_rate": newest_rates(responses)}, label="stream")["exchange_rate"]
