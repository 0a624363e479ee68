"""The tables that load jobs publish, several at a time.

A job writes its tables as ordinary Parquet into a new folder of the store, checks them there,
and then writes one small file that says where every table is now. Readers follow the newest of these
files, so they see all tables of a job or none, and the version before stays readable. A job returns
exactly the tables that it wrote. One job at a time may publish to a store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.schemas import TABLE_SCHEMAS
from hirelake.session import scratch_path
from hirelake.sources.tables import read_table

_VERSION = "version long, tables map<string, array<string>>"


def _current(spark: SparkSession, store_dir: str) -> tuple[int, dict[str, list[str]]]:
    """Number of the newest version and the folders of each table in it."""
    try:
        newest = spark.read.schema(_VERSION).json(f"{store_dir}/versions/*").agg(
            F.max("version"), F.max_by("tables", "version")).first()
    except AnalysisException:  # nothing was published yet
        return 0, {}
    return newest[0] or 0, dict(newest[1] or {})


def published_folders(spark: SparkSession, store_dir: str | None, table: str) -> list[str]:
    """Where the current version of ``table`` is; empty if the store has none."""
    return _current(spark, store_dir)[1].get(table, []) if store_dir else []


def current_tables(spark: SparkSession, data_dir: str, store_dir: str | None, *names: str) -> list[DataFrame]:
    """Tables as last published to ``store_dir``; those it lacks, or all without a store, from ``data_dir``."""
    found = _current(spark, store_dir)[1] if store_dir else {}
    return [spark.read.schema(TABLE_SCHEMAS[n]).parquet(*found[n]) if n in found else read_table(spark, data_dir, n)
            for n in names]


def publish(spark: SparkSession, store_dir: str | None, frames: Mapping[str, DataFrame],
            check: Callable[[dict[str, DataFrame]], None] | None = None, label: str = "load",
            behind: Mapping[str, list[str]] | None = None,
            unchanged: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Write ``frames`` as the new version of their tables; return them as written.

    ``check`` gets the written tables and may raise, which leaves the version before in place. ``behind``
    names folders that a table keeps in front of the new rows; ``unchanged`` has rows that it keeps from the version before,
    which are written beside the new ones and not checked again. Without a store the tables go to a folder
    of their own under the shared checkpoint folder, where no other job looks for them.
    """
    folder = f"{store_dir}/data/{label}-{uuid.uuid4().hex}" if store_dir else scratch_path(spark, label)
    kept = {name: f"{folder}/{name}-unchanged" for name in unchanged or {}}
    for name, path in kept.items():
        unchanged[name].write.mode("errorifexists").parquet(path)
    for name, frame in frames.items():
        frame.write.mode("errorifexists").parquet(f"{folder}/{name}")
    read = lambda name, paths: spark.read.schema(frames[name].schema).parquet(*paths)
    if check is not None:
        check({name: read(name, [f"{folder}/{name}"]) for name in frames})
    paths = {name: [*(behind or {}).get(name, []), *([kept[name]] if name in kept else []), f"{folder}/{name}"] for name in frames}
    if store_dir:
        last, tables = _current(spark, store_dir)
        spark.createDataFrame([(last + 1, tables | paths)], _VERSION).coalesce(1).write.mode("errorifexists").json(
            f"{store_dir}/versions/{last + 1:010d}")
    return {name: read(name, paths[name]) for name in frames}
