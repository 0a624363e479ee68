"""Session settings and lineage cuts.

The library never creates a session for the caller; ``build_session`` is a
convenience for command-line use and tests. ``materialize`` cuts lineage by
writing a Parquet table under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so later stages read a stable copy that survives the
loss of executors.
"""

from __future__ import annotations

import functools
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings this library relies on: adaptive execution re-plans joins from runtime
# sizes, splits skewed partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "hirelake") -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def warehouse_dir(spark: SparkSession) -> str:
    """Spark's table location (``spark.sql.warehouse.dir``), shared by the cluster for managed tables."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for lineage cuts.

    Taken from ``spark.checkpoint.dir`` (or a directory already registered with
    the SparkContext). When neither is set, a folder inside Spark's table
    location is used, since every executor already reaches that for managed
    tables; there is no fallback to a machine-local temporary folder.
    """
    directory = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    if not directory and context is not None:
        directory = context.getCheckpointDir()
    if not directory:
        directory = f"{warehouse_dir(spark)}/_hirelake_checkpoints"
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(directory)
    return directory.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    return f"{checkpoint_dir(spark)}/hirelake-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in the checkpoint folder and read it back.

    Used where a result feeds two consumers that must see identical rows (for
    example per-partition counts and the rows they number). Reading the copy is
    columnar, so a consumer that needs one column reads one column.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    scopes = getattr(_open_scopes, "stack", None)
    if scopes:
        scopes[-1].append(path)
    return spark.read.schema(df.schema).parquet(path)


_open_scopes = threading.local()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove, on leaving the block, the copies ``materialize`` wrote inside it.

    For jobs whose result is read from somewhere else (a published version of
    the store), so that nothing returned still reads the copies and the shared
    checkpoint folder does not grow with every run. Scopes are per thread.
    """
    made: list[str] = []
    stack = getattr(_open_scopes, "stack", None)
    if stack is None:
        stack = _open_scopes.stack = []
    stack.append(made)
    try:
        yield
    finally:
        stack.pop()
        remove_paths(spark, made)


def releasing_copies(job):
    """Run a job taking ``(spark, ...)`` inside ``scratch_scope``; its result must not read the copies."""
    @functools.wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)
    return run


def remove_paths(spark: SparkSession, paths: list[str]) -> None:
    """Delete folders this run wrote, through Hadoop's FileSystem of each path.

    That works on whatever file system the cluster's checkpoint folder lives
    on. A session without a JVM gateway (Spark Connect) keeps the folders.
    """
    if not paths:
        return
    try:
        context = spark.sparkContext
        jvm, conf = context._jvm, context._jsc.hadoopConfiguration()
    except Exception:
        return
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        path.getFileSystem(conf).delete(path, True)


def shuffle_partitions(spark: SparkSession) -> int:
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200
