"""Raw documents to a sharded training corpus, in five stages.

Each stage takes the documents its predecessor kept and returns documents; the
last adds each one's place in the shards. ``run`` writes every stage's result as
Parquet in the shared checkpoint folder and reads it for the next, so a lost executor
never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.llm.decontamination import without_leaks
from hirelake.llm.mixing import mix_documents
from hirelake.llm.near_duplicates import near_duplicates
from hirelake.llm.quality_rules import judge_documents
from hirelake.llm.sharding import shard_documents
from hirelake.session import materialize
from hirelake.sources.tables import table_path


def _named(docs: DataFrame) -> DataFrame:
    """Whole rows as one column, so that no name in them can clash, with what names a row."""
    return docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("digest"))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their boilerplate lines; ``n_chars`` follows the text.

    The first document with a common line keeps it, so of an article with many near copies one is left for the next stage.
    """
    kept = judge_documents(docs.select(F.struct("*").alias("row"), "doc_id", "source", "text"), spare_first=True).where("kept")
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.when(F.col("removed_percent") > 0, F.length("text").cast(
            docs.schema["n_chars"].dataType)).otherwise(F.col("row.n_chars")))
    return kept.select(row.alias("row")).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest number of each near-duplicate group; of repeated rows one."""
    dropped = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    turn = F.row_number().over(Window.partitionBy("doc_id", "digest").orderBy("doc_id"))
    return _named(docs).join(dropped, "doc_id", "left_anti").withColumn("turn", turn).where("turn = 1").select("row.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that every source reaches its target."""
    mixed = mix_documents(docs.select(F.struct("*").alias("row"), "doc_id", "source", "text")).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def place_in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their shard and slot."""
    return shard_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus made from the ``documents`` of ``data_dir``: their columns, shard and slot."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
