"""Jobs over a data folder: each applies one corpus operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import (
    decontamination,
    language_id,
    mixing,
    near_duplicates,
    page_text,
    quality_classifier,
    quality_rules,
    repeated_text,
    sharding,
    warc,
)
from hirelake.session import scratch_path
from hirelake.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def remove_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when strings of 100 bytes that occurred earlier are removed, and a digest of the rest."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    cut = repeated_text.without_repeats(docs).select(
        "doc", "digest", "n_removed", "n_spans", F.sha2("kept", 256).alias("cut_sha256"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    whole = docs.select("doc_id", *repeated_text.document_key(), F.octet_length(text).cast("long").alias("n_bytes"),
                        F.sha2(text, 256).alias("whole_sha256"))
    return whole.join(cut, ["doc", "digest"], "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("cut_sha256", "whole_sha256").alias("kept_sha256"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    return quality_rules.judge_documents(_table(spark, data_dir, "documents"))


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard and slot; the shards' document counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    narrow = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shard_documents(narrow).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix that gives every source its target."""
    narrow = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_documents(narrow).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``; the smallest doc_id of each group is kept."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def find_leaked_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items they leak."""
    return decontamination.leaked_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, from profiles learned on three quarters of the labelled documents."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    profiles = language_id.learn_profiles(docs.where(~held_out))
    return language_id.identify_languages(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    return page_text.main_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, from a classifier trained on the labelled documents."""
    docs = _table(spark, data_dir, "documents")
    return quality_classifier.score_documents(docs, quality_classifier.train(docs, _table(spark, data_dir, "labels")))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the web archives written from ``pages`` hold for each page, read back from them."""
    path = scratch_path(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path, payloads=False).where("record_type IS NOT NULL").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
