"""Runnable jobs over a folder of stored tables, one per operator.

Each takes the session and the folder that holds ``documents.parquet``, ``labels.parquet``
and ``pages.parquet`` and returns the whole table's result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorspark.llm import (filter_audit, near_duplicates, personal_data, quality_rules, section_tokens, sequence_packing,
                             shard_balancing, source_mixing, token_archive, web_archives)
from tremorspark.llm.words import count_words
from tremorspark.session import run_dir

#: Names the folder with tokenizer files.
TOKENIZER_FOLDER = "TOKENIZER_DIR"


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ[TOKENIZER_FOLDER], "byte_bpe_50k.json")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files and report each from the files."""
    folder = run_dir(spark, "token-files")
    token_archive.write_archive(_documents(spark, data_dir), folder, _tokenizer())
    return token_archive.read_archive(spark, folder).withColumnRenamed("key", "doc_id")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document gives to a mix with set shares per source."""
    mixed = source_mixing.mix(_documents(spark, data_dir).select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole text."""
    return section_tokens.count_section_tokens(_documents(spark, data_dir), _tokenizer())


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    judged = quality_rules.apply_rules(_documents(spark, data_dir).select("doc_id", "text", "lang"), language="lang")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(_documents(spark, data_dir).select("doc_id", "text")).drop("text")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives and report each from the archives."""
    folder = run_dir(spark, "page-archive")
    web_archives.write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return web_archives.read_archive(spark, folder).select(
        F.col("key").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents in sequences of 4,096 words; equal texts never share one."""
    return sequence_packing.pack(_documents(spark, data_dir), count_words(F.col("text")), F.col("source"), F.xxhash64("text"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates.near_duplicate_components(_documents(spark, data_dir))


def balance_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of all documents with equal row counts, in which equal texts keep together."""
    text = F.coalesce("text", F.lit(""))
    light = _documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("link"))
    placed = shard_balancing.balanced_shards(light, F.array("link"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each step of every order of five text filters removes, per language."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return filter_audit.audit_orders(filter_audit.failed_sets(_documents(spark, data_dir), labels), "ABCDE").drop("filter")
