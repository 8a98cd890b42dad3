"""From raw documents to packed training sequences.

Five stages, each over all that the one before it kept: drop documents that fail the
quality rules, keep one document of each near-duplicate group, mask personal data, mix
sources to their target shares, and pack what is left into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorspark.llm import near_duplicates, personal_data, quality_rules, sequence_packing, source_mixing
from tremorspark.llm.words import count_words
from tremorspark.session import run_dir


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs, language="lang")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_duplicates.keep_one_of_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    masked = personal_data.find_personal_data(docs, mask=True).select(*docs.columns)
    return masked.withColumn("n_chars", F.char_length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; copies are rows of their own."""
    return source_mixing.repeat_copies(source_mixing.mix(docs), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places in sequences of 4,096 words; copies of a document never share one."""
    return sequence_packing.pack(docs, count_words(F.col("text")), F.col("source"), F.col("doc_id"))


STAGES = [
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, each written before the next reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
