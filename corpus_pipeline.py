"""Prepare a document table for training: filter, deduplicate, decontaminate, sanitise, encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm import bpe, decontamination, near_duplicates, personal_data, quality_rules
from souk.llm.components import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain items of the benchmark."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def blank_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data, and words that reveal it, in every text."""
    return personal_data.blank_out(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every text."""
    return bpe.encode_texts(docs, bpe.vocabulary())


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", blank_personal_data),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of the documents that pass every stage.

    Each stage's result is stored in the cluster's shared folder, where the next one reads it.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
