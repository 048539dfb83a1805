"""Prepare a corpus for training: clean, deduplicate, decontaminate, mix and shard the table of documents.

Each stage takes what the one before it has kept, and its result is written
before the next one starts, so a restart repeats no finished stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, line_quality, mixing, sharding, similar_documents
from tillroll.llm.scratch import stored
from tillroll.llm.words import word_count

SHARDS = 8


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that many documents of a source share, and documents that the rules reject."""
    kept = line_quality.cleaned(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document, that with the smallest id, of each group of near copies."""
    return similar_documents.representatives(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return decontamination.without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each source's documents as often as its weight in the mix asks for."""
    return mixing.mixed(docs, mixing.cycled_weights(docs), word_count(F.col("text")))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the shard of each document and its slot in it."""
    return sharding.sharded(docs, SHARDS, F.octet_length(F.coalesce("text", F.lit(""))) + 1)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("similar documents", drop_similar),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
