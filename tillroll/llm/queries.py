"""Corpus jobs over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    collocations,
    decontamination,
    infilling,
    likelihood,
    line_quality,
    main_text,
    mixing,
    repeated_passages,
    sharding,
    similar_documents,
    token_counts,
    web_archives,
)
from tillroll.llm.words import word_count

SHARDS = 8


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2, 1 in turn."""
    docs = _table(spark, data_dir, "documents")
    mixed = mixing.mix(docs, mixing.cycled_weights(docs), word_count(F.col("text")))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents in eight contiguous shards of near equal bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.sharded(docs, SHARDS, F.col("size")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules on each document."""
    return line_quality.judge(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document, those removed as repeated passages, and a digest of the rest."""
    cut = repeated_passages.remove_repeated(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "spans")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of each document: 85% of the four-word shingles in common."""
    groups = similar_documents.similar_groups(_table(spark, data_dir, "documents"), words=4, percent=85)
    return groups.select("doc_id", "n_shingles", F.col("component").alias("component_id"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word pieces of each document, by a vocabulary file in the folder that TOKENIZER_DIR names."""
    pieces = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return token_counts.count_tokens(spark, _table(spark, data_dir, "documents"), pieces)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record as read back from the web archives that hold the pages."""
    records = web_archives.packed_and_read(_table(spark, data_dir, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = main_text.extract_main_text(_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold a passage of a benchmark item, with the item and where its words stand."""
    return decontamination.find_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut to train filling in its middle, with digests of the result and of the text read back from it."""
    cut = infilling.fill_in_middle(_table(spark, data_dir, "documents"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(infilling.restored("output", "form"), 256).alias("restored_sha256")
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together more often than by chance."""
    return collocations.collocations(_table(spark, data_dir, "documents"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is, by a model trained on nine tenths of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    return likelihood.score_documents(_table(spark, data_dir, "documents"), held_out)
