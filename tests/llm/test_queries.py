"""The corpus jobs over a data folder: one row per document or page, with the promised columns."""

from __future__ import annotations

import pytest

from tillroll.llm import queries

DOCUMENTS = {
    queries.source_mix: "doc_id bigint size bigint source_size bigint target double taken bigint source string copies bigint",
    queries.document_shards: "doc_id bigint size bigint text_crc32 bigint law string shard int slot bigint grown_shard int",
    queries.document_quality: "doc_id bigint n_words bigint word_chars bigint n_symbols bigint n_dup_lines bigint n_repeat_words bigint base_failed boolean kept boolean",
    queries.repeated_passages_removed: "doc_id bigint n_words bigint n_removed bigint kept_sha256 string spans array<struct<start:int,end:int>>",
    queries.similar_document_groups: "doc_id bigint n_shingles bigint component_id bigint",
    queries.infilled_documents: "doc_id bigint n bigint form string prefix_chars bigint middle_chars bigint output_sha256 string restored_sha256 string",
    queries.document_likelihood: "doc_id bigint held_out boolean n_tokens bigint n_known bigint train_tokens bigint base_score double score double",
}


@pytest.mark.parametrize("job", DOCUMENTS, ids=lambda job: job.__name__)
def test_every_document_has_its_row(spark, small_dir, job):
    found = job(spark, small_dir)
    assert " ".join(word for column in found.dtypes for word in column) == DOCUMENTS[job]
    ids = sorted(row["doc_id"] for row in found.select("doc_id").collect())
    assert ids == sorted(row["doc_id"] for row in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id").collect())


def test_phrases_are_ranked_by_language(spark, small_dir):
    found = queries.phrase_collocations(spark, small_dir)
    assert found.dtypes == [(name, "string" if name in ("lang", "phrase") else "bigint") for name in ("lang", "rank", "phrase", "a", "l", "r", "n", "score")]
    ranks = {}
    for row in found.collect():
        ranks.setdefault(row["lang"], []).append(row["rank"])
    assert all(sorted(each) == list(range(1, len(each) + 1)) for each in ranks.values())
