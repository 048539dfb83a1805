"""Key totals over a whole table, however its chunks exchange them."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.llm.builders import corpus, documents, words_of
from tillroll.llm.occurrences import Keyed, with_occurrences
from tillroll.llm.words import word_hashes


@pytest.mark.parametrize("most", [3, 10**9])
@pytest.mark.parametrize("widest", [4096, 4])
def test_totals_equal_a_plain_count(spark, most, widest):
    # Many partitions, as on large inputs: chunks and their answers must be sent to the same one.
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    rows = [row for row in corpus() if row[0] != 31]
    df = documents(spark, rows)

    def keys(frame: pd.DataFrame) -> Keyed:
        hashes, lengths = word_hashes(frame["text"])
        asks = np.repeat((frame["doc_id"] % 2 == 0).to_numpy(), lengths)  # words of odd documents do not count
        return Keyed(hashes, lengths, asks.astype(float), len(frame))

    def use(frame, counted):
        assert counted.more in (None, len(frame))
        return pd.DataFrame({"doc_id": frame["doc_id"], "totals": [t.astype(np.int64) for _, t in counted.each()]})

    got = with_occurrences(df, "text", keys, use, "doc_id bigint, totals array<bigint>", chunk_bytes=1500, most=most, widest=widest)
    totals = Counter(word for key, text, *_ in rows if key % 2 == 0 for word in words_of(text))
    rows_found = got.collect()
    spark.conf.set(setting, before)
    assert {r["doc_id"]: r["totals"] for r in rows_found} == {
        key: [min(most, totals[word]) for word in words_of(text)] for key, text, *_ in rows
    }


@pytest.mark.parametrize("widest", [4096, 4])
def test_one_chunk_is_chosen_for_each_key(spark, widest):
    df = documents(spark)

    def keys(frame: pd.DataFrame) -> Keyed:
        return Keyed(*word_hashes(frame["text"]))

    def use(frame, counted):
        chosen = np.unique(counted.hashes[counted.totals > 0])
        return pd.DataFrame({"key": chosen.astype(np.int64)})

    chosen = with_occurrences(df, "text", keys, use, "key bigint", chunk_bytes=1500, widest=widest, choose=True).collect()
    every = {word for _, text, *_ in corpus() for word in words_of(text)}
    assert len(chosen) == len({row["key"] for row in chosen}) == len(every)
