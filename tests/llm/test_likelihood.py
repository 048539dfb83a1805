"""Document likelihoods: counts against a plain version, proper probabilities, and better than word frequency on unseen texts."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.builders import corpus, documents
from tillroll.llm.likelihood import UNSEEN, _symbols, count_words, score_documents
from tillroll.llm.log_bilinear import Trainer, log_probabilities, log_sums, untrained


def tenth():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))


def held_out(key):
    return key is not None and zlib.crc32(str(key).encode()) % 10 == 0


def tokens(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in re.findall(r"[^ \t-\r]+", text or "")] + [None]


def speech(n=400):
    """Made-up sentences in which each word says much about the next."""
    draw = random.Random(3)
    follows = {a: draw.sample(range(60), 3) for a in range(60)}
    rows = []
    for key in range(n):
        word, text = draw.randrange(60), []
        for _ in range(draw.randrange(5, 60)):
            text.append(f"w{word}")
            word = draw.choice(follows[word])
        rows.append((key, " ".join(text), None, None, 0))
    return rows


def test_counts_equal_a_plain_version(spark):
    rows = corpus() + [(900, None, None, None, 0), (901, "", None, None, 0), (None, "no id", None, None, 0), (2**60 + 1, "new" * 9, None, None, 0)] * 2
    df = documents(spark, rows).withColumn("held_out", F.lit("clash")).withColumn("tokens", F.lit(1))
    found = score_documents(df, tenth(), chunk_bytes=2000)
    assert [kind for _, kind in found.dtypes] == ["bigint", "boolean", "bigint", "bigint", "bigint", "double", "double"]
    counts = Counter(t for key, text, *_ in rows if not held_out(key) for t in tokens(text))
    total = sum(counts.values())
    want = []
    for key, text, *_ in rows:
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens(text))
        want.append((key, held_out(key), len(tokens(text)), sum(counts[t] > 0 for t in tokens(text)), total, round(base, 6)))
    got = [(*tuple(row)[:5], round(row["base_score"], 6)) for row in found.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_the_model_beats_word_frequency_on_texts_it_has_not_seen(spark):
    scored = score_documents(documents(spark, speech()), tenth()).where("held_out")
    total = scored.agg(F.sum("n_tokens").alias("n"), F.sum("base_score").alias("base"), F.sum("score").alias("score")).first()
    assert total["score"] - total["base"] > 0.1 * total["n"]


def test_probabilities_add_up_to_one(spark):
    draw = np.random.default_rng(1)
    shares = draw.dirichlet(np.ones(50))
    trainer = Trainer(untrained(shares), shares)
    trainer.learn(draw.integers(0, 50, (3000, 2)), draw.integers(0, 50, 3000))
    sums = log_sums(trainer.model)
    before = np.repeat([[3, 7], [0, 0]], 50, axis=0)
    each = np.exp(log_probabilities(trainer.model, sums, before, np.tile(np.arange(50), 2)))
    assert np.allclose(each.reshape(2, 50).sum(1), 1, atol=1e-4)
    # Within a symbol, the shares of its words and of one unseen word add up to one as well.
    words = [f"{i}x{i % 7}" for i in range(900) for _ in range(1 + i % 3)]
    counted = count_words(documents(spark, [(1, " ".join(words), None, None, 0)]), F.lit(False)).cache()
    symbols = _symbols(counted, 1)
    kinds, _, _ = symbols.read(pa.array([" ".join(words)], pa.large_string()))
    counts, parts = Counter(words), Counter()
    for word, kind in dict(zip(words, kinds)).items():
        parts[kind] += (counts[word] + UNSEEN) * 10 ** symbols.scales[kind]
    for kind, part in parts.items():
        assert math.isclose(part + (UNSEEN * 10 ** symbols.scales[kind] if kind > len(symbols.hashes) else 0), 1, rel_tol=1e-9)


def test_nothing_to_learn_from(spark):
    df = documents(spark)
    assert score_documents(df.limit(0), tenth()).count() == 0
    rows = score_documents(df, F.lit(True)).collect()
    assert len(rows) == df.count() and all(math.isfinite(row["score"]) and row["n_known"] == row["train_tokens"] == 0 for row in rows)
