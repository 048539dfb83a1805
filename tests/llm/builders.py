"""Small made-up corpora with odd rows: copies, near copies, nulls, blanks and one long text."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
_rng = random.Random(7)
VOCABULARY = ["".join(_rng.choices("abcdefgäé", k=_rng.randint(2, 7))) for _ in range(400)]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choices(VOCABULARY, k=words))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def corpus() -> list[tuple]:
    """(doc_id, text, lang, source, n_chars) rows; doc 1 has copies, doc 2 near copies, 3 to 5 share a passage."""
    passage = prose(900, 60)
    texts = {i: prose(i, 80 + i) for i in range(1, 12)}
    texts |= {20: texts[1], 21: texts[1], 22: texts[2] + " more", 23: "new " + texts[2]}
    for i in (3, 4, 5):
        texts[i] = f"{texts[i]}\n{passage}\t{prose(i + 50, 9)}"
    texts |= {30: None, 31: "", 32: " \n\t ", 33: "one", 34: "One", 35: "a b c", 36: prose(36, 6000), 37: "x " * 90}
    sources = ["a", "b", None, "é"]
    return [(i, text, "en", sources[i % 4], len(text or "")) for i, text in texts.items()]


def documents(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(corpus() if rows is None else rows, DOCS)
