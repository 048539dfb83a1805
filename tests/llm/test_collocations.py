"""Collocations against a plain count of every phrase, on rows made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tillroll.llm.collocations import collocations, frequent_phrases


def plain(rows, least, top, percent=100):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        candidates = [p for p in f if len(p) > 1 and f[p] >= least]
        longer = defaultdict(int)
        for p in candidates:
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i : i + size]] = max(longer[p[i : i + size]], f[p])
        rows = []
        for p in candidates:
            if longer[p] and 100 * longer[p] >= percent * f[p]:
                continue
            score, _, l, r = min((1000 * f[p] * sizes[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((" ".join(p), f[p], l, r, sizes[lang], score))
        rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        found += [(lang, rank, *row) for rank, row in enumerate(rows[:top], 1)]
    return sorted(found)


def texts():
    draw = random.Random(5)
    words = ["a", "B", "c", "dé", "E", "fg", " ", "g h", "x" * 50]
    gaps = [" ", "  ", "\t", ", ", ".", "\n", " ?! ", "\x0b", "\x0c"]
    def text(n):
        return "".join(draw.choice(words[: draw.choice((3, 9))]) + (draw.choice(gaps) if draw.random() < 0.3 else " ") for _ in range(n))
    long = text(3000)
    rows = [(draw.choice(["en", "de", None]), text(draw.choice((1, 4, 5, 40)))) for _ in range(150)]
    rows += [("en", long), ("en", long), ("en", "start " + long[900:]), ("fr", "same " * 5000), ("fr", "same"), ("", "no name " * 9)]
    return rows + [(None, None), ("en", ""), ("en", " . "), ("en", "...")]


@pytest.mark.parametrize(("least", "top", "percent"), [(2, 10**6, 100), (7, 15, 90)])
def test_equals_a_plain_count(spark, least, top, percent):
    rows = texts()
    docs = spark.createDataFrame([(i, *row, "clash", 1) for i, row in enumerate(rows)], "doc_id int, lang string, text string, phrase string, n int")
    got = sorted(tuple(row) for row in collocations(docs, least, top, percent, chunk_bytes=4000).collect())
    assert got == plain(rows, least, top, percent)
    assert all(kind == "bigint" for name, kind in collocations(docs.limit(0)).dtypes if name not in ("lang", "phrase"))


def test_no_text_has_no_phrases(spark):
    docs = spark.createDataFrame([("en", None), (None, "")], "lang string, text string")
    for rows in (docs, docs.limit(0)):
        assert collocations(rows).count() == 0
        assert frequent_phrases(rows, 1)[0].count() == 0
