"""Lines shared within a host against a plain count, and how many near copies are recognised; all rows are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from tests.llm.builders import documents, prose, words_of
from tillroll.llm.line_quality import LineRules, judge, near_copies, text_statistics


def test_verdict_equals_a_plain_count(spark):
    draw = random.Random(11)
    pool = [prose(2000 + i, draw.randint(2, 25)) for i in range(30)]
    rows = []
    for i in range(240):
        shared = draw.choices(pool, weights=range(1, 31), k=draw.randint(0, 8))
        lines = shared + [prose(5000 + 20 * i + j, 15) for j in range(draw.randint(3, 6))]
        draw.shuffle(lines)
        rows.append((i, "\n".join(lines), "en", draw.choice(["a", "a", "b", None]), 0))
    rules = LineRules(min_documents=8, host_share=0.1, max_lost_percent=40)

    holders, hosts = defaultdict(set), Counter()
    for i, text, _, host, _ in rows:
        hosts[host] += 1
        for line in text.split("\n"):
            holders[host, line].add(i)
    wanted = {}
    for i, text, _, host, _ in rows:
        lost = sum(
            len(words_of(line)) for line in text.split("\n")
            if len(holders[host, line]) > max(rules.min_documents, rules.host_share * hosts[host])
        )
        wanted[i] = 100 * lost <= 40 * len(words_of(text))

    got = {r["doc_id"]: r["kept"] for r in judge(documents(spark, rows), rules).where("not base_failed").collect()}
    assert got == {i: wanted[i] for i in got} and len(got) > 200
    assert 20 < list(got.values()).count(False) < 200


def test_most_near_copies_are_recognised(spark):
    draw = random.Random(12)
    texts = []
    for group in range(150):
        words = prose(9000 + group, draw.choice((60, 150, 600))).split()
        for _ in range(draw.choice((2, 2, 3, 8))):
            copy = list(words)
            for _ in range(draw.randint(0, len(words) // 30)):
                copy[draw.randrange(len(copy))] = f"edit{draw.random()}"
            texts.append((group, copy))
    rows = [(i, " ".join(words), "en", "host", 0) for i, (_, words) in enumerate(texts)]
    measured = text_statistics(documents(spark, rows), "doc_id", "text", "source")
    found = near_copies(measured.select(F.col("doc_id").alias("node"), "host", "sample"))
    component = {r["node"]: r["component"] for r in found.collect()}

    windows = [set(zip(words, words[1:], words[2:])) for _, words in texts]
    close = [(a, b) for a, b in combinations(range(len(texts)), 2)
             if texts[a][0] == texts[b][0] and len(windows[a] & windows[b]) >= 0.85 * len(windows[a] | windows[b])]
    met = sum(component.get(a, -1) == component.get(b, -2) for a, b in close)
    assert len(close) > 300 and met >= 0.9 * len(close)
    assert all(texts[node][0] == texts[first][0] for node, first in component.items())
