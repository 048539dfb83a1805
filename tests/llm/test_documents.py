"""Document operators on a small made-up corpus against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.builders import DOCS, corpus, documents, prose, words_of
from tillroll.llm.decontamination import find_items, without_items
from tillroll.llm.line_quality import LineRules, cleaned, judge
from tillroll.llm.mixing import cycled_weights, mix, mixed
from tillroll.llm.repeated_passages import remove_repeated
from tillroll.llm.sharding import sharded
from tillroll.llm.similar_documents import representatives, similar_groups
from tillroll.llm.words import word_count

def size():
    return word_count(F.col("text"))


def test_repeated_passages_go_everywhere(spark):
    rows = corpus()
    windows = Counter(tuple(w[k : k + 35]) for w in (words_of(r[1]) for r in rows) for k in range(len(w) - 34))
    expected = {}
    for i, text, *_ in rows:
        words = words_of(text)
        gone = {k + j for k in range(len(words) - 34) if windows[tuple(words[k : k + 35])] > 1 for j in range(35)}
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in remove_repeated(documents(spark)).collect()}
    assert got == expected
    small = remove_repeated(documents(spark), chunk_bytes=3000).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in small} == expected
    assert expected[1][1] == 81 and expected[3][1] == 60 and expected[37][1] == 90
    assert remove_repeated(documents(spark, [])).count() == 0


def similar_by_hand(rows, words, percent):
    sets = {}
    for i, text, *_ in rows:
        found = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_similar_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    rows, text = corpus(), words_of(prose(77, 120))
    for i in range(40, 70):  # a chain of edits: neighbours are similar, the ends are not
        text[rng.randrange(len(text))] = f"edit{i}"
        rows.append((i, " ".join(text), "en", "a", 0))
    got = {r["doc_id"]: (r["n_shingles"], r["component"]) for r in similar_groups(documents(spark, rows), 4, 85).collect()}
    assert got == similar_by_hand(rows, 4, 85)
    assert got[69][1] == 40 and got[34][1] == 33 and got[31][1] == 31


def test_one_document_of_a_group_stays(spark):
    rows = [*corpus(), corpus()[0], (None, "no id", None, None, None), (None, "no id", None, None, None)]
    kept = Counter(r["doc_id"] for r in representatives(documents(spark, rows)).collect())
    groups = similar_by_hand(corpus(), 5, 80)
    assert kept == Counter([i for i, (_, group) in groups.items() if i == group] + [None, None])
    assert representatives(documents(spark, [])).count() == 0


def test_benchmark_passages_are_found_also_when_edited(spark):
    items = {1: prose(501, 30), 2: prose(502, 15), 3: "too short", 4: None, 5: prose(505, 40), 6: prose(502, 15)}
    edited = [w if k % 6 else "changed" for k, w in enumerate(items[5].split())]
    shuffled = " ".join(sorted(items[1].split()))
    docs = [
        (10, f"{prose(1, 50)} {items[1].upper()}, {prose(2, 50)}"), (11, f"{prose(3, 20)}\n{items[2]}"), (12, " ".join(edited)),
        (13, prose(4, 900)), (14, "too short"), (15, None), (16, ""), (17, shuffled), (None, items[1]),
        (18, f"{prose(5, 5)} {' '.join(edited[3:])} end"),
    ]
    rows = documents(spark, [(i, t, "en", "a", 0) for i, t in docs])
    table = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]): r for r in find_items(rows, table).collect()}
    assert set(got) == {(10, 1), (11, 2), (11, 6), (12, 5), (18, 5), (None, 1)}
    assert got[10, 1]["similarity"] == 1 and (got[10, 1]["start"], got[10, 1]["end"]) == (50, 80)
    assert 0.5 <= got[12, 5]["similarity"] < 0.8
    assert sorted(r["doc_id"] for r in without_items(rows, table).collect()) == [13, 14, 15, 16, 17]
    assert without_items(rows, table.limit(0)).count() == len(docs)
    assert find_items(rows.limit(0), table).count() == 0


def test_a_quarter_of_the_words_may_be_changed(spark):
    items = {i: prose(800 + i, 40) for i in range(20)}
    edited = {i: " ".join(w if k % 4 else "changed" for k, w in enumerate(text.split())) for i, text in items.items()}
    # Documents of the same few hundred words, and one that shares only six words with a short item.
    clean = [(i, prose(i, 700), "en", "a", 0) for i in range(100, 200)]
    items[20] = prose(820, 12)
    clean.append((200, f"{prose(1, 30)} {' '.join(items[20].split()[:6])} {prose(2, 30)}", "en", "a", 0))
    rows = [(i, f"{prose(i, 60)} {text} {prose(i + 50, 60)}", "en", "a", 0) for i, text in edited.items()]
    table = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    assert {(r["doc_id"], r["item_id"]) for r in find_items(documents(spark, rows + clean), table).collect()} == {(i, i) for i in edited}


def test_excerpts_of_long_items_are_found(spark):
    item = prose(650, 300).split()
    parts = {1: item[100:210], 2: item[:30], 3: item[270:], 4: item[50:65]}
    rows = [(i, f"{prose(i, 400)} {' '.join(part)} {prose(i + 9, 90)}", "en", "a", 0) for i, part in parts.items()]
    rows += [(i, prose(i, 900), "en", "a", 0) for i in range(20, 60)]
    table = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    got = {r["doc_id"]: (r["start"], r["end"]) for r in find_items(documents(spark, rows), table).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1][0] <= 400 and got[1][1] >= 510


def test_a_passage_in_every_document_is_found(spark):
    item = prose(601, 12)
    rows = documents(spark, [(i, f"{prose(i, 20)} {item}", "en", "a", 0) for i in range(30)])
    table = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    assert find_items(rows, table).count() == 30


def test_short_items_and_scripts_without_spaces(spark):
    items = {1: "Which river is the longest?", 2: "水在多少度時結冰呢?", 3: "one two three four", 4: "น้ำเดือดที่กี่องศา"}
    docs = {
        1: f"{prose(1, 30)} which river IS the longest {prose(2, 9)}", 2: "問題:水在多少度時結冰呢?答案是零度", 3: "one two three four",
        4: f"{prose(3, 30)} which river is by far the longest", 5: "水在什麼時候結冰", 6: f"x{items[4]}y",
    }
    table = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    rows = documents(spark, [(i, text, "en", "a", 0) for i, text in docs.items()] + [(i, prose(i, 40), "en", "a", 0) for i in range(50, 90)])
    assert {(r["doc_id"], r["item_id"]) for r in find_items(rows, table).collect()} == {(1, 1), (2, 2), (6, 4)}


def test_a_long_text_of_an_items_repeated_words_fits_in_memory():
    import tracemalloc

    import numpy as np
    import pandas as pd

    from tillroll.llm.decontamination import SEED, _lines, index_items, plain_words
    from tillroll.llm.words import inside, sequence_hashes

    items = index_items(pd.Series([1, 2]), pd.Series(["0 " * 100, "0 1 " * 50]))
    for text in ("0 " * 300_000, "0 1 " * 150_000):
        words, counts = plain_words(pd.Series([text]))
        places, seeds = items.find(sequence_hashes(words, SEED)[inside(counts, SEED)])
        tracemalloc.start()
        lines = _lines(items, np.full(len(items.seeds), 1.0), places, seeds, np.zeros(len(places), np.int64))
        assert len(lines) == 1 and tracemalloc.get_traced_memory()[1] < 600 << 20
        tracemalloc.stop()


def test_passages_equal_a_plain_alignment(spark):
    import random

    draw = random.Random(4)
    items = {i: prose(900 + i, 20).split() for i in range(6)}
    rows = []
    for key in range(60):
        words = list(items[key % 6])
        for _ in range(draw.randrange(9)):
            at = draw.randrange(len(words))
            words[at : at + draw.choice((0, 1))] = draw.choice(([], ["changed"]))
        rows.append((key, f"{prose(key, 30)} {' '.join(words)} {prose(key + 60, 30)}", "en", "a", 0))

    def score(item, text):
        """Smith-Waterman, cell by cell."""
        before, best = [0] * (len(text) + 1), 0
        for a in item:
            row = [0]
            for j, b in enumerate(text):
                row.append(max(0, before[j] + (1 if a == b else -1), before[j + 1] - 1, row[j] - 1))
            before, best = row, max(best, *row)
        return best / len(item)

    table = spark.createDataFrame([(i, " ".join(words)) for i, words in items.items()], "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]): r["similarity"] for r in find_items(documents(spark, rows), table).collect()}
    scores = {(key, i): score(words, text.split()) for key, text, *_ in rows for i, words in items.items()}
    assert all(abs(scores[pair] - found) < 1e-9 for pair, found in got.items())
    wanted = {pair for pair, value in scores.items() if value >= 0.4}
    assert set(got) <= wanted and len(got) >= 0.9 * len(wanted)


def test_quality_rules(spark):
    menu = "Home | About us | Contact"
    rows = [(i, f"{prose(i, 60)}\n  home |  ABOUT us | contact \n{prose(i + 99, 9)}", "en", "host", 0) for i in range(100, 130)]
    rows += [(140, f"{menu}\n" * 40, "en", "host", 0), (141, f"{menu}\n{prose(7, 70)}", "en", "other", 0)]
    rows += [(142, f"{menu}\n{prose(42, 1)}\n" + "\n".join([menu] * 2 + [prose(8, 60)]), "en", "host", 0)]
    rows += [*corpus(), rows[0]]
    got = defaultdict(list)
    for r in judge(documents(spark, rows)).collect():
        got[r["doc_id"]].append(r)
    assert len(got[100]) == 2 and sum(map(len, got.values())) == len(rows)
    for i, text, *_ in rows:
        words = words_of(text)
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        r = got[i][0]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)
        )
        assert r["base_failed"] == (len(words) < 50 or 100 * len(again) > 50 * len(words))
        assert r["kept"] == (not r["base_failed"])
    texts = {r["doc_id"]: r["text"] for r in cleaned(documents(spark, rows)).collect()}
    assert texts[103] == f"{prose(103, 60)}\n{prose(202, 9)}"
    assert texts[141] == rows[31][1]  # the same line on a host where it is rare
    assert not {30, 31, 33, 37, 140} & set(texts)
    strict = judge(documents(spark, rows), LineRules(max_lost_percent=5)).where("not base_failed and not kept")
    assert {r["doc_id"] for r in strict.collect()} >= {100, 129}
    assert cleaned(documents(spark, [])).count() == 0


def test_near_copies_hold_their_lines_once(spark):
    rng = random.Random(5)
    lines = [prose(1000 + i, 12) for i in range(30)]
    notice = "\n".join(prose(1100 + i, 20) for i in range(10))
    rows = []
    for i in range(200):  # one text with other words changed in each copy
        copy = [line.split() for line in lines]
        for _ in range(6):
            rng.choice(copy)[rng.randrange(12)] = f"edit{i}"
        rows.append((i, "\n".join(map(" ".join, copy)), "en", "host", 0))
    # Pages of their own that are two thirds template.
    rows += [(i, f"{notice}\n{prose(i, 100)}", "en", "host", 0) for i in range(300, 400)]
    got = {r["doc_id"]: r["kept"] for r in judge(documents(spark, rows)).collect()}
    assert all(got[i] for i in range(200))
    assert not any(got[i] for i in range(300, 400))


def test_long_notices_are_removed_too(spark):
    notice = prose(1200, 30)
    rows = [(i, f"{prose(i, 70)}\n{notice}", "en", "host", 0) for i in range(30)]
    assert {r["doc_id"]: r["text"] for r in cleaned(documents(spark, rows)).collect()} == {i: prose(i, 70) for i in range(30)}


def test_every_occurrence_of_a_frequent_line_is_lost(spark):
    menu, notice = prose(1300, 20), prose(1301, 20)
    rows = [(i, f"{menu}\n{prose(i, 70)}\n{notice}", "en", "host", 0) for i in range(30)]
    rows += [(40, f"{menu}\n{prose(40, 42)}\n{notice}\n{menu}", "en", "host", 0)] * 2
    rows += [(41, f"{menu}\n{prose(41, 62)}\n{notice}", "en", "host", 0)] * 2
    got = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in judge(documents(spark, rows)).collect()}
    assert got == {i: (False, i != 40) for i in [*range(30), 40, 41]}


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), "en", ["a", "b", "c", None][min(3, i % 16)], 0) for i in range(3000)]
    docs = documents(spark, rows)
    got = mix(docs, cycled_weights(docs), size()).collect()
    sizes, target, taken = Counter(), {}, Counter()
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 3
    everything = sum(sizes.values())
    # Sources a and b are full at three times their size; the others share the rest by their weights 1 and 5.
    assert [target[s] for s in "ab"] == [3 * sizes[s] for s in "ab"] == [taken[s] for s in "ab"]
    rest = everything - target["a"] - target["b"]
    assert abs(target["c"] - rest / 6) < 1e-6 * everything and abs(target[None] - rest * 5 / 6) < 1e-6 * everything
    assert all(abs(taken[s] - target[s]) <= 7 for s in target)
    copies = Counter(r["doc_id"] for r in mixed(docs, cycled_weights(docs), size()).collect())
    assert copies == Counter({r["doc_id"]: r["copies"] for r in got if r["copies"]})
    assert mix(docs.limit(0), cycled_weights(docs.limit(0)), size()).count() == 0


def test_shards_are_contiguous_and_even(spark):
    rows = [*corpus(), *corpus()[:3], (None, "no id", None, None, None)]
    docs = documents(spark, rows).withColumn("_size", F.lit(1)).withColumn("slot", F.lit("old"))
    got = sharded(docs, 3, F.octet_length(F.coalesce("text", F.lit(""))) + 1).collect()
    assert Counter(r["text"] for r in got) == Counter(r[1] for r in rows)
    shards = defaultdict(list)
    for r in sorted(got, key=lambda r: (r["shard"], r["slot"])):
        shards[r["shard"]].append(r)
    order = [-1 if r["doc_id"] is None else r["doc_id"] for s in sorted(shards) for r in shards[s]]
    assert order == sorted(order)
    assert all([r["slot"] for r in shard] == list(range(len(shard))) for shard in shards.values())
    many = documents(spark, [(i, "x" * (i % 50), "en", "a", 0) for i in range(2000)])
    sums = sharded(many, 8, F.length("text") + 1).groupBy("shard").agg(F.sum(F.length("text") + 1)).collect()
    assert len(sums) == 8 and max(s[1] for s in sums) - min(s[1] for s in sums) <= 100
    assert sharded(docs.limit(0), 3, F.lit(1)).count() == 0


def test_pipeline(spark, scratch):
    item = prose(701, 20)
    # Extra columns with the names that the stages use for themselves.
    extra = {c: F.lit(i) for i, c in enumerate(("_doc", "_id", "key", "copies", "frequent", "_key", "component"))}
    rows = [(i, prose(i, 70 + i % 9), "en", "abc"[i % 3], 0) for i in range(100, 400)]
    rows += [(500, f"{prose(500, 60)} {item}", "en", "a", 0), (501, rows[0][1], "en", "b", 0), (502, "short", "en", "a", 0)]
    for name, table in (("full", rows), ("odd", [*corpus(), (None, None, None, None, None)]), ("empty", [])):
        folder = f"{scratch}/{name}"
        documents(spark, table).withColumns(extra).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
        result = corpus_pipeline.run(spark, folder)
        assert result.columns == [*spark.createDataFrame([], DOCS).columns, *extra, "shard", "slot"]
        kept = result.collect()
        assert all(r["n_chars"] == len(r["text"]) for r in kept)
        found = {r["doc_id"] for r in kept}
        assert found <= {r[0] for r in (rows[:300] if name == "full" else table)}
        assert bool(found) == bool(table)
