"""Texts with their middle moved to the end, against a plain version for one text at a time."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.builders import corpus, documents
from tillroll.llm.infilling import Marks, fill_in_middle, restored


def rearranged(key, text, unit="character"):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    units = list(text) if unit == "character" else re.findall(r"^[ \t-\r]+|[^ \t-\r]+[ \t-\r]*", text)
    n = len(units)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", text, None, None
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h4 % 100 < 20:
        return n, "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return n, "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


ODD = [None, "", " ", "é", "a𝄞́\n", "<P>", "x<S>y", "<M", "<P<S<M", "<", "\x00 b", "  two  words "]


@pytest.mark.parametrize("unit", ["character", "word"])
def test_equals_the_plain_version_and_gives_the_text_back(spark, unit):
    rows = corpus() + [(i, text, None, None, 0) for i, text in enumerate(ODD * 9, 100)]
    rows += [(None, "no id", None, None, 0), (100, "the id again", None, None, 0)]
    df = documents(spark, rows).withColumn("id", F.lit("clash")).withColumn("form", F.lit(0))
    got = fill_in_middle(df, unit=unit).withColumn("restored", restored("output", "form")).collect()
    want = [(key, *rearranged(key, text, unit), text or "") for key, text, *_ in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert {row["form"] for row in got} == {"plain", "psm", "spm"}


def test_an_empty_table_and_marks_of_ones_own(spark):
    assert fill_in_middle(documents(spark).limit(0)).count() == 0
    marks = Marks("[pre]", "[suf]", "[mid]")
    rows = fill_in_middle(documents(spark), marks=marks, plain_percent=0, suffix_first_percent=100)
    for row in rows.withColumn("restored", restored("output", "form", marks)).where("n > 0").collect():
        assert row["output"].startswith("[suf]") and row["restored"] == dict((r[0], r[1]) for r in corpus())[row["doc_id"]]
    for wrong in (("", "<S>", "<M>"), ("<P>", "<P>", "<M>"), ("ab", "bc", "<M>"), ("aba", "<S>", "<M>")):
        with pytest.raises(ValueError):
            Marks(*wrong)
