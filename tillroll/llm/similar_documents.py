"""Exact Jaccard join of documents on their word shingles, and the groups it links.

Sets are compared through an index of their rarest shingles. Two similar sets
must share one of the first few when both are put in the same order, rare ones
first. The index keeps, with each set in a shingle's list, the position at which
the set holds it; together with the sizes this bounds the overlap that is still
possible, and blocks of entries that cannot reach the threshold are skipped.

Lists of near copies are long, so they are not paired out. Each list has a
leader, its cleanest set, and every other set is compared with it first. What a
set shares with the leader then bounds what it can share with any other set of
the list: only the pairs that this leaves open, and that are not in one group
already, are compared.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.occurrences import CHUNK_BYTES, Counted, Keyed, with_occurrences
from tillroll.llm.scratch import stored
from tillroll.llm.words import inside, sequence_hashes, word_hashes


def shingle_hashes(texts: pd.Series, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``words`` words as sorted hashes; a shorter text is one shingle."""
    hashes, lengths = word_hashes(texts, lower=True)
    shingles = sequence_hashes(hashes, words)[inside(lengths, words)]
    ends = np.cumsum(np.maximum(lengths - words + 1, 0))
    short = {n: sequence_hashes(hashes, n) for n in range(1, words)}
    found = []
    for begin, end, at, n in zip(np.concatenate([[0], ends[:-1]]), ends, np.cumsum(lengths) - lengths, lengths):
        found.append(np.unique(shingles[begin:end]) if n >= words else short[n][at : at + 1] if n else hashes[:0])
    return np.concatenate([hashes[:0], *found]), np.array([len(f) for f in found], np.int64)


def _enough(overlap: Column, sizes: Column, percent: int) -> Column:
    """Whether an overlap, or a bound of it, reaches the similarity: overlap / (sizes - overlap) >= percent / 100."""
    return (100 + percent) * overlap >= percent * sizes


def _block(size: Column) -> Column:
    """The block that sets of a size are in; sizes within it differ by about a twentieth."""
    return F.floor(20 * F.log(size)).cast("int")


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Adds the number of shingles that the sets ``a`` and ``b`` share."""
    left = sets.select(F.col("set").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("set").alias("b"), F.col("shingles").alias("_b"))
    both = pairs.join(left, "a").join(right, "b")
    return both.withColumn("overlap", F.size(F.array_intersect("_a", "_b"))).drop("_a", "_b")


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                   text_column: str = "text", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` on shingles of ``words`` words.

    Returns one row per input row: the id, ``n_shingles`` and ``component``, the
    smallest id that the document reaches over links. A document without words
    is linked with nothing. ASCII letters count in lower case. Rows of equal id
    are one document with several texts. Rows without an id are linked only
    with documents of the same set. A task counts the shingles of ``chunk_bytes`` of text at a time.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def index(frame: pd.DataFrame, counted: Counted) -> pd.DataFrame:
        rows = []
        for key, (shingles, totals) in zip(frame[id_column], counted.each()):
            n = len(shingles)
            name = blake2b(shingles.tobytes(), digest_size=16).digest() if n else None
            alone = int((totals == 1).sum())
            prefix = n - -(-percent * n // 100) + 1 if n else 0
            lists = whole = None
            if alone < prefix:  # else no other set can share enough
                order = np.argsort(totals, kind="stable")
                lists, whole = shingles[order[alone:prefix]].view(np.int64), shingles.view(np.int64)
            rows.append((key, n, name, alone, lists, whole))
        return pd.DataFrame(rows, columns=[id_column, "n", "name", "alone", "lists", "shingles"])

    indexed = stored(
        with_occurrences(
            docs.select(id_column, text_column), text_column, lambda frame: Keyed(*shingle_hashes(frame[text_column], words)), index,
            f"`{id_column}` {id_type}, n bigint, name binary, alone int, lists array<bigint>, shingles array<bigint>",
            id_column, chunk_bytes,
        ),
        "shingles",
    )
    # Documents with the same set are one from here on.
    first = indexed.where("shingles is not null").groupBy("name").agg(F.min(id_column).alias("set"))
    named = first.withColumnRenamed("name", "_name")
    sets = indexed.join(named, (F.col(id_column) == F.col("set")) & (F.col("name") == F.col("_name")), "left_semi")
    sets = sets.withColumnRenamed(id_column, "set")
    places = sets.select("set", "n", "alone", F.posexplode("lists").alias("at", "shingle"))
    places = places.withColumn("at", F.col("at") + F.col("alone"))

    lead = places.groupBy("shingle").agg(F.min(F.struct("at", "set", "n")).alias("lead"), F.count(F.lit(1)).alias("k"))
    listed = stored(places.join(lead.where("k > 1"), "shingle"), "lists")
    positions = F.least(F.col("n") - F.col("at"), F.col("lead.n") - F.col("lead.at"))
    ahead = _enough(positions, F.col("n") + F.col("lead.n"), percent)
    followers = listed.where(F.col("set") != F.col("lead.set")).where(ahead)
    asked = followers.select(F.col("set").alias("a"), F.col("lead.set").alias("b"), (F.col("n") + F.col("lead.n")).alias("sizes"))
    answers = stored(_overlaps(asked.distinct(), sets.select("set", "shingles")), "answers")
    links = answers.where(_enough(F.col("overlap"), F.col("sizes"), percent)).select("a", "b")
    groups = components(links)

    # Sets of a list that are not in the leader's group yet, against the other sets of the list.
    known = answers.select("a", "b", "overlap")
    state = (
        listed.join(groups, F.col("set") == F.col("node"), "left").withColumn("group", F.coalesce("component", "set")).drop("node", "component")
        .join(groups.select("node", F.col("component").alias("_lead")), F.col("lead.set") == F.col("node"), "left")
        .join(known, (F.col("set") == F.col("a")) & (F.col("lead.set") == F.col("b")), "left")
        .select(
            "shingle", "set", "n", "at", "group", (F.col("group") != F.coalesce("_lead", "lead.set")).alias("open"),
            # Shared with the leader, and what else could be shared with others; unknown: all.
            F.when(F.col("set") == F.col("lead.set"), F.col("n")).otherwise(F.col("overlap")).alias("shared"),
            (F.col("n") - F.col("alone")).alias("common"),
        )
        .withColumn("rest", F.col("common") - F.coalesce("shared", F.lit(0)))
    )
    # What a set has from this position on bounds the size of the largest set it can be similar to. Lists are cut
    # into blocks by size, so that a set meets only the blocks from its own size up to that bound.
    most = F.floor((100 + percent) * (F.col("n") - F.col("at")) / percent).cast("int") - F.col("n")
    state = stored(state.withColumn("most", most), "open")
    probing = state.where("most >= n").withColumn("block", F.explode(F.sequence(_block(F.col("n")), _block(F.col("most")))))
    blocks = state.withColumn("block", _block(F.col("n")))
    sizes = F.col("x.n") + F.col("y.n")
    positions = F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at"))
    derived = F.least("x.shared", "y.shared") + F.least("x.rest", "y.rest")

    def meet(smaller: DataFrame, larger: DataFrame) -> DataFrame:
        met = smaller.alias("x").join(
            larger.alias("y"),
            (F.col("x.shingle") == F.col("y.shingle"))
            & (F.col("x.block") == F.col("y.block"))
            & (F.col("x.group") != F.col("y.group"))
            & ((F.col("x.n") < F.col("y.n")) | (F.col("x.n") == F.col("y.n")) & (F.col("x.set") < F.col("y.set")))
            & _enough(positions, sizes, percent)
            & _enough(F.coalesce(derived, positions), sizes, percent),
        )
        return met.select(F.greatest("x.set", "y.set").alias("a"), F.least("x.set", "y.set").alias("b"), sizes.alias("sizes"))

    pairs = meet(probing.where("open"), blocks).union(meet(probing.where("not open"), blocks.where("open"))).distinct()
    more = _overlaps(pairs, sets.select("set", "shingles")).where(_enough(F.col("overlap"), F.col("sizes"), percent))
    groups = components(links.union(more.select("a", "b")))

    named = first.join(groups, F.col("set") == F.col("node"), "left")
    named = named.select(F.col("name").alias("_name"), F.coalesce("component", "set").alias("component"))
    return indexed.select(id_column, F.col("n").alias("n_shingles"), "name").join(
        named, F.col("name") == F.col("_name"), "left"
    ).select(id_column, "n_shingles", F.coalesce("component", F.col(id_column)).alias("component"))


def representatives(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One document of each group of similar ones, that with the smallest id, with all its columns.

    Of rows with equal id one stays. Rows without an id cannot be told apart and all stay.
    """
    groups = similar_groups(docs, words, percent, id_column, text_column, chunk_bytes)
    first = groups.where(F.col(id_column) == F.col("component")).select(F.col(id_column).alias("_first"))
    rows = docs.select(F.col(id_column).alias("_id"), F.struct("*").alias("_doc"))
    kept = rows.join(first, F.col("_id") == F.col("_first"), "left_semi").dropDuplicates(["_id"])
    return kept.unionByName(rows.where("_id is null")).select("_doc.*")
