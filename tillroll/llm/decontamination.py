"""Find passages of benchmark items in documents, also edited or paraphrased ones.

Three-word sequences of an item that a document also has are seeds. Each
counts by how rare it is among all documents; where the seeds of one item lie
in line and are rare enough together, the item's words are aligned with the
document's by Smith-Waterman, and the alignment's score decides.

The documents are never shuffled. The items are looked up in blocks of a fixed
size, so their table may grow as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.scratch import stored
from tillroll.llm.words import inside, sequence_hashes, word_hashes

SEED = 3
LEAST_WORDS = 8  # shorter items must stand in a text as they are
FEW_WORDS = 5  # so many words meet in any text
LEAST_SCORE = 7  # unrelated texts align by chance to a score of five or six
EXCERPT_SCORE = 25  # so many words in a row are no chance, however long the item is
BLOCK_WORDS = 1_000_000
SLICE_CHARS = 2 << 20
PAIRS = 4 << 20
#: Scripts that leave no spaces between words. Each character counts as one.
UNSPACED = r"(\p{Han}|\p{Hiragana}|\p{Katakana}|\p{Thai}|\p{Lao}|\p{Khmer}|\p{Myanmar})"


@dataclass(frozen=True)
class Items:
    """A block of items: the word hashes of each, and where each distinct seed stands in them."""

    ids: list
    words: list[np.ndarray]
    seeds: np.ndarray  # sorted
    first: np.ndarray  # where the places of each seed begin in item and offset
    item: np.ndarray
    offset: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the keys that are seeds, and which seeds."""
        if not len(self.seeds):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.seeds, keys), len(self.seeds) - 1)
        found = np.flatnonzero(self.seeds[at] == keys)
        return found, at[found]


def plain_words(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case without punctuation, and each text's number of words."""
    column = pc.utf8_lower(pc.fill_null(pa.array(texts, pa.large_string()), ""))
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    if ((data >= 0xE0) & (data != 0xE2)).any():  # the scripts' characters begin with such bytes, common punctuation does not
        column = pc.replace_substring_regex(column, UNSPACED, r" \1 ")
    return word_hashes(pc.replace_substring_regex(column, r"[^\pL\pM\pN]+", " "))


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches in runs of whole rows with some megabytes of text, which bound a task's memory."""
    for batch in batches:
        upto = np.cumsum([len(text or "") for text in batch["_text"]])
        for _, rows in batch.groupby(upto // SLICE_CHARS):
            yield rows


def index_items(ids: pd.Series, texts: pd.Series) -> Items:
    """The seeds of the items; those of under five words are left out."""
    words, counts = plain_words(texts)
    each = np.split(words, np.cumsum(counts)[:-1]) if len(counts) else []
    kept = [(i, w) for i, w in zip(ids, each) if len(w) >= FEW_WORDS]
    hashes = np.concatenate([sequence_hashes(w, SEED) for _, w in kept]) if kept else words[:0]
    lengths = np.array([len(w) - SEED + 1 for _, w in kept], np.int64)
    order = np.argsort(hashes, kind="stable")
    seeds, first = np.unique(hashes[order], return_index=True)
    item = np.repeat(np.arange(len(kept)), lengths)
    offset = np.arange(len(hashes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return Items([i for i, _ in kept], [w for _, w in kept], seeds, np.append(first, len(hashes)), item[order], offset[order])


def _local_scores(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """The best local alignment's score, and where it ends in both: 1 for an equal word, -1 for any edit."""
    steps = np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for i, word in enumerate(item):
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, 1, -1))
        row = np.maximum.accumulate(new + steps) - steps  # words of the passage that the item lacks
        if row.max() > best[0]:
            best = (int(row.max()), i + 1, int(row.argmax()))
    return best


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Smith-Waterman over words: the score as a share of a full copy's, and the passage's aligned part."""
    score, item_end, end = _local_scores(item, passage)
    if not score:
        return 0.0, 0, 0
    length = _local_scores(item[:item_end][::-1], passage[:end][::-1])[2]
    return score / len(item), end - length, end


def _summed(doc: np.ndarray, item: np.ndarray, begin: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, ...]:
    """The rows in order, equal ones as one with the sum of their weights."""
    order = np.lexsort((begin, item, doc))
    doc, item, begin, weight = doc[order], item[order], begin[order], weight[order]
    if not len(doc):
        return doc, item, begin, weight
    first = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0) | (np.diff(begin, prepend=begin[0] - 1) != 0))
    return doc[first], item[first], begin[first], np.add.reduceat(weight, first)


def _matches(items: Items, weights: np.ndarray, places: np.ndarray, seeds: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where each item would begin by each of its seeds: rows of document, item, place and weight.

    A seed that stands often in both makes a pair of each two places. They are
    added up some millions at a time, for a long text may repeat an item's words throughout.
    """
    many = items.first[seeds + 1] - items.first[seeds]
    edges = np.append(np.flatnonzero(np.diff(np.cumsum(many) // PAIRS, prepend=-1)), len(seeds))
    found = []
    for start, end in zip(edges[:-1], edges[1:]):
        n, s = many[start:end], seeds[start:end]
        at = np.repeat(items.first[s] - np.cumsum(n) + n, n) + np.arange(n.sum())
        begin = np.repeat(places[start:end], n) - items.offset[at]
        found.append(_summed(np.repeat(doc[start:end], n), items.item[at], begin, np.repeat(weights[s], n)))
    if len(found) == 1:
        return found[0]
    return _summed(*(np.concatenate(part) for part in zip(*found))) if found else (doc, doc, doc, doc)


def _lines(items: Items, weights: np.ndarray, places: np.ndarray, seeds: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Runs of seeds that lie in line: rows of document, item, and the first and last place where the item would begin."""
    doc, item, begin, weight = _matches(items, weights, places, seeds, doc)
    if not len(doc):
        return np.zeros((0, 4), np.int64)
    new = (np.diff(doc, prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0) | (np.diff(begin, prepend=begin[0]) > LEAST_WORDS)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc)) - 1
    lengths = np.array([len(w) for w in items.words])
    enough = np.add.reduceat(weight, first) >= np.minimum(lengths[item[first]] - SEED + 1, 12)
    return np.stack([doc[first], item[first], begin[first], begin[last]], axis=1)[enough]


def find_items(docs: DataFrame, items: DataFrame, least: float = 0.4, id_column: str = "doc_id",
               text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """(id, item, similarity, start, end) for each document that holds a passage of an item (item, text).

    Similarity is 1 for a full copy, and less by two words for each word that is
    changed and by at least one for each that is added or left out, as a share of
    the item's words; ``least`` of it must be reached, and a score of seven words
    also where an item is short. A score of 25 words is enough for an item of any
    length, so excerpts of long ones are found. ``start`` and ``end`` number
    the words of the best passage, counted without punctuation; in scripts without
    spaces each character is a word. Items of five to seven words are found as
    they are; still shorter ones say too little to be searched. Null texts
    and items hold nothing. Memory is bound by the longest text, not by how often
    it repeats an item's words.
    """
    items = items.select(F.col(item_column).alias("_item"), F.col("text").alias("_text"))
    words = items.agg(F.sum(F.size(F.split("_text", r"\s+")))).first()[0] or 0
    blocks = words // BLOCK_WORDS + 1
    block = F.pmod(F.xxhash64("_item", "_text"), F.lit(blocks))
    texts = docs.select(F.col(id_column), F.col(text_column).alias("_text"))
    total = max(1, docs.count())
    found = [_find_block(texts, items.where(block == number), least, total, id_column, item_column) for number in range(blocks)]
    return reduce(DataFrame.union, found)


def _find_block(texts: DataFrame, items: DataFrame, least: float, total: int, id_column: str, item_column: str) -> DataFrame:
    rows = items.toPandas()  # one block, of bounded size
    block = texts.sparkSession.sparkContext.broadcast(index_items(rows["_item"], rows["_text"]))

    def seeds_of(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        words, counts = plain_words(texts)
        starts = inside(counts, SEED)
        found, seeds = block.value.find(sequence_hashes(words, SEED)[starts])
        ends = np.cumsum(counts)
        return words, ends, starts[found], seeds, np.searchsorted(ends, starts[found], side="right")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holders = np.zeros(len(block.value.seeds), np.int64)
        for batch in _slices(batches):
            _, _, _, seeds, doc = seeds_of(batch["_text"])
            once = np.unique(doc * len(holders) + seeds) if len(seeds) else seeds
            holders += np.bincount(once % max(1, len(holders)), minlength=len(holders))
        held = np.flatnonzero(holders)
        yield pd.DataFrame({"seed": held, "holders": holders[held]})

    counts = texts.select("_text").mapInPandas(count, "seed bigint, holders bigint")
    counts = counts.groupBy("seed").agg(F.sum("holders").alias("holders")).toPandas()  # one row for each seed of the block
    holders = np.ones(len(block.value.seeds))
    holders[counts["seed"].to_numpy(np.int64)] = counts["holders"]
    weights = np.log2(1 + total / holders)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items = block.value
        for batch in _slices(batches):
            words, ends, places, seeds, doc = seeds_of(batch["_text"])
            best: dict[tuple[int, int], tuple[float, int, int]] = {}
            for d, i, low, high in _lines(items, weights, places, seeds, doc):
                item, begin = items.words[i], ends[d - 1] if d else 0
                start = max(begin, low - len(item) // 2)
                passage = words[start : min(ends[d], high + len(item) + len(item) // 2)]
                enough = min(max(least, LEAST_SCORE / len(item)), EXCERPT_SCORE / len(item)) if len(item) >= LEAST_WORDS else 1
                if np.isin(item, passage).mean() >= enough:
                    score, first, last = align(item, passage)
                    if score >= enough and score > best.get((d, i), (0.0,))[0]:
                        best[d, i] = score, int(start - begin) + first, int(start - begin) + last
            ids = batch[id_column]
            yield pd.DataFrame(
                [(ids.iloc[d], items.ids[i], *hit) for (d, i), hit in best.items()],
                columns=[id_column, item_column, "similarity", "start", "end"],
            )

    id_type, item_type = texts.schema[id_column].dataType.simpleString(), items.schema["_item"].dataType.simpleString()
    schema = f"`{id_column}` {id_type}, `{item_column}` {item_type}, similarity double, start int, end int"
    return stored(texts.mapInPandas(search, schema), "passages")


def without_items(docs: DataFrame, items: DataFrame, least: float = 0.4, id_column: str = "doc_id") -> DataFrame:
    """The documents that hold no passage of an item, with all their columns. Rows with a null id stay only if none of them does."""
    found = find_items(docs, items, least, id_column).select(F.col(id_column).alias("_found")).distinct()
    rows = docs.select(F.col(id_column).alias("_id"), F.struct("*").alias("_doc"))
    return rows.join(found, F.col("_id").eqNullSafe(F.col("_found")), "left_anti").select("_doc.*")
