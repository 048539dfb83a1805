"""Words of a text: runs of anything but the six ASCII white-space characters.

The column functions count them inside Spark's own expressions. The array
functions hash them in numpy, for operators that compare word sequences.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
GAP = r"[\x20\x09-\x0D]+"

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def trimmed(text: Column) -> Column:
    """The text without leading and trailing white space; '' for null."""
    return F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))


def words(text: Column) -> Column:
    """The text's words in order; an empty array for a text without any."""
    body = trimmed(text)
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, GAP))


def word_count(text: Column) -> Column:
    """How many words the text has, as a bigint; 0 for null."""
    body = trimmed(text)
    return F.when(body == "", F.lit(0)).otherwise(F.size(F.split(body, GAP))).cast("bigint")


def split_words(texts: Iterable[str | None], lower: bool = False) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of all texts in order, dictionary-encoded, and each text's number of words."""
    column = pc.ascii_trim_whitespace(pc.fill_null(pa.array(texts, pa.large_string()), ""))
    if lower:
        column = pc.ascii_lower(column)
    empty = pc.equal(column, "")
    # A null list has no words; splitting an empty text would give one empty word.
    split = pc.ascii_split_whitespace(pc.if_else(empty, pa.scalar(None, pa.large_string()), column))
    counts = pc.fill_null(pc.list_value_length(split), 0).to_numpy(zero_copy_only=False)
    return pc.list_flatten(split).dictionary_encode(), counts.astype(np.int64)


def hashed_words(words: pa.DictionaryArray) -> np.ndarray:
    """64-bit hashes of dictionary-encoded words."""
    known = pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return known[words.indices.to_numpy()] if len(words) else np.zeros(0, np.uint64)


def word_hashes(texts: Iterable[str | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of all texts in order, and each text's number of words."""
    words, counts = split_words(texts, lower)
    hashes = hashed_words(words)
    del words
    pa.default_memory_pool().release_unused()  # workers live on and would keep the memory of the largest text
    return hashes, counts


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left ^ (left >> np.uint64(31))) * _A + right * _B
    return mixed ^ (mixed >> np.uint64(29))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive entries, built from the hashes of its halves."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    if length == 1:
        return hashes
    half = 1 << ((length - 1).bit_length() - 1)
    left = sequence_hashes(hashes, half)
    right = left if length == 2 * half else sequence_hashes(hashes, length - half)
    n = len(hashes) - length + 1
    return _join(left[:n], right[half : half + n])


def inside(counts: np.ndarray, length: int) -> np.ndarray:
    """Positions at which a run of ``length`` words starts and ends in the same text."""
    ends = np.repeat(np.cumsum(counts), counts)
    return np.flatnonzero(np.arange(len(ends)) + length <= ends)
