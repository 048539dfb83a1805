"""Count word pieces by greedy longest match, in one pass over each word.

The vocabulary is a trie. Every node has a failure link: where matching goes on
when no child fits, after the pieces that are complete by then are popped. As
their number is stored with the link, counting needs no piece and never looks
at a byte twice.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import split_words

ROOT, NOWHERE = 0, -1
START = b" "  # stands before each word, so that pieces tell a word's start from its inside


@dataclass(frozen=True)
class PieceCounter:
    """The automaton: children by node and byte, and each node's failure link with the pieces it pops."""

    children: dict[int, int]
    links: list[int]
    popped: list[int]

    def count(self, word: bytes) -> int:
        """Pieces of a word; a word that the vocabulary cannot cover counts as one unknown piece."""
        children, links, popped = self.children, self.links, self.popped
        node = pieces = 0
        for byte in START + word:
            while (child := children.get(node << 8 | byte)) is None:
                pieces += popped[node]
                node = links[node]
                if node == NOWHERE:
                    return 1
            node = child
        while node != ROOT:
            pieces += popped[node]
            node = links[node]
            if node == NOWHERE:
                return 1
        return pieces


def build_counter(pieces: Iterable[bytes]) -> PieceCounter:
    """The automaton of a vocabulary whose word-initial pieces begin with a space."""
    children: dict[int, int] = {}
    ends = [False]
    for piece in pieces:
        node = ROOT
        for byte in piece:
            node = children.setdefault(node << 8 | byte, len(ends))
            if node == len(ends):
                ends.append(False)
        ends[node] = node != ROOT
    below: dict[int, list[tuple[int, int]]] = {}
    for edge, child in children.items():
        below.setdefault(edge >> 8, []).append((edge & 255, child))

    links, popped = [NOWHERE] * len(ends), [0] * len(ends)
    queue = deque([ROOT])
    while queue:  # breadth first: links lead to shorter strings, which are done
        node = queue.popleft()
        for byte, child in below.get(node, ()):
            queue.append(child)
            if ends[child]:
                links[child], popped[child] = ROOT, 1
                continue
            back, count = links[node], popped[node]
            while back != NOWHERE and back << 8 | byte not in children:
                count += popped[back]
                back = links[back]
            if back != NOWHERE:
                links[child], popped[child] = children[back << 8 | byte], count
    return PieceCounter(children, links, popped)


def read_vocabulary(path: str) -> list[bytes]:
    """Pieces of a vocabulary file: base64 pieces with ranks, or one piece a line with ``##`` inside words."""
    with open(path, "rb") as file:
        lines = [line.rstrip(b"\r\n") for line in file]
    if path.endswith(".tiktoken"):
        return [base64.b64decode(line.split()[0]) for line in lines if line]
    return [line[2:] if line.startswith(b"##") else START + line for line in lines if line]


def count_tokens(spark: SparkSession, docs: DataFrame, pieces: Iterable[bytes], id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per input row: the id, ``n_words`` and ``n_tokens`` of the whole text.

    Words are cut at white space only. Null and empty texts have no tokens.
    The vocabulary goes to every executor: it is a file of some megabytes and
    does not grow with the corpus.
    """
    counter = spark.sparkContext.broadcast(build_counter(pieces))

    @F.pandas_udf("n_words bigint, n_tokens bigint")
    def tokens(texts: pd.Series) -> pd.DataFrame:
        words, counts = split_words(texts)
        count = counter.value.count
        each = np.array([count(word.encode()) for word in words.dictionary.to_pylist()], np.int64)
        upto = np.concatenate([[0], np.cumsum(each[words.indices.to_numpy()] if len(words) else each)])
        ends = np.cumsum(counts)
        return pd.DataFrame({"n_words": counts, "n_tokens": upto[ends] - upto[ends - counts]})

    return docs.select(id_column, tokens(text_column).alias("_counts")).select(id_column, "_counts.*")
