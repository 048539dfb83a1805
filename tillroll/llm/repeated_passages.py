"""Remove passages that also stand elsewhere in the corpus.

Windows of consecutive words are the edges of a De Bruijn graph: each leads
from its first words to its last ones. An edge met twice is a repeated window.
Repeated edges that follow each other in a document are one path and become
one span of word positions, so that a long copied passage is a single row
entry and not hundreds of windows.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tillroll.llm.occurrences import CHUNK_BYTES, Counted, Keyed, with_occurrences
from tillroll.llm.words import inside, sequence_hashes, word_hashes

WINDOW = 35


def remove_repeated(docs: DataFrame, window: int = WINDOW, id_column: str = "doc_id", text_column: str = "text",
                    chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Each document without the words covered by a window of ``window`` words that starts anywhere else too.

    Returns one row per input row: the id, ``text`` (the words left, joined by
    single spaces), ``n_words``, ``n_removed`` and ``spans`` (start and end of
    each removed stretch, in words of the input text). All occurrences go, the
    first one too. Null or empty texts, and texts shorter than the window, lose
    nothing. A task counts the windows of ``chunk_bytes`` of text at a time.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def edges(frame: pd.DataFrame) -> Keyed:
        hashes, lengths = word_hashes(frame[text_column])
        return Keyed(sequence_hashes(hashes, window)[inside(lengths, window)], np.maximum(lengths - window + 1, 0))

    def cut(frame: pd.DataFrame, counted: Counted) -> pd.DataFrame:
        rows = []
        for key, text, (_, totals) in zip(frame[id_column], frame[text_column], counted.each()):
            found = (text or "").encode().split()
            change = np.zeros(len(found) + 1, np.int32)
            starts = np.flatnonzero(totals > 1)
            change[starts] += 1
            change[starts + window] -= 1
            covered = np.cumsum(change[:-1]) > 0
            ends = np.flatnonzero(np.diff(covered, prepend=False, append=False))
            spans = [{"start": int(a), "end": int(b)} for a, b in ends.reshape(-1, 2)]
            left = compress(found, ~covered) if spans else found
            rows.append((key, b" ".join(left).decode(), len(found), int(covered.sum()), spans))
        return pd.DataFrame(rows, columns=[id_column, "text", "n_words", "n_removed", "spans"])

    return with_occurrences(
        docs.select(id_column, text_column), text_column, edges, cut,
        f"`{id_column}` {id_type}, text string, n_words bigint, n_removed bigint, spans array<struct<start:int,end:int>>",
        id_column, chunk_bytes,
    )
