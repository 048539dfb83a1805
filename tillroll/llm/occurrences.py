"""How often each key of a text (a word window, a shingle) occurs in the whole table.

One row per key would be many times the size of the texts. Here documents are
dealt into chunks of some megabytes. A chunk sends its distinct key hashes,
sorted and packed, once to each of a number of hash ranges; a range adds up
the chunks' counts and sends each chunk its totals back in the same order. So a
key that a third of all documents share costs one entry per chunk, not one per
document, and no task ever holds more than a chunk or a range.

Packets must not get small and many as chunks get more. Beyond ``WIDEST``
ranges they therefore travel in two steps: a relay adds up what a group of
chunks has for a span of ranges, asks those ranges, and answers the chunks.

Keys are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHUNK_BYTES = 8 << 20
MANY = 255
WIDEST = 4096


@dataclass(frozen=True)
class Keyed:
    """The key hashes of a chunk's texts in order, and each text's number of keys."""

    hashes: np.ndarray
    lengths: np.ndarray
    #: How often each key counts, 0 for one that only asks for its total; None: once.
    weights: np.ndarray | None = None
    #: Whatever else the texts were turned into, for use with the totals.
    more: Any = None


@dataclass(frozen=True)
class Counted:
    """A chunk's keys in order of documents: hashes, totals over the table and where each document's start."""

    hashes: np.ndarray
    totals: np.ndarray
    starts: np.ndarray
    more: Any = None

    def each(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The hashes and totals of one document after the other."""
        for begin, end in zip(self.starts[:-1], self.starts[1:]):
            yield self.hashes[begin:end], self.totals[begin:end]


def _pack(hashes: np.ndarray) -> bytes:
    # Byte by byte, highest first: the high bytes of sorted hashes repeat, and so compress.
    return hashes.byteswap().view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel().byteswap()


@dataclass(frozen=True)
class _Packets:
    """How counts travel: ``most`` is the greatest total that is told apart, ``ranges`` split the hashes."""

    most: int
    ranges: int
    #: Whether one chunk is chosen for each key: all others get its total as a negative number.
    choose: bool = False

    @property
    def kind(self) -> type:
        return np.uint8 if self.most <= 255 and not self.choose else np.int64

    def sums(self, same: np.ndarray, weights: np.ndarray | None) -> np.ndarray:
        return np.minimum(np.bincount(same, weights), self.most).astype(self.kind)

    def split(self, sender: int, hashes: np.ndarray, counts: np.ndarray, first: int, last: int, step: int = 1) -> pd.DataFrame:
        """Packets of sorted hashes for the ranges from ``first`` to before ``last``, ``step`` of them in one."""
        edges = np.array([(i << 64) // self.ranges for i in range(first, last, step)], np.uint64)
        at = np.append(np.searchsorted(hashes, edges), len(hashes))
        filled = [i for i in range(len(edges)) if at[i] < at[i + 1]]
        return pd.DataFrame({
            "_from": np.full(len(filled), sender, np.int64),
            "_to": np.array(filled, np.int64) + first // step,
            "_hashes": [_pack(hashes[at[i] : at[i + 1]]) for i in filled],
            "_counts": [counts[at[i] : at[i + 1]].tobytes() for i in filled],
        })

    def added(self, frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct hashes of several packets, their sums, which of them each entry is, and where packets end."""
        hashes = [_unpack(packed) for packed in frame["_hashes"]]
        counts = np.concatenate([np.frombuffer(packed, self.kind) for packed in frame["_counts"]])
        distinct, same = np.unique(np.concatenate(hashes), return_inverse=True)
        return distinct, self.sums(same, counts), same, np.cumsum([len(h) for h in hashes])[:-1]

    def told(self, sums: np.ndarray, same: np.ndarray) -> np.ndarray:
        """What the sender of each entry is told: its key's sum."""
        totals = sums[same]
        if self.choose:
            chosen = np.unique(same, return_index=True)[1]
            totals = -np.abs(totals)
            totals[chosen] = sums
        return totals


def _answers(frame: pd.DataFrame, totals: np.ndarray, ends: np.ndarray) -> pd.DataFrame:
    packed = [part.tobytes() for part in np.split(totals, ends)]
    return pd.DataFrame({"_from": frame["_from"], "_to": frame["_to"], "_totals": packed})


_SENT, _ANSWERED = "_from bigint, _to bigint, _hashes binary, _counts binary", "_from bigint, _to bigint, _totals binary"


def _totals(sent: DataFrame, packets: _Packets, step: int) -> DataFrame:
    """The answer to each packet, by way of relays if a packet spans several ranges."""

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("_from")  # a task that runs again must choose the same chunks
        _, sums, same, ends = packets.added(frame)
        return _answers(frame, packets.told(sums, same), ends)

    if step == 1:
        return sent.groupBy("_to").applyInPandas(add, _ANSWERED)
    spans = -(-packets.ranges // step)
    relay = (F.floor(F.col("_from") / step) * spans + F.col("_to")).cast("bigint")
    relayed = sent.withColumn("_relay", relay)

    def ask(frame: pd.DataFrame) -> pd.DataFrame:
        distinct, sums, _, _ = packets.added(frame)
        first = int(frame["_to"].iloc[0]) * step
        return packets.split(frame["_relay"].iloc[0], distinct, sums, first, min(first + step, packets.ranges))

    def answer(frame: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("_from")
        _, _, same, ends = packets.added(frame)
        sums = np.frombuffer(b"".join(answers.sort_values("_to")["_totals"]), packets.kind)
        return _answers(frame, packets.told(sums, same), ends)

    answers = _totals(relayed.groupBy("_relay").applyInPandas(ask, _SENT), packets, 1)
    return relayed.groupBy("_relay").cogroup(answers.groupBy("_from")).applyInPandas(answer, _ANSWERED)


def with_occurrences(
    docs: DataFrame,
    text_column: str,
    keys: Callable[[pd.DataFrame], Keyed],
    use: Callable[[pd.DataFrame, Counted], pd.DataFrame],
    schema: StructType | str,
    id_column: str = "doc_id",
    chunk_bytes: int = CHUNK_BYTES,
    most: int = MANY,
    total_bytes: int | None = None,
    widest: int = WIDEST,
    merge: Callable[[DataFrame], DataFrame] | None = None,
    choose: bool = False,
) -> DataFrame:
    """Calls ``use`` with each chunk of ``docs`` and the totals of its keys; the rows it returns are the result.

    ``keys`` must give equal keys for equal rows. A chunk holds whole documents;
    rows of equal id and text share one. Totals are exact up to ``most``, and
    ``most`` beyond it. ``total_bytes`` saves measuring the texts where their
    size is known. Rows of equal id and text meet in one task, where ``merge`` may
    aggregate them; it must group by ``_chunk`` first. With ``choose``, a key's total is
    positive in one of the chunks that hold it and negative in the others, so that
    one chunk can report the key for all. A task needs some twenty times a chunk's size in memory.
    """
    chunk_bytes = int(chunk_bytes)
    if total_bytes is None:
        total_bytes = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    parts = total_bytes // chunk_bytes + 1
    packets = _Packets(most, parts // 2 + 1, choose)
    step = 1 if packets.ranges <= widest else isqrt(packets.ranges)
    dealt = docs.withColumn("_chunk", F.pmod(F.xxhash64(id_column, text_column), F.lit(parts)).cast("bigint"))
    if merge:
        dealt = merge(dealt.repartition("_chunk"))

    def send(frame: pd.DataFrame) -> pd.DataFrame:
        keyed = keys(frame)
        hashes, same = np.unique(keyed.hashes, return_inverse=True)
        return packets.split(frame["_chunk"].iloc[0], hashes, packets.sums(same, keyed.weights), 0, packets.ranges, step)

    def receive(frame: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if frame.empty:
            return use(frame, Counted(np.zeros(0, np.uint64), np.zeros(0, packets.kind), np.zeros(1, np.int64)))
        keyed = keys(frame)
        packed = b"".join(answers.sort_values("_to")["_totals"])
        totals = np.frombuffer(packed, packets.kind)[np.unique(keyed.hashes, return_inverse=True)[1]]
        return use(frame, Counted(keyed.hashes, totals, np.concatenate([[0], np.cumsum(keyed.lengths)]), keyed.more))

    totals = _totals(dealt.groupBy("_chunk").applyInPandas(send, _SENT), packets, step)
    return dealt.groupBy("_chunk").cogroup(totals.groupBy("_from")).applyInPandas(receive, schema)
