"""Find phrases whose words stand together more often than their parts would by chance.

Texts are parsed prefix-free: wherever four words in a row have a certain hash,
a chunk ends, and the next one begins with these four. Equal passages are so cut
at the same places, whatever stands around them, and give equal chunks. Only
distinct chunks are looked at, each weighted by how often it was parsed. A phrase
that lies wholly in a chunk's first four words counts in the chunk before.

Counting goes by length: a phrase can only be frequent where all its pairs of
words are, so phrases of three words and more are counted in what is left when
chunks are cut between words that are no frequent pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.occurrences import CHUNK_BYTES, Counted, Keyed, with_occurrences
from tillroll.llm.scratch import stored
from tillroll.llm.words import hashed_words, inside, sequence_hashes, split_words

LONGEST = 5
OVERLAP = LONGEST - 1
#: One window in so many ends a chunk.
SPARSITY = 32
SLICE_BYTES = 1 << 20
#: Text counted at a time. Every word is counted alone and in a pair, so this takes twice the memory of other counts.
COUNTED_BYTES = CHUNK_BYTES // 2
#: Parts in which a language's phrases are ranked first.
RANKED_PARTS = 64

#: Characters that no phrase crosses. A run of them becomes the word ``BREAK``, which no text can hold otherwise.
BREAKS, BREAK = r"[.,;:!?\n-\r]+", "."

SPACE, GAP = pa.scalar(" ", pa.large_string()), pa.scalar(f" {BREAK} ", pa.large_string())
LEAD = pa.scalar(" ".join([BREAK] * OVERLAP), pa.large_string())  # before each text, so that its first chunk owns its first words

PHRASE, RUN, SIZE = "phrase", "run", "size"
_FOUND = "lang string, what string, text string, words int, skip int, n bigint"


def _parse(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The chunks of all texts in order, as words joined by single spaces, and which text each is from."""
    plain = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")), BREAKS, f" {BREAK} ")
    words, counts = split_words(pc.binary_join_element_wise(LEAD, plain, SPACE))
    windows = inside(counts, OVERLAP)
    ends = np.cumsum(counts)
    starts = windows[sequence_hashes(hashed_words(words), OVERLAP)[windows] % np.uint64(SPARSITY) == 0]
    starts = np.union1d(starts, ends - counts)
    text = np.searchsorted(ends, starts, side="right")
    last = np.append(np.diff(text) != 0, True)
    until = np.where(last, ends[text], np.append(starts[1:], 0) + OVERLAP)
    own = until - starts > OVERLAP
    return _joined(words, starts[own], until[own]), text[own]


def _joined(words: pa.DictionaryArray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words from each start to before its end, joined by single spaces."""
    sizes = ends - starts
    edges = np.append(0, np.cumsum(sizes))
    at = np.repeat(starts - edges[:-1], sizes) + np.arange(edges[-1])
    taken = words.dictionary.take(words.indices.take(pa.array(at)))
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(edges), taken), SPACE)


def parsed_chunks(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """(lang, text, skip, n): the chunks of all documents; equal ones of a few megabytes of text are one row."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.cast(batch["text"], pa.large_string())
            upto = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // SLICE_BYTES
            edges = [0, *np.flatnonzero(np.diff(upto)) + 1, len(upto)] if len(upto) else []
            for begin, end in zip(edges[:-1], edges[1:]):
                chunks, text = _parse(texts[begin:end])
                parsed = pa.table({"lang": batch["lang"][begin:end].take(pa.array(text)), "text": pc.cast(chunks, pa.string())})
                counted = parsed.group_by(["lang", "text"], use_threads=False).aggregate([([], "count_all")])
                skip = pa.array(np.full(len(counted), OVERLAP, np.int32))
                columns = [counted["lang"], counted["text"], skip, counted["count_all"]]
                yield from pa.table(columns, ["lang", "text", "skip", "n"]).to_batches()
                del chunks, text, parsed, counted, columns
                pa.default_memory_pool().release_unused()  # workers live on and would keep the memory of the largest text

    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    return texts.mapInArrow(parse, "lang string, text string, skip int, n bigint")


def _count(chunks: DataFrame, sizes: Sequence[int], least: int, chunk_bytes: int, total_bytes: int | None = None) -> DataFrame:
    """Rows of ``_FOUND``: phrases of ``sizes`` words that occur ``least`` times or more in the weighted ``chunks``.

    Each phrase is one row, from one of the tasks that met it. With pairs of words
    come the chunks again, cut down to runs in which all pairs are frequent, and the
    number of words.
    A chunk's phrases count if they reach beyond its first ``skip`` words.
    """

    def keys(frame: pd.DataFrame) -> Keyed:
        words, counts = split_words(frame["text"])
        hashes, gap = hashed_words(words), hashed_words(pa.array([BREAK], pa.large_string()).dictionary_encode())[0]
        ends = np.cumsum(counts)
        row = np.repeat(np.arange(len(frame)), counts)
        langs = pd.util.hash_array(frame["lang"].to_numpy(object))[row]
        first = (ends - counts + frame["skip"].to_numpy())[row]  # the first word that is not the chunk's before
        breaks = np.append(0, np.cumsum(hashes == gap))
        at, found = [], []
        for size in sizes:
            starts = inside(counts, size)
            starts = starts[(breaks[starts + size] == breaks[starts])]
            at.append(starts)
            found.append(sequence_hashes(hashes, size)[starts] * np.uint64(2 * size + 1) ^ langs[starts])
        where, size = np.concatenate(at), np.repeat(sizes, [len(a) for a in at])
        weights = np.where(where + size > first[where], frame["n"].to_numpy()[row[where]], 0)
        return Keyed(np.concatenate(found), np.array([len(where)]), weights, (words, where, size, row, first, weights))

    def use(frame: pd.DataFrame, counted: Counted) -> pd.DataFrame:
        if frame.empty:
            return pd.DataFrame({name.split()[0]: [] for name in _FOUND.split(", ")})
        words, where, size, row, first, weights = counted.more
        langs, often = frame["lang"].to_numpy(object), np.abs(counted.totals) >= least
        some = np.flatnonzero(counted.totals >= least)
        some = some[np.unique(counted.hashes[some], return_index=True)[1]]
        texts = _joined(words, where[some], where[some] + size[some])
        parts = [(langs[row[where[some]]], PHRASE, texts, size[some], 0, counted.totals[some])]
        if 2 in sizes:
            pairs = np.zeros(len(words) + 1, bool)
            pairs[where[often & (size == 2)]] = True
            edges = np.flatnonzero(np.diff(pairs, prepend=False))
            starts, ends = edges[::2], edges[1::2] + 1
            skip = np.maximum(first[starts] - starts, 0)
            long = ends - starts > np.maximum(skip, 2)
            starts, ends, skip = starts[long], ends[long], skip[long]
            # Only the first run of a chunk can begin in the words that belong to the chunk before.
            which, begin = np.unique(row[starts], return_index=True)
            runs = pa.LargeListArray.from_arrays(pa.array(np.append(begin, len(starts))), _joined(words, starts, ends))
            parts.append((langs[which], RUN, pc.binary_join(runs, GAP), 0, skip[begin], frame["n"].to_numpy()[which]))
            single = size == 1
            totals = pd.Series(weights[single]).groupby(langs[row[where[single]]]).sum()
            parts.append((totals.index, SIZE, None, 1, 0, totals.to_numpy()))
        names = ["lang", "what", "text", "words", "skip", "n"]
        return pd.concat([
            pd.DataFrame(dict(zip(names, (lang, what, texts if texts is None else texts.to_numpy(False), *rest))), index=range(len(lang)))
            for lang, what, texts, *rest in parts
        ]).astype({"lang": object, "what": object, "text": object})

    def merge(dealt: DataFrame) -> DataFrame:
        return dealt.groupBy("_chunk", "lang", "text", "skip").agg(F.sum("n").alias("n"))

    return with_occurrences(chunks, "text", keys, use, _FOUND, "lang", chunk_bytes, 1 << 62, total_bytes, merge=merge, choose=True)


def frequent_phrases(docs: DataFrame, least: int = 100, text_column: str = "text", lang_column: str = "lang",
                     chunk_bytes: int = COUNTED_BYTES) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, words, f) for all phrases of one to five words with f >= ``least``, and (lang, n): all words.

    Overlapping occurrences all count. Phrases are told apart by 64-bit hashes.
    """
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    short = stored(_count(parsed_chunks(docs, text_column, lang_column), (1, 2), least, chunk_bytes, size), "pairs")
    runs = short.where(F.col("what") == RUN).select("lang", "text", "skip", "n")
    long = _count(runs, range(3, LONGEST + 1), least, chunk_bytes)
    found = short.unionByName(long).where(F.col("what") == PHRASE)
    phrases = found.select("lang", F.col("text").alias("phrase"), "words", F.col("n").alias("f"))
    sizes = short.where(F.col("what") == SIZE).groupBy("lang").agg(F.sum("n").alias("n"))
    return stored(phrases, "phrases"), sizes


def _part(start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, absorbed_percent: int = 100, text_column: str = "text",
                 lang_column: str = "lang", chunk_bytes: int = COUNTED_BYTES) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language, two to five words long.

    ``a`` is how often the phrase occurs, at least ``least`` times, and ``n`` how
    many words the language has. Cut in two, the phrase scores
    1000 a n / (l r), rounded down, ``l`` and ``r`` being the occurrences of its parts;
    its weakest cut counts. A phrase goes if a longer one that contains it has at
    least ``absorbed_percent`` of its occurrences. ASCII letters count in lower
    case; null texts are empty, and documents without a language are ``und``.
    """
    phrases, sizes = frequent_phrases(docs, least, text_column, lang_column, chunk_bytes)
    several = phrases.where("words > 1")
    inner = F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("words") - 1),
        lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda start: _part(start, size)),
    )))
    within = several.where("words > 2").select("lang", inner.alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("_longer"))
    kept = several.join(within, ["lang", "phrase"], "left").where(
        F.col("_longer").isNull() | (100 * F.col("_longer") < absorbed_percent * F.col("f"))
    )
    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", F.col("f").alias("a"), "k", _part(1, F.col("k")).alias("_left"), _part(F.col("k") + 1, F.col("words") - F.col("k")).alias("_right")
    )
    for side, name in (("_left", "l"), ("_right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    a, l, r, n = (F.col(name).cast("decimal(19,0)") for name in ("a", "l", "r", "n"))
    score = F.call_function("div", a * n * F.lit(1000).cast("decimal(4,0)"), l * r)
    scored = cuts.join(sizes, "lang").withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # A language's best phrases are the best of its parts' best ones, so no task sorts all phrases of a language.
    ranked = weakest.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS)))
    for group in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
