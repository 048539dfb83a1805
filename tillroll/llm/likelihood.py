"""How likely each document is, by a language model trained on the corpus itself.

Word counts over the whole corpus come first; they give the plain score of a
text, word by word. A log-bilinear model then looks at the order of words. Its
symbols are the most frequent words, and classes of all others by their last two
letters. A rare word has its class's probability times its own share of the class,
so every text has a proper probability, whatever words it holds.

Each training document is learnt from once. Tasks train their own copies of the
model on their documents, which are averaged and trained on in the next step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.log_bilinear import CONTEXT, Model, Trainer, log_probabilities, log_sums, untrained
from tillroll.llm.occurrences import CHUNK_BYTES, Counted, Keyed, with_occurrences
from tillroll.llm.scratch import stored
from tillroll.llm.words import hashed_words, split_words

WORDS, CLASSES = 767, 256
#: Sixteenths of the training documents in each step; the model's first steps are short.
STEPS = (1, 3, 12)
SLICE_BYTES = 1 << 20
END = ""  # stands for the end of a text among the words, as no word is empty
UNSEEN = 0.1


def _endings(words: pa.Array) -> np.ndarray:
    """The class of each word: one of 256, by its last two letters."""
    ending = pc.utf8_slice_codeunits(words, -2)
    return (pd.util.hash_array(ending.to_numpy(zero_copy_only=False), categorize=False) % np.uint64(CLASSES)).astype(np.int64)


def count_words(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text",
                chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """What the corpus says about its words, in rows of three kinds (``what``).

    ``text``: a document with its ``tokens`` (words and one end), how many of them
    training documents have (``known``), and ``logs``, the sum of log10(c + 0.1)
    for the training documents' count c of each. ``word``: the most frequent words
    and their count (``tokens``). ``class``: the training ``tokens`` of each class
    and, in ``logs``, its distinct words. The latter two are to be added up.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"), held_out.alias("held_out"))

    def keys(frame: pd.DataFrame) -> Keyed:
        words, counts = split_words(frame["text"], lower=True)
        known = words.dictionary
        at = words.indices.to_numpy()
        row = np.repeat(np.arange(len(frame)), counts)
        learnt = ~frame["held_out"].to_numpy(bool)
        each = np.append(np.bincount(at, learnt[row], len(known)), learnt.sum())
        hashes = hashed_words(pa.concat_arrays([known, pa.array([END], known.type)]).dictionary_encode())
        return Keyed(hashes, np.array([len(hashes)]), each, (known, at, row, counts, each))

    def use(frame: pd.DataFrame, counted: Counted) -> pd.DataFrame:
        if frame.empty:
            return pd.DataFrame({name: [] for name in ("what", "id", "text", "held_out", "tokens", "known", "logs", "class")})
        words, at, row, counts, each = counted.more
        totals = counted.totals
        logs, known = np.log10(totals + UNSEEN), (totals > 0).astype(np.int64)
        texts = frame[["id", "text", "held_out"]].astype(object).assign(
            what="text", tokens=counts + 1, known=np.bincount(row, known[at], len(frame)).astype(np.int64) + known[-1],
            logs=np.bincount(row, logs[at], len(frame)) + logs[-1],
        )
        top = np.argsort(-totals[:-1], kind="stable")[:WORDS]
        top = top[totals[top] > 0]
        frequent = pd.DataFrame({"what": "word", "text": words.take(pa.array(top)).to_numpy(False), "tokens": totals[top]})
        # All the occurrences of a word together count it as one.
        ending, seen = _endings(words), np.maximum(totals[:-1], 1)
        classes = pd.DataFrame({
            "what": "class", "class": np.arange(CLASSES), "tokens": np.bincount(ending, each[:-1], CLASSES).astype(np.int64),
            "logs": np.bincount(ending, each[:-1] / seen, CLASSES),
        })
        found = pd.concat([texts, frequent, classes[classes["tokens"] > 0]]).astype({"what": object, "text": object})
        return found[["what", "id", "text", "held_out", "tokens", "known", "logs", "class"]]

    schema = f"what string, id {id_type}, text string, held_out boolean, tokens bigint, known bigint, logs double, class int"
    return with_occurrences(rows, "text", keys, use, schema, "id", chunk_bytes, most=1 << 62)


@dataclass(frozen=True)
class Symbols:
    """The model's symbols: the end of a text, frequent words, and classes of the others."""

    hashes: np.ndarray  # of the frequent words, sorted
    #: The training tokens of each symbol.
    tokens: np.ndarray
    #: log10 of what turns a word's count into its share of the symbol.
    scales: np.ndarray

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's symbol, the symbols before it, and which text it is from."""
        words, counts = split_words(texts, lower=True)
        known, hashes = words.dictionary, hashed_words(words.dictionary.dictionary_encode())
        kinds = 1 + len(self.hashes) + _endings(known)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            kinds = np.where(self.hashes[at] == hashes, 1 + at, kinds)
        # Ends stand between the texts, as many as the model looks back; the first of them is the end of the text before.
        row = np.repeat(np.arange(len(counts)), counts)
        line = np.zeros(len(row) + CONTEXT * len(counts) + 1, np.int64)
        places = np.arange(len(row)) + CONTEXT * (row + 1)
        line[places] = kinds[words.indices.to_numpy()] if len(row) else 0
        places = np.concatenate([places, np.cumsum(counts) + CONTEXT * np.arange(1, len(counts) + 1)])
        before = np.stack([line[places - k] for k in range(CONTEXT, 0, -1)], axis=1)
        return line[places], before, np.concatenate([row, np.arange(len(counts))])


def _symbols(counted: DataFrame, texts: int) -> Symbols:
    """The symbols by the counts of :func:`count_words`; a few hundred words and classes come to the driver."""
    words = counted.where("what = 'word'").groupBy("text").agg(F.max("tokens").alias("n"))
    words = words.orderBy(F.desc("n"), "text").limit(WORDS).collect()
    frequent = pa.array([row["text"] for row in words], pa.large_string())
    hashes, n = hashed_words(frequent.dictionary_encode()), np.array([row["n"] for row in words], np.int64)
    tokens, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in counted.where("what = 'class'").groupBy("class").agg(F.sum("tokens").alias("n"), F.sum("logs").alias("v")).collect():
        tokens[row["class"]], distinct[row["class"]] = row["n"], round(row["v"])
    ending = _endings(frequent) if len(frequent) else np.zeros(0, np.int64)
    tokens -= np.bincount(ending, n, CLASSES)
    distinct -= np.bincount(ending, minlength=CLASSES)
    order = np.argsort(hashes)
    whole = np.append(texts, n[order])
    scales = np.concatenate([-np.log10(whole + UNSEEN), -np.log10(tokens + UNSEEN * (distinct + 1))])
    return Symbols(hashes[order], np.append(whole, tokens), scales)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        upto = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False)) // SLICE_BYTES
        edges = [0, *np.flatnonzero(np.diff(upto)) + 1, len(upto)] if len(upto) else []
        for begin, end in zip(edges[:-1], edges[1:]):
            yield batch.slice(begin, end - begin)
            pa.default_memory_pool().release_unused()  # workers live on and would keep the memory of the largest text


def trained(texts: DataFrame, symbols: Symbols) -> Model:
    """The model after one pass over the ``texts``."""
    shares = (symbols.tokens + 1) / (symbols.tokens + 1).sum()
    model = untrained(shares)
    part = F.pmod(F.xxhash64("id", "text", F.lit("step")), F.lit(sum(STEPS)))
    upto = 0
    for step in STEPS:
        start = texts.sparkSession.sparkContext.broadcast((model, symbols, shares))

        def train(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            model, symbols, shares = start.value
            trainer, n = Trainer(model, shares), 0
            for batch in _slices(batches):
                tokens, before, _ = symbols.read(batch["text"])
                order = np.random.default_rng(n).permutation(len(tokens))
                trainer.learn(before[order], tokens[order])
                n += len(tokens)
            if n:
                flat = trainer.model.flat().astype(np.float64) * n
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat) + 1)), pa.array(np.append(flat, n))], ["at", "value"])

        chosen = texts.where((part >= upto) & (part < upto + step)).select("text")
        sums = chosen.mapInArrow(train, "at bigint, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
        if len(sums):
            flat = sums.sort_values("at")["value"].to_numpy()
            model = model.filled(flat[:-1] / flat[-1])
        upto += step
    return model


def score_documents(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text",
                    chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every document.

    Nothing is learnt from documents that are ``held_out``. Tokens are the words,
    ASCII letters in lower case, and one end; ``n_known`` of them stand in
    training documents, which have ``train_tokens`` in all. Both scores are log10
    of the text's probability: the base by word frequency, the other by the
    model. An empty or null text is an end alone.
    """
    counted = stored(count_words(docs, held_out, id_column, text_column, chunk_bytes), "counted-words")
    texts = counted.where("what = 'text'")
    learnt = texts.where("not held_out")
    total = learnt.agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("texts")).first()
    distinct = round(counted.where("what = 'class'").agg(F.sum("logs")).first()[0] or 0) + (total["texts"] > 0)
    symbols = _symbols(counted, total["texts"])
    model = trained(learnt, symbols)
    shared = docs.sparkSession.sparkContext.broadcast((model, log_sums(model), symbols))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, sums, symbols = shared.value
        for batch in _slices(batches):
            tokens, before, row = symbols.read(batch["text"])
            each = log_probabilities(model, sums, before, tokens) / np.log(10) + symbols.scales[tokens]
            found = np.bincount(row, each, len(batch)) + batch["logs"].to_numpy()
            columns = [batch[name] for name in ("id", "held_out", "tokens", "known", "logs")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found)], ["id", "held_out", "tokens", "known", "logs", "score"])

    id_type = docs.schema[id_column].dataType.simpleString()
    scored = texts.select("id", "text", "held_out", "tokens", "known", "logs").mapInArrow(
        score, f"id {id_type}, held_out boolean, tokens bigint, known bigint, logs double, score double"
    )
    scale = float(np.log10(total["tokens"] + UNSEEN * (distinct + 1)))
    return scored.select(
        F.col("id").alias(id_column), "held_out", F.col("tokens").alias("n_tokens"), F.col("known").alias("n_known"),
        F.lit(total["tokens"]).cast("bigint").alias("train_tokens"), (F.col("logs") - F.col("tokens") * F.lit(scale)).alias("base_score"), "score",
    )
