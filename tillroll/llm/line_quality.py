"""Quality rules for web documents: statistics of each text, and lines that many documents of a host share.

Menus, notices and licence lines recur on many documents of one host. They are
found by counting, per host, the distinct documents that hold a line; lines
above the limits are removed, and a document that loses most of its words is
rejected. Near copies of a text share most lines because they are one text, so
a group of them counts as one document. Everything runs in Spark's own
expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.scratch import stored
from tillroll.llm.words import GAP, SPACES, word_count, words

SYMBOLS = "#*$%&|<>"

# Near copies: at least so many percent of the sampled three-word windows in common.
SAMPLE = 64
COPY_PERCENT = 85
#: One for each lookup of near copies; orders the texts anew each time, so that each has other leaders.
LOOKUPS = [0x1B873593CC9E2D51, 0x2545F4914F6CDD1D, 0x38495AB5E6546B64, 0x4CF5AD432745937F, 0x52DCE729A5CB1E37, 0x6A09E667F3BCC908]


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules.

    A line is frequent when over ``min_documents`` distinct documents and over
    ``host_share`` of the host's distinct documents hold it; near copies are one.
    A document is rejected when it has fewer than ``min_words`` words, when over
    ``max_repeat_percent`` of its words stand in repeated three-word windows, or
    when over ``max_lost_percent`` of its words are in frequent lines.
    """

    min_documents: int = 10
    host_share: float = 0.01
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 50


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _line_key(line: Column) -> Column:
    """Hash of the line in lower case with single spaces."""
    return F.xxhash64(F.lower(F.regexp_replace(F.btrim(line, F.lit(SPACES)), GAP, " ")))


def _row_key(id_column: str, text_column: str, host_column: str) -> Column:
    return F.xxhash64(id_column, text_column, host_column)


def text_statistics(docs: DataFrame, id_column: str, text_column: str, host_column: str) -> DataFrame:
    """One row per document: the id, the host and statistics of the whole text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words in
    three-word windows that occur twice or more), ``text_key`` (hash of the
    text), ``row_key`` (hash of id, text and host), ``lines`` (key, words and
    position of each line with a word) and ``sample`` (the smallest hashes of
    three-word windows). Null text counts as empty.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    split = docs.select(
        F.col(id_column),
        F.col(host_column).alias("host"),
        F.xxhash64(text).alias("text_key"),
        _row_key(id_column, text_column, host_column).alias("row_key"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        F.filter(_lines(text), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("_lines"),
        words(text).alias("_words"),
    )
    n = F.size("_words")
    hashed = split.select(
        id_column, "host", "text_key", "row_key", "n_symbols",
        n.cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform(
            "_lines",
            lambda line, at: F.struct(_line_key(line).alias("key"), word_count(line).alias("words"), at.alias("at")),
        ).alias("lines"),
        F.transform("_words", lambda word: F.xxhash64(word)).alias("_words"),
    )
    # Hashes of the three-word windows, each beside its position, in hash order:
    # equal windows are neighbours.
    count = F.greatest(F.size("_words") - 2, F.lit(0))
    first, second, third = (F.slice("_words", F.lit(start), count) for start in (1, 2, 3))
    pairs = F.zip_with(first, second, lambda a, b: F.xxhash64(a, b))
    windows = hashed.withColumn("_windows", F.zip_with(pairs, third, lambda a, b: F.xxhash64(a, b))).drop("_words")
    ordered = windows.withColumn("sample", F.slice(F.sort_array(F.array_distinct("_windows")), 1, SAMPLE)).withColumn(
        "_windows",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.array_sort(F.transform("_windows", lambda window, at: F.struct(window.alias("key"), at.alias("at")))),
        ),
    )
    repeated = ordered.withColumn(
        "_windows",
        F.array_sort(
            F.transform(
                F.filter(
                    "_windows",
                    lambda window, at: F.coalesce(window["key"] == F.get("_windows", at + 1)["key"], F.lit(False))
                    | F.coalesce(window["key"] == F.get("_windows", at - 1)["key"], F.lit(False)),
                ),
                lambda window: window["at"],
            )
        ),
    )
    # Each repeated window covers three words, less what the next one covers too.
    covered = F.aggregate(
        "_windows",
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("sum")),
        lambda state, at: F.struct(at.alias("last"), (state["sum"] + F.least(at - state["last"], F.lit(3))).alias("sum")),
        lambda state: state["sum"],
    )
    return repeated.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint")).drop("_windows")


def near_copies(texts: DataFrame) -> DataFrame:
    """(node, component) for each of the ``texts`` (node, host, sample) that has near copies on its host.

    Every lookup puts texts together whose samples have the same four smallest
    hashes in a new order, and compares each with one leader. Pages that share
    a long template may meet there too, but differ in the rest of their samples.
    """

    def lookup(order: int) -> Column:
        smallest = F.slice(F.sort_array(F.transform("sample", lambda window: F.xxhash64(window, F.lit(order)))), 1, 4)
        return F.struct(F.xxhash64("host", F.lit(order), smallest).alias("key"), F.lit(order).alias("order"))

    keys = F.array(*map(lookup, LOOKUPS))
    places = texts.where(F.size("sample") > 0).select("node", F.explode(keys).alias("_at")).select("node", "_at.*")
    places = stored(places, "lookups")
    rank = F.col("node").bitwiseXOR(F.col("order"))
    leaders = places.groupBy(F.col("key").alias("_key")).agg(F.min(rank).alias("_first"), F.max(rank).alias("_last"))
    leaders = stored(leaders.where("_first < _last").select("_key", "_first"), "leaders")
    pairs = (
        places.join(leaders, F.col("key") == F.col("_key"))
        .select(F.col("node").alias("a"), F.col("_first").bitwiseXOR(F.col("order")).alias("b"))
        .where("a <> b").distinct()
    )
    left = texts.select(F.col("node").alias("a"), F.col("sample").alias("_a"))
    right = texts.select(F.col("node").alias("b"), F.col("sample").alias("_b"))
    both = stored(pairs.join(left, "a"), "pairs").join(right, "b")
    common = F.size(F.array_intersect("_a", "_b"))
    return components(both.where(100 * common >= COPY_PERCENT * F.greatest(F.size("_a"), F.size("_b"))).select("a", "b"))


def frequent_lines(measured: DataFrame, rules: LineRules) -> DataFrame:
    """(host, key) of the lines above the limits. Exact and near copies of a document count once."""
    texts = measured.dropDuplicates(["host", "text_key"])
    texts = stored(texts.select(F.xxhash64("host", "text_key").alias("text"), "host", "sample", "lines"), "texts")
    copies = near_copies(texts.withColumnRenamed("text", "node"))
    distinct = texts.join(copies, F.col("text") == F.col("node"), "left").select(
        "host", "lines", F.coalesce("component", "text").alias("group")
    )
    hosts = distinct.groupBy("host").agg(F.count_distinct("group").alias("_documents"))
    lines = (
        distinct.select("host", "group", F.explode("lines").alias("line"))
        .groupBy("host", F.col("line.key").alias("key"))
        .agg(F.count_distinct("group").alias("_holders"))
        .where(F.col("_holders") > rules.min_documents)
    )
    limit = F.col("_documents") * F.lit(rules.host_share)
    return (
        lines.withColumnRenamed("host", "_host")
        .join(hosts, F.col("_host").eqNullSafe(F.col("host")))
        .where(F.col("_holders") > limit)
        .select("host", "key")
    )


def judge(docs: DataFrame, rules: LineRules = LineRules(), id_column: str = "doc_id", text_column: str = "text",
          host_column: str = "source") -> DataFrame:
    """The verdict on each document, with its statistics and the frequent lines it holds.

    Returns one row per input row: the id, the statistics, ``row_key``,
    ``base_failed`` (too short or too repetitive), ``frequent`` (keys of its
    frequent lines, null if none) and ``kept``. Documents without a host share one.
    """
    measured = stored(text_statistics(docs, id_column, text_column, host_column), "statistics")
    frequent = frequent_lines(measured, rules).withColumnRenamed("host", "_host")
    held = measured.select("row_key", "host", F.explode("lines").alias("line"))
    lost = (
        held.join(frequent, (F.col("line.key") == F.col("key")) & F.col("host").eqNullSafe(F.col("_host")))
        .groupBy(F.col("row_key").alias("_key"))
        .agg(F.collect_set("line").alias("_lines"))  # of one document
        .select(
            "_key",
            F.array_distinct("_lines.key").alias("frequent"),
            F.aggregate("_lines", F.lit(0).cast("bigint"), lambda total, line: total + line["words"]).alias("_lost"),
        )
    )
    failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    depleted = 100 * F.coalesce("_lost", F.lit(0)) > rules.max_lost_percent * F.col("n_words")
    return (
        measured.drop("lines", "text_key", "sample")
        .join(lost, F.col("row_key") == F.col("_key"), "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & ~depleted)
        .drop("_key", "_lost", "host")
    )


def cleaned(docs: DataFrame, rules: LineRules = LineRules(), id_column: str = "doc_id", text_column: str = "text",
            host_column: str = "source") -> DataFrame:
    """The kept documents with all their columns, their frequent lines removed from the text."""
    kept = judge(docs, rules, id_column, text_column, host_column).where("kept")
    kept = kept.select(F.col("row_key").alias("_kept"), "frequent").dropDuplicates(["_kept"])
    rows = docs.select(_row_key(id_column, text_column, host_column).alias("_key"), F.struct("*").alias("_doc"))
    text = F.col("_doc")[text_column]
    rest = F.array_join(F.filter(_lines(text), lambda line: ~F.array_contains("frequent", _line_key(line))), "\n")
    text = F.when(F.col("frequent").isNull(), text).otherwise(rest)
    return rows.join(kept, F.col("_key") == F.col("_kept")).select(
        *(text.alias(name) if name == text_column else F.col("_doc")[name].alias(name) for name in docs.columns)
    )
