"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed pseudo-random key. A source gives its documents
whole passes and, for the rest of its target, those with a key below a
threshold. The threshold comes from histograms of sizes by key range: find the
range in which the running total crosses the budget, then look only at that
range, more finely. A larger target always contains the smaller one's choice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.scratch import stored

KEY_BITS, STEP_BITS = 48, 12


def targets(sources: DataFrame, max_passes: int) -> DataFrame:
    """Adds ``target``: the total of ``source_size`` shared by ``weight``, at most ``max_passes`` of each source.

    What sources cannot take goes to the others by weight. Ordered by how soon
    a source is full, the level at which the total is used up is the highest
    that any prefix of full sources leaves to the rest.
    """
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("_full") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def left(column: str) -> Column:
        return F.sum(column).over(everything) - F.coalesce(F.sum(column).over(before), F.lit(0))

    spent = F.coalesce(F.sum("_full").over(before), F.lit(0))
    return (
        sources.withColumn("_full", F.col("source_size") * F.lit(float(max_passes)))
        .withColumn("_level", (F.sum("source_size").over(everything) - spent) / left("weight"))
        .withColumn("target", F.least("_full", F.max("_level").over(everything) * F.col("weight")))
        .drop("_full", "_level")
    )


def thresholds(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds ``passes`` and ``below``: how often a source gives all it has, and the key limit of its last pass."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = plan.withColumn("passes", whole.cast("bigint"))
    edge = plan.select(
        F.col("source").alias("_source"),
        F.lit(0).cast("bigint").alias("_range"),
        (F.col("target") - F.col("passes") * F.col("source_size")).alias("_budget"),
    )
    for low in range(KEY_BITS - STEP_BITS, -1, -STEP_BITS):
        in_source = Window.partitionBy("_source").orderBy("_next")
        totals = (
            sized.join(
                edge,
                F.col("source").eqNullSafe(F.col("_source"))
                & (F.shiftright("key", low + STEP_BITS) == F.col("_range")),
            )
            .groupBy("_source", "_budget", F.shiftright("key", low).alias("_next"))
            .agg(F.sum("size").alias("_size"))
            .withColumn("_upto", F.sum("_size").over(in_source))
            .withColumn("_end", F.lead("_next").over(in_source).isNull())
            .where((F.col("_upto") >= F.col("_budget")) | F.col("_end"))
        )
        # The first range that reaches the budget; the last one if rounding leaves it just short.
        edge = totals.groupBy("_source").agg(
            F.min("_next").alias("_range"),
            F.min_by(F.col("_budget") - F.col("_upto") + F.col("_size"), "_next").alias("_budget"),
            F.min_by("_size", "_next").alias("_last"),
        )
    # One key is left: take it if that brings the source closer to its target.
    below = F.col("_range") + (F.col("_last") < 2 * F.col("_budget")).cast("bigint")
    edge = edge.select("_source", below.alias("below"))
    return plan.join(edge, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def _keyed(docs: DataFrame, size: Column, id_column: str, source_column: str) -> DataFrame:
    return docs.select(
        F.col(source_column).alias("source"),
        size.cast("bigint").alias("size"),
        F.xxhash64(id_column).bitwiseAND(F.lit((1 << KEY_BITS) - 1)).alias("key"),
        F.struct("*").alias("_doc"),
    )


def _with_copies(keyed: DataFrame, sized: DataFrame, weights: DataFrame, max_passes: int) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``copies`` to rows (source, size, key); ``sized`` has the same rows stored."""
    given = weights.select(F.col("source").alias("_given"), "weight")
    sources = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(given, F.col("source").eqNullSafe(F.col("_given")), "left")
        .drop("_given")
    )
    weighted = targets(sources.where("weight > 0"), max_passes)
    plan = stored(thresholds(sized, weighted), "mix").withColumnRenamed("source", "_source")
    copies = F.least(F.col("passes") + (F.col("key") < F.col("below")).cast("bigint"), F.lit(max_passes))
    return keyed.join(plan, F.col("source").eqNullSafe(F.col("_source")), "left").withColumns({
        "source_size": F.coalesce("source_size", F.lit(0)),
        "target": F.coalesce("target", F.lit(0.0)),
        "copies": F.coalesce(copies, F.lit(0)).cast("bigint"),
    })


def mix(docs: DataFrame, weights: DataFrame, size: Column, id_column: str = "doc_id",
        source_column: str = "source", max_passes: int = 3) -> DataFrame:
    """How many copies of each document a mix by source weight takes.

    ``weights`` has (source, weight), one row per source, null allowed.
    Returns one row per input row: the id, ``source``, ``size``,
    ``source_size``, ``target`` and ``copies`` (0 to ``max_passes``). Rows of
    equal id are taken together. An empty table gives an empty result; a
    source without weight is left out of the mix with a target of 0.
    """
    keyed = _keyed(docs, size, id_column, source_column)
    sized = stored(keyed.select(F.col("_doc")[id_column].alias("id"), "source", "size", "key"), "sized")
    return _with_copies(sized, sized, weights, max_passes).select(
        F.col("id").alias(id_column), "source", "size", "source_size", "target", "copies"
    )


def mixed(docs: DataFrame, weights: DataFrame, size: Column, id_column: str = "doc_id",
          source_column: str = "source", max_passes: int = 3) -> DataFrame:
    """The mix itself: every row of ``docs`` with all its columns, as often as ``mix`` takes it."""
    keyed = _keyed(docs, size, id_column, source_column)
    sized = stored(keyed.select("source", "size", "key"), "sized")
    taken = _with_copies(keyed, sized, weights, max_passes).where("copies > 0")
    return taken.select("_doc", F.explode(F.sequence(F.lit(1), "copies"))).select("_doc.*")


def cycled_weights(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), source_column: str = "source") -> DataFrame:
    """(source, weight) for the sources in code-point order, null last, taking the weights in turn."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    return (
        docs.select(F.col(source_column).alias("source")).distinct()
        .select("source", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).alias("weight"))
    )
