"""Cut a corpus into contiguous shards of equal bytes by global prefix sums.

Documents are put into key order in parts. Each part's total gives the offset
at which it starts in the whole corpus; adding the running sum inside the part
gives every document its place, and so its shard, without a global sort in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.scratch import stored


def with_places(rows: DataFrame, order: list[str], size: str | None = None) -> DataFrame:
    """Adds ``_place``, each row's number (from 0) in the order of the columns over the whole table.

    With ``size`` also ``_before``, the total size of all earlier rows, and
    ``_total``. Rows are sorted in parts; the totals of the parts, one row for
    each, make places and sizes global. Rows must not differ where all columns
    of ``order`` are equal, or their places may change.
    """
    size_of = F.col(size) if size else F.lit(0)
    parts = stored(rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "parts")
    totals = parts.groupBy("_part").agg(F.sum(size_of).alias("_sizes"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "_part",
        F.coalesce(F.sum("_sizes").over(earlier), F.lit(0)).alias("_size"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_row"),
        F.sum("_sizes").over(Window.partitionBy()).alias("_total"),
    )
    within = Window.partitionBy("_part").orderBy(*order)
    upto = F.sum(size_of).over(within.rowsBetween(Window.unboundedPreceding, 0))
    placed = parts.withColumn("_upto", upto).withColumn("_number", F.row_number().over(within)).join(starts, "_part")
    place = (F.col("_row") + F.col("_number") - 1).alias("_place")
    if not size:
        return placed.select(*rows.columns, place)
    return placed.select(*rows.columns, place, (F.col("_size") + F.col("_upto") - size_of).alias("_before"), "_total")


def sharded(docs: DataFrame, shards: int, size: Column, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in id order within the shard).

    Columns of these names are replaced. A document belongs to the shard in
    whose byte range its middle lies, so two shards differ by less than the
    size of their longest documents. Sizes must be positive. Null ids come
    first; rows of equal id are neighbours.
    """
    rows = docs.select(
        F.col(id_column).alias("_id"),
        size.cast("bigint").alias("_size_of"),
        F.xxhash64(*docs.columns).alias("_hash"),
        F.struct("*").alias("_doc"),
    )
    placed = with_places(rows, ["_id", "_size_of", "_hash"], "_size_of")
    middle = F.col("_before") + F.col("_size_of") / 2
    shard = F.least(F.floor(middle * shards / F.col("_total")), F.lit(shards - 1)).cast("int")
    placed = placed.withColumn("_shard", shard)
    first = placed.groupBy("_shard").agg(F.min("_place").alias("_first"))
    return placed.join(F.broadcast(first), "_shard").select(  # one row per shard
        *(F.col("_doc")[name].alias(name) for name in docs.columns if name not in ("shard", "slot")),
        F.col("_shard").alias("shard"),
        (F.col("_place") - F.col("_first")).alias("slot"),
    )
