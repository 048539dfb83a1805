"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Every round hangs the larger neighbours of a node, then the smaller ones,
    on the smallest of them, until nothing changes. Long chains halve in each
    round. A hub's links are aggregated before they are shuffled, and the smallest
    nodes are stored before the links are joined with them: Spark then splits a
    hub's links over tasks.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = links.checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least")).checkpoint()
        links = (
            both.join(least, F.col("a") == F.col("node")).where("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        )
        links = links.checkpoint()
        least = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).checkpoint()
        links = (
            links.join(least, F.col("a") == F.col("node"))
            .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l"))
            .select("l.a", "l.b").where("a <> b").distinct().checkpoint()
        )
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
