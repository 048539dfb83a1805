"""Cheap estimates for very large tables: distinct counts, quantiles and top products.

All three are single-pass aggregations with mergeable partial states, so a
product or country holding a large share of all rows costs one small sketch
per input partition, never one task holding its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation for distinct counts.  At 1% the
# sketch has 2^14 registers (about 16 KB per group) and, for the few hundred
# products a country buys, the estimate is exact in practice.
DISTINCT_RSD = 0.01

# Quantile sketch accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, by: list[str], column: str, out: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct non-NULL ``column`` values per group of ``by``."""
    return df.groupBy(*by).agg(F.approx_count_distinct(column, rsd).alias(out))


def approx_quantiles(
    df: DataFrame, by: list[str], column: str, quantiles: dict[str, float], accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimated quantiles of ``column`` per group; each is a value of the group, NULL when it has none."""
    probs = list(quantiles.values())
    sketch = df.groupBy(*by).agg(F.percentile_approx(column, probs, accuracy).alias("__q"))
    return sketch.select(*by, *[F.col("__q")[i].alias(name) for i, name in enumerate(quantiles)])


def heavy_products(df: DataFrame, share: float = 0.015, measure: str = "Order_Quantity") -> DataFrame:
    """Products whose summed ``measure`` is at least ``share`` of the total over all rows.

    Per-product sums come from one hash aggregate (partial sums per input
    partition, then one row per product), and the grand total is a scalar
    subquery over those few rows, so the threshold needs no second pass over
    the sales rows and no driver round trip.  The sums are exact; the default
    share sits between the 1% a product must exceed to be listed and the 2%
    above which it must be.
    """
    units = df.groupBy("Product").agg(F.sum(measure).alias("Units"))
    total = units.agg(F.sum("Units")).scalar()
    return units.where(F.col("Units") >= total * F.lit(share))
