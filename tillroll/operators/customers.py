"""Who buys what: customer segments ranked, each product's target group, and how much a trait matters.

Everything is counted in one aggregation of the sale lines; rankings, shares
and statistics are then worked out on its few rows.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.percent import percent_hundredths
from tillroll.functions.text import canonical_label
from tillroll.operators.aggregates import sums
from tillroll.operators.reports import PROFIT, QTY, REVENUE, in_age_bands

SEGMENT_TRAITS = ["Age_Group", "Country", "Customer_Gender"]
TRAITS = ["Customer_Age", "Age_Group", "Customer_Gender", "Country", "State"]


def segment_ranking(clean: DataFrame) -> DataFrame:
    """Every customer segment with its totals and its rank by profit within the year.

    A segment is described by one, two or all three traits, named in
    ``Segment_By``. Traits outside it are NULL; inside it NULL is a value like
    any other. Ties share a rank, and a NULL profit ranks last.
    """
    measures = {"Units": QTY, "Revenue": REVENUE, "Profit": PROFIT}
    finest = sums(clean.where("Year is not null"), ["Year", *SEGMENT_TRAITS], measures)
    levels = [list(level) for n in (1, 2, 3) for level in combinations(SEGMENT_TRAITS, n)]
    # The levels are added up from the finest one; grouping() tells a NULL trait from one left out.
    used = F.array_compact(F.array(*(F.when(F.grouping(c) == 0, F.lit(c)) for c in SEGMENT_TRAITS)))
    totals = finest.groupingSets([["Year", *level] for level in levels], "Year", *SEGMENT_TRAITS).agg(
        F.array_join(used, ",").alias("Segment_By"),
        *(F.sum(name).cast(finest.schema[name].dataType).alias(name) for name in measures),
    )
    rank = F.rank().over(Window.partitionBy("Year", "Segment_By").orderBy(F.desc_nulls_last("Profit")))
    return totals.select("Year", "Segment_By", *SEGMENT_TRAITS, *measures, rank.alias("Profit_Rank"))


def product_target_groups(clean: DataFrame, bands: DataFrame) -> DataFrame:
    """Units of each product by age group, and how much more the group buys of it than of everything.

    ``Affinity`` is the group's share of the product's units as a percentage of
    its share of all units: 100 means no preference. ``Is_Target`` marks the
    group with the highest one per product; ties go to more units, then to the smaller name.
    """
    sold = in_age_bands(clean, bands).where("Product is not null")
    cells = sold.groupBy("Product", "Age_Group").agg(F.coalesce(F.sum(QTY), F.lit(0)).alias("Units"))
    groups = cells.groupBy("Age_Group").agg(F.sum("Units").alias("_group"))
    groups = groups.withColumn("_all", F.sum("_group").over(Window.partitionBy(F.lit(0))))  # four rows
    totals = cells.withColumn("_product", F.sum("Units").over(Window.partitionBy("Product"))).join(groups, "Age_Group")
    units, product, group, everything = (F.col(c).cast("decimal(19,0)") for c in ("Units", "_product", "_group", "_all"))
    hundredths = percent_hundredths(units * everything, product * group)
    affinity = (F.when(everything != 0, hundredths).cast("decimal(26,0)") / 100).cast("decimal(28,2)")
    best = Window.partitionBy("Product").orderBy(F.desc_nulls_last("Affinity"), F.desc("Units"), "Age_Group")
    target = F.col("Affinity").isNotNull() & (F.row_number().over(best) == 1)
    return totals.withColumn("Affinity", affinity).select("Product", "Age_Group", "Units", "Affinity", target.alias("Is_Target"))


def trait_relevance(raw: DataFrame) -> DataFrame:
    """How strongly each customer trait goes with the product bought: bias-corrected Cramér's V, from 0 for not at all.

    Labels that differ only in case, outer white space or Unicode form are one
    value. Lines without the trait or the product are left out. ``Association``
    is NULL where there are too few lines or values to tell.
    """
    counted = raw.where("Product is not null").groupingSets([[c, "Product"] for c in TRAITS], *TRAITS, "Product").agg(
        F.count(F.lit(1)).alias("lines")
    )
    texts = counted.select("Product", "lines", *(F.col(c).cast("string") for c in TRAITS))
    pairs = texts.unpivot(["Product", "lines"], TRAITS, "Trait", "value").where("value is not null")
    spelled = pairs.withColumns({"value": canonical_label("value"), "Product": canonical_label("Product")})
    cells = spelled.groupBy("Trait", "value", "Product").agg(F.sum("lines").alias("lines"))
    by_value = F.sum("lines").over(Window.partitionBy("Trait", "value")).cast("double")
    by_product = F.sum("lines").over(Window.partitionBy("Trait", "Product")).cast("double")
    shares = cells.withColumn("share", F.col("lines") / by_value * (F.col("lines") / by_product))
    table = shares.groupBy("Trait").agg(
        F.sum("lines").alias("n"), F.count_distinct("value").alias("r"), F.count_distinct("Product").alias("k"),
        F.sum("share").alias("shares"),
    )
    # The chi-squared statistic over all pairs, absent ones included, is n x (shares - 1).
    n, r, k = F.col("n"), F.col("r"), F.col("k")
    more = F.nullif(n - 1, F.lit(0))
    explained = F.greatest(F.lit(0.0), F.col("shares") - 1 - (r - 1) * (k - 1) / more)
    least = F.least(r - (r - 1) * (r - 1) / more, k - (k - 1) * (k - 1) / more) - 1
    association = F.when(more.isNotNull(), F.sqrt(explained / F.nullif(least, F.lit(0.0))))
    return table.select("Trait", n.alias("Lines"), r.alias("Trait_Values"), association.alias("Association"))
