"""Repairs of raw sale lines: one spelling per label, gaps filled from what other lines say.

What to put in place of a value is worked out on distinct values, never on
lines. Callers store these small tables (see :mod:`tillroll.plans.repairs`), so
the planner knows their size and broadcasts them: the lines are then neither
shuffled nor sorted. A lookup that has grown too large to broadcast becomes an
ordinary shuffled join.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_name, purchase_day
from tillroll.functions.text import canonical_label
from tillroll.schema import LABEL_COLUMNS, MONEY, RAW_COLUMNS

REPAIRED_LABELS = [c for c in RAW_COLUMNS if c in LABEL_COLUMNS and c != "Month"]

#: Columns that decide each other's repair. Their combinations do not grow with the lines.
RELATED = {
    "customers": ["Customer_Age", "Age_Group"],
    "genders": ["Customer_Gender"],
    "places": ["Country", "State"],
    "goods": ["Product_Category", "Sub_Category", "Product"],
}


def _changed(before: dict[str, Column], after: dict[str, Column]) -> Column:
    """Names of the columns whose value is another one now, in the order of ``after``."""
    return F.array_compact(F.array(*(F.when(~before[c].eqNullSafe(value), F.lit(c)) for c, value in after.items())))


# ---------------------------------------------------------------- labels


def label_combinations(raw: DataFrame) -> DataFrame:
    """Each combination of related labels (``related`` names the set) with the number of ``rows`` that hold it.

    One scan counts all sets. Columns outside a row's set are NULL.
    """
    columns = [c for related in RELATED.values() for c in related]
    found = raw.groupingSets(list(RELATED.values()), *columns).agg(
        F.grouping_id().alias("_set"), F.count(F.lit(1)).alias("rows")
    )
    name = F.lit(None).cast("string")
    for related, inside in RELATED.items():
        mask = sum(1 << i for i, c in enumerate(reversed(columns)) if c not in inside)
        name = F.when(F.col("_set") == mask, F.lit(related)).otherwise(name)
    return found.withColumn("related", name).drop("_set")


def spellings(combinations: DataFrame, bands: DataFrame) -> DataFrame:
    """(column, value, spelling): how each label is to be written.

    Values that differ only in case, outer white space or Unicode form are one
    label. An age group is spelled as in the band table; any other label takes
    the spelling of most lines, ties going to the smallest.
    """
    values = combinations.unpivot(["rows"], REPAIRED_LABELS, "column", "value").where("value is not null")
    known = bands.select(F.lit(0).alias("rows"), F.lit("Age_Group").alias("column"), F.col("Age_Group").alias("value"))
    counted = (
        values.withColumn("known", F.lit(False)).unionByName(known.withColumn("known", F.lit(True)))
        .groupBy("column", "value").agg(F.sum("rows").alias("rows"), F.max("known").alias("known"))
    )
    best = Window.partitionBy("column", "canonical").orderBy(F.desc("known"), F.desc("rows"), "value")
    return counted.withColumn("canonical", canonical_label("value")).select(
        "column", "value", F.first("value").over(best).alias("spelling")
    )


def _only(value: str, of: str) -> Column:
    """The one value that goes with ``of``; NULL if there are several or none."""
    same = Window.partitionBy("related", of)
    only = F.when(F.min(value).over(same) == F.max(value).over(same), F.min(value).over(same))
    return F.coalesce(value, F.when(F.col(of).isNotNull(), only))


def label_repairs(combinations: DataFrame, spelled: DataFrame, bands: DataFrame) -> DataFrame:
    """The combinations with ``new_`` columns: every label in its one spelling, gaps filled where the rest decides them.

    A missing age group comes from the age, a missing country from the state,
    and a missing category or sub-category from the product, if all lines with
    that state or product agree on it.
    """
    fixed = combinations.withColumns({f"old_{c}": F.col(c) for c in REPAIRED_LABELS})
    for column in REPAIRED_LABELS:
        own = spelled.where(F.col("column") == column).select(F.col("value").alias(column), F.col("spelling").alias("_new"))
        fixed = fixed.join(own, column, "left").withColumn(column, F.col("_new")).drop("_new")
    ages = bands.select(F.explode(F.sequence("min_age", "max_age")).alias("Customer_Age"), F.col("Age_Group").alias("_band"))
    ages = ages.groupBy("Customer_Age").agg(F.min("_band").alias("_band"))
    filled = fixed.join(ages, "Customer_Age", "left").withColumns({
        "Age_Group": F.coalesce("Age_Group", "_band"),
        "Country": _only("Country", of="State"),
        "Product_Category": _only("Product_Category", of="Product"),
        "Sub_Category": _only("Sub_Category", of="Product"),
    })
    return filled.select(
        "related", "Customer_Age", *(F.col(f"old_{c}").alias(c) for c in REPAIRED_LABELS),
        *(F.col(c).alias(f"new_{c}") for c in REPAIRED_LABELS),
    )


def with_repaired_labels(raw: DataFrame, repairs: DataFrame) -> DataFrame:
    """Every raw line with its labels repaired, and ``Repaired``: the names of the columns changed, in table order."""
    lines = raw
    for related, columns in RELATED.items():
        new = [f"new_{c}" for c in columns if c in REPAIRED_LABELS]
        lookup = repairs.where(F.col("related") == related).select(*(F.col(c).alias(f"_{c}") for c in columns), *new)
        same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns))
        lines = lines.join(lookup, same, "left").drop(*(f"_{c}" for c in columns))
    after = {c: F.col(f"new_{c}") for c in REPAIRED_LABELS}
    changed = _changed({c: F.col(c) for c in after}, after).alias("Repaired")
    return lines.select(*(after.get(c, F.col(c)).alias(c) for c in RAW_COLUMNS), changed)


# ---------------------------------------------------------------- dates and unit values

DATE_PARTS = ["Day", "Month", "Year"]
UNIT_VALUES = ["Unit_Cost", "Unit_Price"]


def _with_dates(raw: DataFrame) -> DataFrame:
    """Adds ``new_Day``, ``new_Month`` and ``new_Year``, and the ``Purchase_Day`` that they give.

    Parts that give no date are replaced by those of the stored ``Date``, if there is one.
    """
    stored = F.to_date("Date")
    dated = raw.withColumn("_built", purchase_day("Day", "Month", "Year"))  # a step of its own, so that it is built once
    wrong = F.col("_built").isNull() & stored.isNotNull()
    parts = {"Day": F.day(stored), "Month": month_name(F.month(stored)), "Year": F.year(stored)}
    new = {f"new_{c}": F.when(wrong, part).otherwise(F.col(c)) for c, part in parts.items()}
    return dated.withColumns({**new, "Purchase_Day": F.coalesce("_built", stored)}).drop("_built")


def known_unit_values(raw: DataFrame) -> DataFrame:
    """(Product, Purchase_Day, known_Unit_Cost, known_Unit_Price): what a unit cost and sold for on each day with sales.

    This is the value of the latest day up to then that has one, else of the
    first day after it. Free items (0) say nothing. Where a day has several
    values, the one on most lines holds, then the smallest.
    """
    counts = (
        _with_dates(raw).where("Product is not null and Purchase_Day is not null")
        .groupBy("Product", "Purchase_Day", *UNIT_VALUES).agg(F.count(F.lit(1)).alias("lines"))
    )
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("unit"), F.col(c).alias("value")) for c in UNIT_VALUES)))
    values = counts.select("Product", "Purchase_Day", "lines", values.alias("u")).groupBy("Product", "Purchase_Day", "u").agg(
        F.sum("lines").alias("lines")
    )
    # The largest of (lines, -value) is the most frequent value, then the smallest.
    days = values.groupBy("Product", "Purchase_Day").agg(*(
        F.max(F.when((F.col("u.unit") == c) & (F.col("u.value") != 0), F.struct("lines", (-F.col("u.value")).alias("less")))).alias(c)
        for c in UNIT_VALUES
    ))
    days = days.select("Product", "Purchase_Day", *((-F.col(c)["less"]).cast(MONEY).alias(c) for c in UNIT_VALUES))
    # Both windows grow from one end, so each row is taken up once.
    before, after = (
        Window.partitionBy("Product").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        for order in (F.asc("Purchase_Day"), F.desc("Purchase_Day"))
    )
    return days.select("Product", "Purchase_Day", *(
        F.coalesce(F.last(c, ignorenulls=True).over(before), F.last(c, ignorenulls=True).over(after)).alias(f"known_{c}")
        for c in UNIT_VALUES
    ))


def with_completed_values(raw: DataFrame, known: DataFrame) -> DataFrame:
    """Every raw line with missing dates and unit values filled, and ``Filled``: the names of the columns changed."""
    days = known.select(F.col("Product").alias("_product"), F.col("Purchase_Day").alias("_day"), *(f"known_{c}" for c in UNIT_VALUES))
    same = (F.col("Product") == F.col("_product")) & (F.col("Purchase_Day") == F.col("_day"))
    lines = _with_dates(raw).join(days, same, "left")
    after = {c: F.col(f"new_{c}") for c in DATE_PARTS} | {c: F.coalesce(c, f"known_{c}") for c in UNIT_VALUES}
    changed = _changed({c: F.col(c) for c in after}, after).alias("Filled")
    return lines.select(*(after.get(c, F.col(c)).alias(c) for c in RAW_COLUMNS), changed)
