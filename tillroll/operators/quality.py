"""Data-quality audits and value profiles of the raw sales table.

Audits never change the clean table; they report the raw rows that fail a
check, unchanged, so a person can look at them.  Row-level audits are narrow
filters (no shuffle).  Profiles are aggregations whose map-side partial
aggregate collapses repeated values before the shuffle.  Duplicate detection
shuffles the rows once, and groups whole rows only where their hash repeats.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import purchase_day
from tillroll.functions.text import canonical_label
from tillroll.operators.cleaning import line_totals
from tillroll.schema import AUDITED_COLUMNS, LABEL_COLUMNS, RAW_COLUMNS


def any_null(columns: Sequence[str]) -> Column:
    """True when at least one of ``columns`` is NULL (empty or blank text is not NULL)."""
    return reduce(or_, [F.col(c).isNull() for c in columns])


def rows_with_nulls(df: DataFrame, columns: Sequence[str] = AUDITED_COLUMNS) -> DataFrame:
    """Whole rows with a NULL in any of ``columns``; repeats kept."""
    return df.where(any_null(columns))


def totals_disagree() -> Column:
    """True when stored ``Cost``, ``Revenue`` or ``Profit`` differs numerically from the recomputed total.

    NULL is equal only to NULL; 12.00 equals 12.  Expects the recomputed
    ``Total_*`` columns next to the stored ones.
    """
    pairs = [("Cost", "Total_Cost"), ("Revenue", "Total_Revenue"), ("Profit", "Total_Profit")]
    return reduce(or_, [~F.col(stored).eqNullSafe(F.col(recomputed)) for stored, recomputed in pairs])


def mismatched_totals(raw: DataFrame) -> DataFrame:
    """Raw rows whose stored totals disagree with the recomputed ones, plus those recomputed totals."""
    return raw.withColumns(line_totals()).where(totals_disagree()).select(
        *RAW_COLUMNS, "Total_Cost", "Total_Revenue", "Total_Profit"
    )


def quality_issues(raw: DataFrame) -> DataFrame:
    """Raw rows failing at least one check, with ``issues``: the failed checks' names in a fixed order.

    The checks are ``null_field`` (an audited field is NULL), ``bad_date``
    (no purchase date can be built from day, month and year) and
    ``totals_mismatch`` (stored totals disagree with recomputed ones).
    """
    flags = F.array_compact(
        F.array(
            F.when(any_null(AUDITED_COLUMNS), F.lit("null_field")),
            F.when(purchase_day("Day", "Month", "Year").isNull(), F.lit("bad_date")),
            F.when(totals_disagree(), F.lit("totals_mismatch")),
        )
    )
    return (
        raw.withColumns(line_totals())
        .withColumn("issues", flags)
        .where(F.size("issues") > 0)
        .select(*RAW_COLUMNS, "issues")
    )


def date_mismatches(raw: DataFrame) -> DataFrame:
    """Rows whose stored timestamp falls on another day than the date rebuilt from its parts."""
    return (
        raw.withColumn("Purchase_Day", purchase_day("Day", "Month", "Year"))
        .where(F.to_date("Date") != F.col("Purchase_Day"))
        .select(*RAW_COLUMNS, "Purchase_Day")
    )


def age_group_mismatches(raw: DataFrame, bands: DataFrame) -> DataFrame:
    """Rows whose ``Age_Group`` is not the band that contains ``Customer_Age``.

    The band lookup is expanded to one row per whole age it covers, so the
    range lookup becomes an equi-join on the age.  The expansion is bounded by
    the bands' age span (151 ages for 0-150), small enough for the planner to
    broadcast, so the sales rows are not shuffled.
    """
    ages = bands.select(
        F.explode(F.sequence("min_age", "max_age")).alias("Customer_Age"),
        F.col("Age_Group").alias("Expected_Age_Group"),
    )
    return (
        raw.where(F.col("Customer_Age").isNotNull() & F.col("Age_Group").isNotNull())
        .join(ages, "Customer_Age", "left")
        .where(~F.col("Age_Group").eqNullSafe(F.col("Expected_Age_Group")))
        .select(*RAW_COLUMNS, "Expected_Age_Group")
    )


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """One row per group of identical raw rows (NULL equal to NULL) with ``Copies`` >= 2.

    Most rows are unique, so a map-side aggregate of whole rows would hold
    nearly its whole input and spill.  Rows are counted by a hash first, and
    only those whose hash repeats are grouped by every column, which also
    separates different rows with the same hash.  The join keeps just the
    repeated hashes in memory and passes the rows by them unsorted.  Copies
    still fold before the shuffles of both aggregates, and adaptive execution
    splits a large group's partition in the join.
    """
    row_hash = F.xxhash64(*RAW_COLUMNS)
    # Counted by year too, so that the join shuffles the repeated hashes anew: adaptive execution
    # splits the partition of a large group only between two shuffles.
    hashes = raw.groupBy("Year", row_hash.alias("__hash")).agg(F.count(F.lit(1)).alias("__rows"))
    repeated = hashes.where(F.col("__rows") >= 2).select("__hash")
    rows = raw.join(repeated.hint("shuffle_hash"), row_hash == F.col("__hash"), "left_semi")
    return rows.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("Copies")).where(F.col("Copies") >= 2)


def value_profiles(df: DataFrame, profiles: dict[str, Sequence[str]]) -> DataFrame:
    """Distinct values of several column sets in one pass, with ``profile`` naming the set of each row.

    One scan feeds all sets through grouping sets; ``grouping_id`` tells a
    NULL value from a column that is not part of the row's set.  The columns
    of other sets are NULL on a row.
    """
    columns = list(dict.fromkeys(c for cols in profiles.values() for c in cols))
    n = len(columns)

    def gid(cols: Sequence[str]) -> int:
        return sum(1 << (n - 1 - i) for i, c in enumerate(columns) if c not in cols)

    # The sets then expand distinct combinations, not every row.
    grouped = df.select(*columns).distinct().groupingSets([list(cols) for cols in profiles.values()], *columns).agg(
        F.grouping_id().alias("__gid")
    )
    name = F.lit(None).cast("string")
    for profile, cols in profiles.items():
        name = F.when(F.col("__gid") == gid(cols), F.lit(profile)).otherwise(name)
    return grouped.withColumn("profile", name).drop("__gid")


def distinct_values(df: DataFrame, columns: Sequence[str], order_by: Sequence[Column] | None = None) -> DataFrame:
    """Distinct values (or value combinations) of ``columns``, NULL counting as a value, compared exactly."""
    out = df.select(*columns).distinct()
    return out.orderBy(*order_by) if order_by else out


def label_variants(df: DataFrame, columns: Sequence[str] = LABEL_COLUMNS) -> DataFrame:
    """Labels of a column that share their canonical spelling with another distinct label.

    Label combinations are counted first, then unpivoted into (column, value)
    pairs; the canonical spelling (NFC, trimmed, lower case) is then computed
    once per distinct value, not per row.
    """
    rows = df.select(*[F.col(c).cast("string") for c in columns]).groupBy(*columns).agg(F.count(F.lit(1)).alias("__rows"))
    pairs = rows.unpivot(["__rows"], list(columns), "Column", "Value")
    counts = pairs.where(F.col("Value").isNotNull()).groupBy("Column", "Value").agg(F.sum("__rows").alias("Lines"))
    spelled = counts.withColumn("Canonical", canonical_label("Value"))
    variants = F.count(F.lit(1)).over(Window.partitionBy("Column", "Canonical"))
    return (
        spelled.withColumn("__spellings", variants)
        .where(F.col("__spellings") > 1)
        .select("Column", "Value", "Canonical", "Lines")
    )


def price_history(raw: DataFrame) -> DataFrame:
    """Each distinct (product, year, unit cost, unit price) with the number of rows carrying it."""
    keys = ["Product", "Year", "Unit_Cost", "Unit_Price"]
    return (
        raw.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("Lines"))
        .orderBy(*[F.asc_nulls_first(k) for k in ("Product", "Year", "Unit_Price")])
    )
