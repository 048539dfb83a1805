"""From raw sale lines to the clean table.

Every step is a narrow projection, so the whole pipeline runs in one stage
with no shuffle, inside whole-stage code generation; rows are neither
filtered nor deduplicated (repeats are real input and are summed later).

* ``Purchase_Day`` is rebuilt from ``Day``, ``Month`` and ``Year``; the stored
  ``Date`` is unreliable and dropped.
* ``Month`` becomes the month number, so months sort in calendar order.
* Line totals are recomputed: quantity x unit cost and quantity x unit price,
  each rounded half away from zero to a whole amount *before* profit is taken
  as their difference.  The stored ``Cost``, ``Revenue`` and ``Profit`` are
  dropped as inconsistent.
* ``Unit_Profit_Percentuage`` is the exact unit margin to two places and
  ``Unit_Profit`` the unit profit truncated toward zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import purchase_day
from tillroll.functions.percent import percent, percent_label_or_bare
from tillroll.schema import CLEAN_COLUMNS, SUPERSEDED_COLUMNS, WHOLE_MONEY


def with_purchase_date(df: DataFrame) -> DataFrame:
    """Add ``Purchase_Date``: the calendar date of the stored ``Date``, time of day dropped."""
    return df.withColumn("Purchase_Date", F.to_date("Date"))


def with_purchase_day(df: DataFrame) -> DataFrame:
    """Add ``Purchase_Day`` rebuilt from ``Day``, month name and ``Year``; NULL if it cannot be built."""
    return df.withColumn("Purchase_Day", purchase_day("Day", "Month", "Year"))


def with_month_number(df: DataFrame) -> DataFrame:
    """Replace ``Month`` by the month number of ``Purchase_Day`` (NULL when there is no date)."""
    return df.withColumn("Month", F.month("Purchase_Day"))


def line_totals() -> dict[str, F.Column]:
    """Recomputed ``Total_Cost``, ``Total_Revenue`` and ``Total_Profit`` as ``decimal(18,0)``."""
    cost = F.round(F.col("Order_Quantity") * F.col("Unit_Cost"), 0).cast(WHOLE_MONEY)
    revenue = F.round(F.col("Order_Quantity") * F.col("Unit_Price"), 0).cast(WHOLE_MONEY)
    return {
        "Total_Cost": cost,
        "Total_Revenue": revenue,
        "Total_Profit": (revenue - cost).cast(WHOLE_MONEY),
    }


def with_line_totals(df: DataFrame) -> DataFrame:
    """Add the recomputed line totals."""
    return df.withColumns(line_totals())


def drop_superseded(df: DataFrame) -> DataFrame:
    """Drop ``Date``, ``Profit``, ``Cost`` and ``Revenue``."""
    return df.drop(*SUPERSEDED_COLUMNS)


def unit_margin() -> F.Column:
    """(price - cost) / price x 100, exact, half away from zero, two places; NULL for a zero price."""
    return percent(F.col("Unit_Price") - F.col("Unit_Cost"), F.col("Unit_Price"))


def with_unit_margin(df: DataFrame) -> DataFrame:
    """Add ``Unit_Profit_Percentuage``."""
    return df.withColumn("Unit_Profit_Percentuage", unit_margin())


def with_margin_label(df: DataFrame, source: str = "Unit_Profit_Percentuage") -> DataFrame:
    """Add ``Unit_Profit_Percentuage_Label``: ``'62.50 %'``, or ``' %'`` for a NULL margin."""
    return df.withColumn("Unit_Profit_Percentuage_Label", percent_label_or_bare(source, " %"))


def with_unit_profit(df: DataFrame) -> DataFrame:
    """Add ``Unit_Profit``: price - cost truncated toward zero to an integer."""
    return df.withColumn("Unit_Profit", (F.col("Unit_Price") - F.col("Unit_Cost")).cast("int"))


def clean_sales(raw: DataFrame) -> DataFrame:
    """The 20-column clean table, one row per raw row."""
    return (
        raw.transform(with_purchase_day)
        .transform(with_month_number)
        .transform(with_line_totals)
        .transform(drop_superseded)
        .transform(with_unit_margin)
        .transform(with_unit_profit)
        .select(*CLEAN_COLUMNS)
    )
