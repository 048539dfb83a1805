"""Jobs that read, persist and clean the raw sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.aggregates import segment
from tillroll.operators.cleaning import (
    clean_sales,
    drop_superseded,
    with_line_totals,
    with_margin_label,
    with_month_number,
    with_purchase_date,
    with_purchase_day,
    with_unit_margin,
    with_unit_profit,
)
from tillroll.plans.tables import SALES_TABLE, clean, raw_sales, table_path
from tillroll.schema import CLEAN_SCHEMA, RAW_SCHEMA
from tillroll.session import job_folder
from tillroll.sources.sales import read_sales, read_written, write_table


def sales_scan(spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Read the raw sales table with its declared schema and persist it as the raw table for later jobs.

    Every file of the source must have that schema; later jobs rely on it.
    Returns the persisted table.  Without ``out_dir`` it goes below the
    session's shared folder.
    """
    source = table_path(data_dir, SALES_TABLE) if fmt == "parquet" else data_dir
    out = out_dir or f"{job_folder(spark, 'sales_scan', source)}/raw_sales"
    write_table(read_sales(spark, source, fmt, every_file=True), out)
    return read_written(spark, out, RAW_SCHEMA)


def clean_sales_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw sales and write the clean table partitioned by ``Year``, replacing an earlier run.

    Partitioning by year lets year-filtered reports prune whole folders.
    Returns the written table.
    """
    out = out_dir or f"{job_folder(spark, 'clean_sales', data_dir)}/clean_sales"
    write_table(clean_sales(raw_sales(spark, data_dir)), out, partition_by=["Year"])
    return read_written(spark, out, CLEAN_SCHEMA)


def strip_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw line's stored timestamp and its calendar date without the time of day."""
    return with_purchase_date(raw_sales(spark, data_dir)).select("Date", "Purchase_Date")


def unit_margin_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's unit margin as a label with a space before the sign (``'62.50 %'``)."""
    return with_margin_label(clean(spark, data_dir)).select(
        "Product", "Unit_Cost", "Unit_Price", "Unit_Profit_Percentuage_Label"
    )


def product_rows(spark: SparkSession, data_dir: str, product: str = "Canyon Bottle 750 ml", **equals: object) -> DataFrame:
    """All clean lines of one product (exact match), optionally narrowed by more equalities."""
    return segment(clean(spark, data_dir), Product=product, **equals)


def loss_making_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines sold at a loss (``Total_Profit`` below 0)."""
    return clean(spark, data_dir).where(F.col("Total_Profit") < 0)


def purchase_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw line's day, month name and year with the purchase date rebuilt from them."""
    return with_purchase_day(raw_sales(spark, data_dir)).select("Day", "Month", "Year", "Purchase_Day")


def month_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw line's rebuilt purchase date with ``Month`` replaced by its month number."""
    rows = with_month_number(with_purchase_day(raw_sales(spark, data_dir)))
    return rows.select("Day", "Month", "Year", "Purchase_Day")


def line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw line's quantity and unit values with the recomputed cost, revenue and profit."""
    rows = with_line_totals(raw_sales(spark, data_dir))
    return rows.select("Order_Quantity", "Unit_Cost", "Unit_Price", "Total_Cost", "Total_Revenue", "Total_Profit")


def drop_superseded_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines without the unreliable or superseded ``Date``, ``Profit``, ``Cost`` and ``Revenue``."""
    return drop_superseded(raw_sales(spark, data_dir))


def unit_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw line's product and unit values with the exact unit margin."""
    return with_unit_margin(raw_sales(spark, data_dir)).select(
        "Product", "Unit_Cost", "Unit_Price", "Unit_Profit_Percentuage"
    )


def unit_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw line's product and unit values with the unit profit truncated to an integer."""
    return with_unit_profit(raw_sales(spark, data_dir)).select("Product", "Unit_Cost", "Unit_Price", "Unit_Profit")
