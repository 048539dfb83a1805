"""Where the jobs find their input tables.

A data folder holds one Parquet table per name: ``sale_records`` (raw sale
lines), ``extract_lines`` (landed extract files, one row per line) and
``age_bands`` (the four customer age groups).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import clean_sales
from tillroll.schema import CLEAN_SCHEMA
from tillroll.sources.sales import read_age_bands, read_extract_lines, read_sales, read_written

SALES_TABLE = "sale_records"
EXTRACT_TABLE = "extract_lines"
AGE_BANDS_TABLE = "age_bands"


class DataFolder(str):
    """A data folder's path, with stored tables that jobs read in place of its own.

    ``raw_table`` replaces ``sale_records``; ``clean_table``, as written by
    :func:`tillroll.plans.cleaning.clean_sales_table`, saves cleaning the raw
    lines for every report, and its folders by year are pruned.
    """

    raw_table: str | None
    clean_table: str | None

    def __new__(cls, path: str, raw_table: str | None = None, clean_table: str | None = None) -> DataFolder:
        folder = super().__new__(cls, path)
        folder.raw_table, folder.clean_table = raw_table, clean_table
        return folder


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sales(spark, getattr(data_dir, "raw_table", None) or table_path(data_dir, SALES_TABLE))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table computed from the raw one.

    Cleaning is a narrow projection fused into the scan's stage, and column
    pruning means each report reads only the raw columns it needs.  A
    :class:`DataFolder` with a stored clean table gives that instead.
    """
    if stored := getattr(data_dir, "clean_table", None):
        return read_written(spark, stored, CLEAN_SCHEMA)
    return clean_sales(raw_sales(spark, data_dir))


def age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_age_bands(spark, table_path(data_dir, AGE_BANDS_TABLE))


def extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract_lines(spark, table_path(data_dir, EXTRACT_TABLE))
