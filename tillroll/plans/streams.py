"""Streaming jobs run to completion over a data folder.

Each function runs its query with an available-now trigger (process what has
landed, then stop) and returns the table the query maintains.  State and
output live below the session's shared folder unless ``out_dir`` is given,
so a second run resumes from the checkpoint and adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.tables import EXTRACT_TABLE, SALES_TABLE, table_path
from tillroll.schema import CLEAN_SCHEMA
from tillroll.session import job_folder, session_setting
from tillroll.sources.ingest import loaded_rows
from tillroll.sources.sales import read_written
from tillroll.streaming import sales as s


OPEN_WRITERS, OPEN_YEARS = "spark.sql.maxConcurrentOutputFileWriters", "16"
LANDINGS = "Country string, Purchase_Day date, Units bigint, landing bigint"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def clean_sales_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean raw rows as they arrive into the Year-partitioned clean table; returns that table.

    Each task keeps a file open for every year it meets, so it holds encoded
    rows instead of sorting all its rows by year first. A task that meets more
    than ``OPEN_YEARS`` years sorts the rest.
    """
    out = out_dir or job_folder(spark, "clean_sales_stream", data_dir)
    source = table_path(data_dir, SALES_TABLE)
    with session_setting(spark, OPEN_WRITERS, OPEN_YEARS):  # read whenever a batch is written
        _run(s.start_clean_sales(spark, source, f"{out}/clean_sales", f"{out}/checkpoint", available_now=True))
    return read_written(spark, f"{out}/clean_sales", CLEAN_SCHEMA)


def annual_totals_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Yearly profit and units kept current as raw rows arrive; returns the totals table."""
    out = out_dir or job_folder(spark, "annual_totals_stream", data_dir)
    source = table_path(data_dir, SALES_TABLE)
    _run(s.start_annual_totals(spark, source, f"{out}/annual_totals", f"{out}/checkpoint", available_now=True))
    return (
        spark.read.parquet(f"{out}/annual_totals")
        .select("Year", "Annual_Profit", "Annual_Items_Sold")
        .orderBy(F.asc_nulls_first("Year"))
    )


def extract_ingest_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load extract files continuously as they land; returns all loaded rows."""
    out = out_dir or job_folder(spark, "extract_ingest_stream", data_dir)
    source = table_path(data_dir, EXTRACT_TABLE)
    _run(s.start_extract_loader(spark, source, f"{out}/loaded", f"{out}/checkpoint", available_now=True))
    return loaded_rows(spark, f"{out}/loaded")


def daily_units_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, lateness_days: int = 3) -> DataFrame:
    """Daily units per country by purchase day, with late units and whether the day is closed."""
    out = out_dir or job_folder(spark, "daily_units_stream", data_dir)
    source = table_path(data_dir, SALES_TABLE)
    _run(s.start_daily_units(spark, source, f"{out}/landings", f"{out}/checkpoint", available_now=True))
    landings = spark.read.schema(LANDINGS).parquet(f"{out}/landings")
    return s.daily_units(landings, lateness_days)
