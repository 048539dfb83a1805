"""Keep the annual reports up to date with the extract files delivered so far.

A run does only what is new: it loads files that it has not seen, cleans the
rows of those loads, and reports from the stored clean table. Every step notes
what it has finished, so a run that was stopped is made up for by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import reports as r
from tillroll.operators.cleaning import clean_sales
from tillroll.plans.publishing import PROFIT_VIEW, SALES_VIEW, publish
from tillroll.plans.streams import OPEN_WRITERS, OPEN_YEARS
from tillroll.plans.tables import age_bands, extract_lines
from tillroll.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, RAW_COLUMNS, SUPERSEDED_COLUMNS
from tillroll.session import job_folder, session_setting
from tillroll.sources.ingest import load_deliveries, load_ids, loaded_rows, stored_or_empty

CLEAN, CLEANED = "clean_sales", "cleaned_loads"
LOAD_ID = T.StructField("load_id", T.StringType())


def _cleaned_loads(spark: SparkSession, out_dir: str) -> list[str]:
    rows = stored_or_empty(spark, f"{out_dir}/{CLEANED}", T.StructType([LOAD_ID]))
    return sorted({row["load_id"] for row in rows.collect()})  # one row a run


def clean_new_loads(spark: SparkSession, out_dir: str) -> list[str]:
    """Clean the rows of every load below ``out_dir`` that is not in the clean table yet; returns these loads.

    The clean table is partitioned by year, so that reports on some years read
    no others, and by load, so that a repeated run replaces what it had written.
    """
    done = set(_cleaned_loads(spark, out_dir))
    new = [load for load in load_ids(spark, out_dir) if load not in done]
    for load in new:
        # Rows move to their year before they are cleaned, without the columns that cleaning drops or adds.
        raw = loaded_rows(spark, out_dir, [load]).select(*RAW_COLUMNS).drop(*SUPERSEDED_COLUMNS).hint("rebalance", "Year")
        rows = clean_sales(raw).withColumn("load_id", F.lit(load))
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        with session_setting(spark, OPEN_WRITERS, OPEN_YEARS):  # a task need not sort its rows by year
            writer.partitionBy("Year", "load_id").parquet(f"{out_dir}/{CLEAN}")
        spark.createDataFrame([(load,)], T.StructType([LOAD_ID])).coalesce(1).write.mode("append").parquet(f"{out_dir}/{CLEANED}")
    return new


def stored_clean_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean rows of all loads that have been cleaned to the end."""
    rows = stored_or_empty(spark, f"{out_dir}/{CLEAN}", T.StructType([*CLEAN_SCHEMA.fields, LOAD_ID]))
    return rows.where(F.col("load_id").isin(_cleaned_loads(spark, out_dir))).select(*CLEAN_COLUMNS)


def sales_report_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, database: str = "default"
) -> DataFrame:
    """Load new extract files, clean what is new, and bring both annual reports up to date; returns them side by side.

    Unreadable lines are kept in quarantine with the loaded ones. The catalog's
    ``database`` keeps both reports as views, for later sessions to read.
    """
    out = out_dir or job_folder(spark, "sales_report_refresh", data_dir)
    load_deliveries(spark, extract_lines(spark, data_dir), out)
    clean_new_loads(spark, out)
    clean, bands = stored_clean_sales(spark, out), age_bands(spark, data_dir)
    sales = publish(spark, r.annual_sales_report(clean, bands), SALES_VIEW, out, "annual_sales_report", database)
    profit = publish(spark, r.annual_profit_report(clean, bands), PROFIT_VIEW, out, "annual_profit_report", database)
    return sales.join(profit, "Year").orderBy("Year")
