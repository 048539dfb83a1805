"""Publishing the annual reports: named views and ';'-separated report files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.operators import reports as r
from tillroll.plans.tables import age_bands, clean
from tillroll.session import job_folder
from tillroll.sources.reports import read_report, write_report

SALES_VIEW = "Annual_Sales_Report"
PROFIT_VIEW = "Annual_Profit_Report"


def _report_schema(measure: T.DataType, total_prefix: str, change_prefix: str) -> T.StructType:
    fields = [T.StructField("Year", T.IntegerType())]
    for _, suffix, name in r.REPORT_COHORTS:
        fields.append(T.StructField(f"{total_prefix}_{suffix}", measure))
        fields.append(T.StructField(f"{change_prefix}_{name}", T.StringType()))
    return T.StructType(fields)


SALES_REPORT_SCHEMA = _report_schema(T.LongType(), "Annual_Items_Sold", "Variation")
PROFIT_REPORT_SCHEMA = _report_schema(T.DecimalType(28, 0), "Annual_Profit", "Profit_Variation")


def register_reports(clean_sales: DataFrame, bands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Register both annual reports as temporary views and return them as read back by name.

    Views are lazy: each read of a view runs the report over the current data.
    """
    spark = clean_sales.sparkSession
    r.annual_sales_report(clean_sales, bands).createOrReplaceTempView(SALES_VIEW)
    r.annual_profit_report(clean_sales, bands).createOrReplaceTempView(PROFIT_VIEW)
    return spark.table(SALES_VIEW), spark.table(PROFIT_VIEW)


def write_reports(clean_sales: DataFrame, bands: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write both annual reports as report files below ``out_dir``; each replaces its earlier version."""
    sales_view, profit_view = register_reports(clean_sales, bands)
    sales_path, profit_path = f"{out_dir}/annual_sales_report", f"{out_dir}/annual_profit_report"
    write_report(sales_view, sales_path, order_by=["Year"])
    write_report(profit_view, profit_path, order_by=["Year"])
    return sales_path, profit_path


def report_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write both annual reports as files and return the sales report read back from its file."""
    out = out_dir or job_folder(spark, "report_csv_roundtrip", data_dir)
    sales_path, _ = write_reports(clean(spark, data_dir), age_bands(spark, data_dir), out)
    return read_report(spark, sales_path, SALES_REPORT_SCHEMA).orderBy("Year")


def publish(spark: SparkSession, report: DataFrame, view: str, out: str, name: str, database: str | None) -> DataFrame:
    """Compute a report once into a small table, then serve its view and its report file from that table.

    The report is a few rows; storing it means the sales rows are aggregated
    once, not once for the file and again for every read of the view. With
    ``database``, the catalog also keeps a view of that name in it, which other
    sessions of the same catalog can read.
    """
    table = f"{out}/{name}.parquet"
    report.coalesce(1).write.mode("overwrite").parquet(table)
    stored = spark.read.parquet(table).orderBy("Year")
    stored.createOrReplaceTempView(view)
    if database:
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{view}` AS SELECT * FROM parquet.`{table}` ORDER BY Year")
    write_report(spark.table(view), f"{out}/{name}", order_by=["Year"])
    return spark.table(view)


def annual_sales_report_published(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, database: str | None = None
) -> DataFrame:
    """The annual sales report, registered as a view and written as a report file; returns the view.

    The view ends with the session, unless ``database`` names where the catalog keeps it.
    """
    out = out_dir or job_folder(spark, "annual_sales_report", data_dir)
    report = r.annual_sales_report(clean(spark, data_dir), age_bands(spark, data_dir))
    return publish(spark, report, SALES_VIEW, out, "annual_sales_report", database)


def annual_profit_report_published(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, database: str | None = None
) -> DataFrame:
    """The annual profit report, registered as a view and written as a report file; returns the view.

    The view ends with the session, unless ``database`` names where the catalog keeps it.
    """
    out = out_dir or job_folder(spark, "annual_profit_report", data_dir)
    report = r.annual_profit_report(clean(spark, data_dir), age_bands(spark, data_dir))
    return publish(spark, report, PROFIT_VIEW, out, "annual_profit_report", database)


def report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register both annual reports as named views; returns the profit report read back by its name."""
    register_reports(clean(spark, data_dir), age_bands(spark, data_dir))
    return spark.table(PROFIT_VIEW)


def report_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write both annual reports as report files; returns the profit report read back from its file."""
    out = out_dir or job_folder(spark, "report_csv_export", data_dir)
    _, profit_path = write_reports(clean(spark, data_dir), age_bands(spark, data_dir), out)
    return read_report(spark, profit_path, PROFIT_REPORT_SCHEMA).orderBy("Year")
