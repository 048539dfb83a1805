"""Strict schema reads, the text layout of the raw table, and report files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.plans.publishing import SALES_REPORT_SCHEMA, report_csv_roundtrip
from tillroll.plans.reports import annual_sales_report
from tillroll.sources.reports import read_report, write_report
from tillroll.sources.sales import CSV_OPTIONS, SchemaMismatchError, read_sales

from tests.builders import sale, sales
from tests.compare import same_rows


def test_parquet_with_a_retyped_column_fails(spark, scratch):
    sales(spark, [sale()]).withColumn("Day", F.col("Day").cast("bigint")).write.parquet(f"{scratch}/t")
    with pytest.raises(SchemaMismatchError, match="Day"):
        read_sales(spark, f"{scratch}/t")


def test_parquet_with_a_missing_column_fails(spark, scratch):
    sales(spark, [sale()]).drop("Revenue").write.parquet(f"{scratch}/t")
    with pytest.raises(SchemaMismatchError, match="Revenue"):
        read_sales(spark, f"{scratch}/t")


def test_csv_layout_reads_back_unchanged(spark, scratch):
    rows = [sale(), sale(Country=" Norvale ", Customer_Gender="m"), sale(Profit=None, Age_Group=None), sale()]
    df = sales(spark, rows)
    opts = {k: v for k, v in CSV_OPTIONS.items() if k in ("sep", "header", "nullValue", "timestampNTZFormat")}
    df.write.options(**opts).option("ignoreLeadingWhiteSpace", "false").option(
        "ignoreTrailingWhiteSpace", "false"
    ).csv(f"{scratch}/csv")
    back = read_sales(spark, f"{scratch}/csv", fmt="csv")
    assert same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in df.collect()])


def test_csv_with_wrong_header_fails(spark, scratch):
    sales(spark, [sale()]).withColumnRenamed("Day", "Dayz").write.options(sep=";", header=True).csv(f"{scratch}/csv")
    with pytest.raises(Exception):
        read_sales(spark, f"{scratch}/csv", fmt="csv").collect()


def test_report_file_round_trip_keeps_nulls_and_labels(spark, scratch):
    rows = [(2011, None, "%", 5, "%", 7, "%", 1, "%"), (2012, 10, "-20.00%", 5, "0.00%", 8, "14.29%", 2, "100.00%")]
    df = spark.createDataFrame(rows, SALES_REPORT_SCHEMA)
    write_report(df, f"{scratch}/r", order_by=["Year"])
    write_report(df, f"{scratch}/r", order_by=["Year"])  # replaces the earlier version
    text = "".join(open(p).read() for p in sorted(__import__("glob").glob(f"{scratch}/r/part-*")))
    assert text.splitlines()[0] == ";".join(SALES_REPORT_SCHEMA.names)
    assert text.splitlines()[1] == "2011;;%;5;%;7;%;1;%"
    assert read_report(spark, f"{scratch}/r", SALES_REPORT_SCHEMA).orderBy("Year").collect() == df.collect()


def test_report_csv_roundtrip_equals_the_report(spark, small_dir, scratch):
    back = report_csv_roundtrip(spark, small_dir, scratch).collect()
    assert back == annual_sales_report(spark, small_dir).collect()


def test_persisted_tables_are_replaced_on_rerun(spark, small_dir, scratch):
    import os

    from tillroll.plans.cleaning import clean_sales_table, sales_scan
    from tillroll.plans.tables import raw_sales

    n = raw_sales(spark, small_dir).count()
    for _ in range(2):
        assert sales_scan(spark, small_dir, f"{scratch}/raw").count() == n
        assert clean_sales_table(spark, small_dir, f"{scratch}/clean").count() == n
    years = sorted(p for p in os.listdir(f"{scratch}/clean") if p.startswith("Year="))
    assert years and "Year=2011" in years


def test_files_are_checked_where_only_spark_can_read_them(spark, scratch):
    from tillroll.plans.cleaning import sales_scan

    # A mount that exists in Hadoop's settings alone.
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.shop.link./data", f"file:{scratch}")
    for name, second in (("good", sale(Year=2015)), ("bad", None)):
        rows = sales(spark, [sale()])
        rows.write.parquet(f"{scratch}/{name}/sale_records.parquet")
        rows = sales(spark, [second]) if second else rows.drop("Revenue")
        rows.write.mode("append").parquet(f"{scratch}/{name}/sale_records.parquet")
    assert sales_scan(spark, "viewfs://shop/data/good", f"{scratch}/raw").count() == 2
    with pytest.raises(SchemaMismatchError, match="Revenue"):
        sales_scan(spark, "viewfs://shop/data/bad", f"{scratch}/raw")


def test_csv_keeps_quotation_marks(spark, scratch):
    row = sale(Country='"Norvale"', Product='12" "Bottle')
    options = {k: v for k, v in CSV_OPTIONS.items() if k in ("sep", "header", "nullValue", "timestampNTZFormat", "quote")}
    sales(spark, [row]).write.options(**options).csv(f"{scratch}/csv")
    assert [tuple(r) for r in read_sales(spark, f"{scratch}/csv", "csv").collect()] == [row]


def test_window_sums_keep_their_type(spark, small_dir):
    from tillroll.plans import reports

    assert dict(reports.cumulative_annual_profit(spark, small_dir).dtypes)["Cumulative_Profit"] == "decimal(28,0)"
    assert dict(reports.age_group_profit_share(spark, small_dir).dtypes)["Year_Profit"] == "decimal(28,0)"


def test_job_folders_outlive_the_session():
    from tillroll.session import job_folder

    class Context:
        def __init__(self, folder):
            self.folder = folder

        def getConf(self):
            return {}

        def getCheckpointDir(self):
            return self.folder

    class Session:
        def __init__(self, folder):
            self.sparkContext = Context(folder)

    first, second = (job_folder(Session(f"file:/shared/{run}"), "job", "/data") for run in ("6f1c", "a20b"))
    assert first == second and first.startswith("file:/shared/tillroll/")


def test_published_report_is_read_by_another_session(spark, small_dir, scratch):
    from tillroll.plans.publishing import annual_profit_report_published

    report = annual_profit_report_published(spark, small_dir, scratch, database="default").collect()
    assert spark.newSession().table("default.Annual_Profit_Report").collect() == report
