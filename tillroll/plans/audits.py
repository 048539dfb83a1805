"""Audit and profiling jobs over the raw sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import quality as q
from tillroll.plans.tables import age_bands, raw_sales
from tillroll.schema import RAW_COLUMNS
from tillroll.session import job_folder
from tillroll.sources.sales import read_written, write_table

# Distinct-value profiles written next to the audit: name, columns, sort order.
PROFILES = {
    "genders": ["Customer_Gender"],
    "age_groups": ["Age_Group"],
    "products": ["Product"],
    "categories": ["Product_Category"],
    "sub_categories": ["Sub_Category"],
    "locations": ["Country", "State"],
}


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines missing a value in a field the analysis depends on."""
    return q.rows_with_nulls(raw_sales(spark, data_dir))


def totals_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines whose stored totals disagree with the recomputed ones."""
    return q.mismatched_totals(raw_sales(spark, data_dir))


def sales_quality_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flag failing raw lines and profile the label columns; returns the written flagged rows.

    Writes ``flagged`` (the failing lines with their issues) and ``profiles``
    (the distinct values of each profiled column set, partitioned by profile
    name, all from one scan) below ``out_dir``.  The clean table is not
    filtered by the audit.
    """
    out = out_dir or job_folder(spark, "sales_quality_audit", data_dir)
    raw = raw_sales(spark, data_dir)
    flagged = q.quality_issues(raw)
    write_table(flagged, f"{out}/flagged")
    write_table(q.value_profiles(raw, PROFILES), f"{out}/profiles", partition_by=["profile"])
    return read_written(spark, f"{out}/flagged", flagged.select(*RAW_COLUMNS, "issues").schema)


def read_profile(spark: SparkSession, audit_dir: str, name: str) -> DataFrame:
    """One distinct-value profile written by :func:`sales_quality_audit`."""
    return spark.read.parquet(f"{audit_dir}/profiles").where(F.col("profile") == name).select(*PROFILES[name])


def date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines whose stored timestamp is on another day than the rebuilt date."""
    return q.date_mismatches(raw_sales(spark, data_dir))


def age_group_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines whose age group does not fit the customer's age."""
    return q.age_group_mismatches(raw_sales(spark, data_dir), age_bands(spark, data_dir))


def duplicate_sale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines occurring more than once, with their number of copies."""
    return q.duplicate_rows(raw_sales(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels differing only in case, surrounding white space or Unicode form."""
    return q.label_variants(raw_sales(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's unit cost and price over the years."""
    return q.price_history(raw_sales(spark, data_dir))


def distinct_genders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer genders."""
    return q.distinct_values(raw_sales(spark, data_dir), ["Customer_Gender"])


def distinct_age_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct age groups."""
    return q.distinct_values(raw_sales(spark, data_dir), ["Age_Group"])


def distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct product names, ascending."""
    return q.distinct_values(raw_sales(spark, data_dir), ["Product"], [F.asc_nulls_first("Product")])


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct product categories."""
    return q.distinct_values(raw_sales(spark, data_dir), ["Product_Category"])


def distinct_sub_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct product sub-categories."""
    return q.distinct_values(raw_sales(spark, data_dir), ["Sub_Category"])


def distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct country and state pairs, ordered by country."""
    return q.distinct_values(raw_sales(spark, data_dir), ["Country", "State"], [F.asc_nulls_first("Country")])
