"""Estimate and forecast jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import estimates as e
from tillroll.operators import forecast as f
from tillroll.operators.reports import in_age_bands
from tillroll.plans.tables import age_bands, clean, raw_sales


def approx_distinct_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct products each country buys."""
    return e.approx_distinct(raw_sales(spark, data_dir), ["Country"], "Product", "Products")


def approx_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of units per sale line, per product."""
    return e.approx_quantiles(
        raw_sales(spark, data_dir), ["Product"], "Order_Quantity", {"Median_Quantity": 0.5, "P90_Quantity": 0.9}
    )


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products carrying a large share (about 1.5% or more) of all units sold."""
    return e.heavy_products(raw_sales(spark, data_dir))


def annual_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each age group's yearly units trend, projected one year ahead."""
    return f.trend_forecast(in_age_bands(clean(spark, data_dir), age_bands(spark, data_dir)), "Age_Group")


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next year's monthly units per product from each month's yearly trend."""
    return f.monthly_demand_forecast(clean(spark, data_dir))
