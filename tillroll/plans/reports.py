"""Sales reports as jobs over a data folder.

Each function takes ``(spark, data_dir)``, reads the raw sales table (and the
age-band lookup where needed) from that folder, cleans it, and returns the
report as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import customers
from tillroll.operators import reports as r
from tillroll.plans.tables import age_bands, clean, raw_sales
from tillroll.schema import ADULTS, YOUTH


def product_sales_male(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and profit per product among male customers, most sold first."""
    return r.product_sales_by_gender(clean(spark, data_dir), "M", "M")


def product_sales_female(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and profit per product among female customers, most sold first."""
    return r.product_sales_by_gender(clean(spark, data_dir), "F", "F")


def product_gender_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Female and male units and profit per product, side by side."""
    return r.product_gender_comparison(clean(spark, data_dir))


def senior_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per product bought by senior customers."""
    return r.senior_products(clean(spark, data_dir))


def adult_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and profit per product among adult customers."""
    return r.age_group_products(clean(spark, data_dir), ADULTS)


def youth_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per product among youth customers."""
    return r.age_group_products(clean(spark, data_dir), YOUTH, with_profit=False)


def product_age_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and profit of every product within every age group."""
    return r.product_age_group_totals(clean(spark, data_dir))


def product_margin_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest unit price, cost and margin per product."""
    return r.product_margin_extremes(clean(spark, data_dir))


def product_first_sale_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last year each product sold, with the units of those years."""
    return r.product_first_sale_year(clean(spark, data_dir))


def sub_category_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, profit and margin per category and sub-category."""
    return r.sub_category_margin(clean(spark, data_dir))


def top_margin_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product with the highest unit margin."""
    return r.top_margin_product(clean(spark, data_dir))


def lowest_margin_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product with the lowest unit margin."""
    return r.lowest_margin_product(clean(spark, data_dir))


def top_margin_product_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, the product with the highest unit margin."""
    return r.top_margin_product_per_category(clean(spark, data_dir))


def age_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, profit and revenue per age group."""
    return r.age_group_totals(clean(spark, data_dir))


def age_group_year_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per age group and year: totals and the profit margin label."""
    return r.age_group_year_margin(clean(spark, data_dir))


def category_age_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue and profit per category within each age group."""
    return r.category_age_group_totals(clean(spark, data_dir))


def age_group_profit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each age group's share of the year's profit."""
    return r.age_group_profit_share(clean(spark, data_dir))


def gender_age_group_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Female and male units and profit per age group, side by side."""
    return r.gender_age_group_matrix(clean(spark, data_dir))


def segment_annual_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly units and profit of adult women."""
    return r.segment_annual_trend(clean(spark, data_dir))


def segment_annual_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly units and profit of every gender and age-group segment."""
    return r.segment_annual_trends(clean(spark, data_dir))


def growth_report_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change per gender and age group, long form."""
    return r.growth_report_by_gender(clean(spark, data_dir), age_bands(spark, data_dir))


def cohort_year_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly units of the four male age groups, one column each."""
    return r.cohort_year_matrix(clean(spark, data_dir), age_bands(spark, data_dir))


def annual_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold to male customers per age group and year, with yearly change."""
    return r.annual_sales_report(clean(spark, data_dir), age_bands(spark, data_dir))


def annual_profit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit from male customers per age group and year, with yearly change."""
    return r.annual_profit_report(clean(spark, data_dir), age_bands(spark, data_dir))


def annual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit and units sold per year."""
    return r.annual_totals(clean(spark, data_dir))


def annual_totals_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly profit and units with their yearly change."""
    return r.annual_totals_growth(clean(spark, data_dir))


def cumulative_annual_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly profit and its running total."""
    return r.cumulative_annual_profit(clean(spark, data_dir))


def monthly_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue and profit per month of each year."""
    return r.monthly_sales_totals(clean(spark, data_dir))


def daily_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue and profit per purchase day."""
    return r.daily_sales_totals(clean(spark, data_dir))


def peak_day_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's day with the most units sold."""
    return r.peak_day_per_year(clean(spark, data_dir))


def peak_month_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's month with the most units sold."""
    return r.peak_month_per_year(clean(spark, data_dir))


def product_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's yearly units and their change."""
    return r.product_year_growth(clean(spark, data_dir))


def category_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per category and year, with the revenue change."""
    return r.category_year_growth(clean(spark, data_dir))


def state_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue and profit per country and state."""
    return r.state_sales_totals(clean(spark, data_dir))


def country_year_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and year: totals and the profit margin label."""
    return r.country_year_margin(clean(spark, data_dir))


def country_year_profit_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's yearly profit and its change."""
    return r.country_year_profit_growth(clean(spark, data_dir))


def least_profitable_country(spark: SparkSession, data_dir: str, year: int = 2014) -> DataFrame:
    """The least profitable country of one year (2014 by default)."""
    return r.least_profitable_country(clean(spark, data_dir), year)


def least_profitable_country_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every year, the least profitable country."""
    return r.least_profitable_country_by_year(clean(spark, data_dir))


def most_profitable_country_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every year, the most profitable country."""
    return r.most_profitable_country_by_year(clean(spark, data_dir))


def least_profitable_country_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every year, gender and age group, the least profitable country."""
    return r.least_profitable_country_by_segment(clean(spark, data_dir), age_bands(spark, data_dir))


def top_products_per_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most sold products of each age group."""
    return r.top_products_per_age_group(clean(spark, data_dir), age_bands(spark, data_dir))


def top_products_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most profitable products of each year."""
    return r.top_products_per_year(clean(spark, data_dir))


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most sold products of each country."""
    return r.top_products_by_country(clean(spark, data_dir))


def profit_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's profit change by product, split into volume, price and cost effects."""
    return r.profit_change_drivers(clean(spark, data_dir))


def customer_segment_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer segments ranked by profit within each year, from single traits to all three combined."""
    return customers.segment_ranking(clean(spark, data_dir))


def product_target_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's units by age group, and the group that prefers it most."""
    return customers.product_target_groups(clean(spark, data_dir), age_bands(spark, data_dir))


def customer_trait_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each customer trait goes with what customers buy."""
    return customers.trait_relevance(raw_sales(spark, data_dir))
