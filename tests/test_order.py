"""Reports come back in their documented order (row comparisons elsewhere ignore order)."""

from __future__ import annotations

import functools

import pytest

from tillroll.plans import audits, reports

ASC, DESC = "asc", "desc"

# job, then (column, direction, nulls first?) keys in priority order
ORDERS = {
    "distinct_products": (audits.distinct_products, [("Product", ASC, True)]),
    "distinct_locations": (audits.distinct_locations, [("Country", ASC, True)]),
    "product_price_history": (
        audits.product_price_history,
        [("Product", ASC, True), ("Year", ASC, True), ("Unit_Price", ASC, True)],
    ),
    "product_sales_male": (reports.product_sales_male, [("Total_Quantity_Sold_M", DESC, False)]),
    "product_sales_female": (reports.product_sales_female, [("Total_Quantity_Sold_F", DESC, False)]),
    "senior_products": (reports.senior_products, [("Total_Purchase", DESC, False)]),
    "adult_products": (reports.adult_products, [("Total_Quantity", DESC, False)]),
    "youth_products": (reports.youth_products, [("Total_Quantity", DESC, False)]),
    "product_gender_comparison": (
        reports.product_gender_comparison,
        [("Total_Quantity_Sold_F", DESC, False), ("Total_Quantity_Sold_M", DESC, False)],
    ),
    "product_age_group_totals": (
        reports.product_age_group_totals,
        [("Age_Group", ASC, True), ("Total_Profit_Age_Groups", DESC, False)],
    ),
    "age_group_totals": (reports.age_group_totals, [("Total_Profit_Age_Groups", DESC, False)]),
    "age_group_year_margin": (
        reports.age_group_year_margin,
        [("Year", ASC, True), ("Total_Profit_Age_Groups", DESC, False)],
    ),
    "annual_totals": (reports.annual_totals, [("Year", ASC, True)]),
    "segment_annual_trend": (reports.segment_annual_trend, [("Year", ASC, True)]),
    "segment_annual_trends": (
        reports.segment_annual_trends,
        [("Customer_Gender", ASC, True), ("Age_Group", ASC, True), ("Year", ASC, True)],
    ),
    "cohort_year_matrix": (reports.cohort_year_matrix, [("Year", ASC, True)]),
    "annual_sales_report": (reports.annual_sales_report, [("Year", ASC, True)]),
    "annual_profit_report": (reports.annual_profit_report, [("Year", ASC, True)]),
    "annual_totals_growth": (reports.annual_totals_growth, [("Year", ASC, True)]),
    "cumulative_annual_profit": (reports.cumulative_annual_profit, [("Year", ASC, True)]),
    "product_year_growth": (reports.product_year_growth, [("Product", ASC, True), ("Year", ASC, True)]),
    "country_year_profit_growth": (
        reports.country_year_profit_growth,
        [("Country", ASC, True), ("Year", ASC, True)],
    ),
    "monthly_sales_totals": (reports.monthly_sales_totals, [("Year", ASC, True), ("Month", ASC, True)]),
    "daily_sales_totals": (reports.daily_sales_totals, [("Purchase_Day", ASC, True)]),
    "sub_category_margin": (reports.sub_category_margin, [("Margin", DESC, False)]),
    "state_sales_totals": (reports.state_sales_totals, [("Country", ASC, True), ("Profit", DESC, False)]),
    "category_age_group_totals": (
        reports.category_age_group_totals,
        [("Age_Group", ASC, True), ("Profit", DESC, False)],
    ),
    "country_year_margin": (reports.country_year_margin, [("Year", ASC, True), ("Profit", DESC, False)]),
}


def _compare(keys, a, b) -> int:
    for column, direction, nulls_first in keys:
        x, y = a[column], b[column]
        if x == y:
            continue
        if x is None or y is None:
            first_is_x = (x is None) == nulls_first
            return -1 if first_is_x else 1
        less = x < y
        return (-1 if less else 1) if direction == ASC else (1 if less else -1)
    return 0


@pytest.mark.parametrize("name", sorted(ORDERS))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rows_come_in_documented_order(spark, data_root, name, scale):
    job, keys = ORDERS[name]
    rows = job(spark, f"{data_root}/{scale}").collect()
    assert rows
    expected = sorted(rows, key=functools.cmp_to_key(lambda a, b: _compare(keys, a, b)))
    got_keys = [tuple(r[c] for c, _, _ in keys) for r in rows]
    assert got_keys == [tuple(r[c] for c, _, _ in keys) for r in expected]
