"""Estimates against brute force, and the trend fit against numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.plans import estimates
from tillroll.plans.tables import clean, raw_sales


def test_distinct_products_within_five_percent(spark, small_dir):
    rows = raw_sales(spark, small_dir).groupBy("Country").agg(F.countDistinct("Product").alias("n")).collect()
    exact = {r["Country"]: r["n"] for r in rows}
    got = {r["Country"]: r["Products"] for r in estimates.approx_distinct_products_by_country(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for country, n in exact.items():
        assert abs(got[country] - n) <= 0.05 * n


def test_quantiles_are_values_with_the_right_rank(spark, odd_dir):
    values: dict = {}
    for r in raw_sales(spark, odd_dir).select("Product", "Order_Quantity").collect():
        values.setdefault(r["Product"], [])
        if r["Order_Quantity"] is not None:
            values[r["Product"]].append(r["Order_Quantity"])
    got = {r["Product"]: r for r in estimates.approx_quantity_quantiles(spark, odd_dir).collect()}
    assert set(got) == set(values)
    for product, xs in values.items():
        xs.sort()
        n = len(xs)
        for column, q in (("Median_Quantity", 0.5), ("P90_Quantity", 0.9)):
            v = got[product][column]
            if n == 0:
                assert v is None
                continue
            below = sum(1 for x in xs if x < v)
            at_most = sum(1 for x in xs if x <= v)
            assert v in xs
            # some rank of v lies within 0.01 n of q n
            assert below - 0.01 * n <= q * n <= at_most + 0.01 * n


def test_top_products_keep_all_heavy_and_no_light_ones(spark, odd_dir):
    units: dict = {}
    for r in raw_sales(spark, odd_dir).select("Product", "Order_Quantity").collect():
        units[r["Product"]] = units.get(r["Product"], 0) + (r["Order_Quantity"] or 0)
    total = sum(units.values())
    got = {r["Product"]: r["Units"] for r in estimates.approx_top_products(spark, odd_dir).collect()}
    for product, u in units.items():
        if u >= 0.02 * total:
            assert product in got
        if u < 0.01 * total:
            assert product not in got
        if product in got:
            assert abs(got[product] - u) <= 0.001 * total


def test_trend_forecast_matches_numpy(spark, small_dir):
    points: dict = {}
    rows = clean(spark, small_dir).where("Year IS NOT NULL").groupBy("Age_Group", "Year").sum("Order_Quantity").collect()
    labels = {"Youth (<25)", "Young Adults (25-34)", "Adults (35-64)", "Seniors (64+)"}
    for r in rows:
        if r["Age_Group"] in labels:
            points.setdefault(r["Age_Group"], []).append((r["Year"], r["sum(Order_Quantity)"]))
    got = {r["Age_Group"]: r for r in estimates.annual_trend_forecast(spark, small_dir).collect()}
    assert set(got) == set(points)
    for group, xy in points.items():
        x, y = np.array([p[0] for p in xy], float), np.array([p[1] for p in xy], float)
        slope, intercept = np.polyfit(x, y, 1)
        assert np.isclose(got[group]["Slope"], slope)
        assert got[group]["Forecast_Year"] == int(x.max()) + 1
        assert np.isclose(got[group]["Forecast_Units"], intercept + slope * (x.max() + 1), rtol=1e-6)


def test_demand_forecast_covers_every_product_and_month(spark, small_dir):
    out = estimates.product_demand_forecast(spark, small_dir)
    products = clean(spark, small_dir).where("Year IS NOT NULL AND Month IS NOT NULL").select("Product").distinct().count()
    rows = out.collect()
    assert len(rows) == products * 12
    assert all(r["Forecast_Units"] >= 0 for r in rows)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_demand_forecast_matches_numpy_fits(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = clean(spark, data_dir).where("Year IS NOT NULL AND Month IS NOT NULL")
    units: dict = {}
    for r in rows.groupBy("Product", "Year", "Month").sum("Order_Quantity").collect():
        units[(r["Product"], r["Year"], r["Month"])] = r["sum(Order_Quantity)"] or 0
    years: dict = {}
    for product, year, _ in units:
        years.setdefault(product, set()).add(year)
    got = {(r["Product"], r["Month"]): r for r in estimates.product_demand_forecast(spark, data_dir).collect()}
    for product, seen in years.items():
        span = np.arange(min(seen), max(seen) + 1, dtype=float)
        for month in range(1, 13):
            y = np.array([units.get((product, int(x), month), 0) for x in span], float)
            expected = np.polyval(np.polyfit(span, y, 1), span[-1] + 1) if len(span) > 1 else y[0]
            row = got[(product, month)]
            assert row["Forecast_Year"] == max(seen) + 1 and row["History_Years"] == len(span)
            assert np.isclose(row["Forecast_Units"], max(expected, 0.0), rtol=1e-6, atol=1e-6)
