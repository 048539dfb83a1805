"""Straight-line trend forecasts over aggregated sales series.

Series are aggregated first (one point per group and period), and the least
squares fit is the built-in ``regr_slope`` / ``regr_intercept`` aggregate
over those points, so the fit is one more small aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.aggregates import sums


def linear_trend(points: DataFrame, by: list[str], x: str, y: str) -> DataFrame:
    """Least-squares ``y = Intercept + Slope x x`` per group, with the next period after the last one.

    ``Slope`` and ``Intercept`` are NULL for a group with fewer than two points.
    """
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    return points.groupBy(*by).agg(
        F.regr_slope(yd, xd).alias("Slope"),
        F.regr_intercept(yd, xd).alias("Intercept"),
        (F.max(x) + 1).alias("Forecast_" + x),
        F.count(F.lit(1)).alias("Points"),
    )


def trend_forecast(clean: DataFrame, group: str, measure: str = "Order_Quantity") -> DataFrame:
    """Per ``group``: the yearly trend of summed ``measure`` projected to the year after its last one."""
    yearly = sums(clean.where(F.col("Year").isNotNull()), [group, "Year"], {"y": measure})
    fit = linear_trend(yearly, [group], "Year", "y")
    return fit.select(
        group,
        "Slope",
        "Intercept",
        F.col("Forecast_Year").cast("int").alias("Forecast_Year"),
        (F.col("Intercept") + F.col("Slope") * F.col("Forecast_Year")).alias("Forecast_Units"),
    )


def monthly_demand_forecast(clean: DataFrame) -> DataFrame:
    """Next year's units per product and calendar month from that month's yearly trend.

    Each product's history runs from its first to its last year with sales;
    a month without sales in one of those years counts as 0 units.  For each
    product and month the yearly units are fitted with a straight line and
    projected one year past the product's last year, never below 0.  With a
    single year of history the forecast is that year's units.
    """
    rows = clean.where(F.col("Year").isNotNull() & F.col("Month").isNotNull())
    monthly = sums(rows, ["Product", "Year", "Month"], {"Units": "Order_Quantity"})
    span = monthly.groupBy("Product").agg(F.min("Year").alias("First_Year"), F.max("Year").alias("Last_Year"))
    grid = span.select(
        "Product",
        "Last_Year",
        F.explode(F.sequence("First_Year", "Last_Year")).alias("Year"),
    ).withColumn("Month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    # NULL-safe on Product: sales without a product name form their own series.
    g, m = grid.alias("g"), monthly.alias("m")
    on = (
        F.col("g.Product").eqNullSafe(F.col("m.Product"))
        & (F.col("g.Year") == F.col("m.Year"))
        & (F.col("g.Month") == F.col("m.Month"))
    )
    history = g.join(m, on, "left").select(
        "g.Product",
        "g.Last_Year",
        "g.Year",
        "g.Month",
        F.coalesce(F.col("m.Units"), F.lit(0)).cast("double").alias("Units"),
    )
    fit = history.groupBy("Product", "Month").agg(
        F.regr_slope("Units", F.col("Year").cast("double")).alias("Slope"),
        F.regr_intercept("Units", F.col("Year").cast("double")).alias("Intercept"),
        F.avg("Units").alias("Mean_Units"),
        F.max("Last_Year").alias("Last_Year"),
        F.count(F.lit(1)).alias("History_Years"),
    )
    next_year = F.col("Last_Year") + 1
    projected = F.coalesce(F.col("Intercept") + F.col("Slope") * next_year, F.col("Mean_Units"))
    return fit.select(
        "Product",
        next_year.cast("int").alias("Forecast_Year"),
        F.col("Month").cast("int").alias("Month"),
        F.greatest(projected, F.lit(0.0)).alias("Forecast_Units"),
        F.col("History_Years").cast("int").alias("History_Years"),
    ).orderBy(F.asc_nulls_first("Product"), "Month")
