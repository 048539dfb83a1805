"""Small hand-built sales tables for edge-case tests.

All names and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import AGE_BANDS_SCHEMA, RAW_COLUMNS, RAW_SCHEMA

BASE = {
    "Date": dt.datetime(2013, 11, 26),
    "Day": 26,
    "Month": "November",
    "Year": 2013,
    "Customer_Age": 40,
    "Age_Group": "Adults (35-64)",
    "Customer_Gender": "M",
    "Country": "Norvale",
    "State": "North",
    "Product_Category": "Trail Gear",
    "Sub_Category": "Bottles",
    "Product": "Test Bottle",
    "Order_Quantity": 1,
    "Unit_Cost": Decimal("1.00"),
    "Unit_Price": Decimal("2.00"),
    "Profit": Decimal("1.00"),
    "Cost": Decimal("1.00"),
    "Revenue": Decimal("2.00"),
}

BANDS = [
    (1, "Youth (<25)", 0, 24, "Y"),
    (2, "Young Adults (25-34)", 25, 34, "YA"),
    (3, "Adults (35-64)", 35, 64, "A"),
    (4, "Seniors (64+)", 65, 150, "Seniors"),
]


def _money(value):
    return value if value is None or isinstance(value, Decimal) else Decimal(str(value)).quantize(Decimal("0.01"))


def sale(**overrides) -> tuple:
    row = {**BASE, **overrides}
    for money in ("Unit_Cost", "Unit_Price", "Profit", "Cost", "Revenue"):
        row[money] = _money(row[money])
    return tuple(row[c] for c in RAW_COLUMNS)


def sales(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_SCHEMA)


def bands(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(BANDS, AGE_BANDS_SCHEMA)


def collect(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]
