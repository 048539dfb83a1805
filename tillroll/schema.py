"""Table layouts shared by every job.

The raw sales table is a typed import of a sales sheet with 18 nullable
columns and no key.  The clean table drops the four unreliable or superseded
columns (``Date``, ``Profit``, ``Cost``, ``Revenue``), turns ``Month`` into a
number and adds six derived columns, for 20 in all.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
WHOLE_MONEY = T.DecimalType(18, 0)
PERCENT = T.DecimalType(18, 2)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("Date", T.TimestampNTZType()),
        T.StructField("Day", T.IntegerType()),
        T.StructField("Month", T.StringType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Customer_Age", T.IntegerType()),
        T.StructField("Age_Group", T.StringType()),
        T.StructField("Customer_Gender", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("State", T.StringType()),
        T.StructField("Product_Category", T.StringType()),
        T.StructField("Sub_Category", T.StringType()),
        T.StructField("Product", T.StringType()),
        T.StructField("Order_Quantity", T.LongType()),
        T.StructField("Unit_Cost", MONEY),
        T.StructField("Unit_Price", MONEY),
        T.StructField("Profit", MONEY),
        T.StructField("Cost", MONEY),
        T.StructField("Revenue", MONEY),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Raw columns that the clean table no longer carries.
SUPERSEDED_COLUMNS = ["Date", "Profit", "Cost", "Revenue"]

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("Day", T.IntegerType()),
        T.StructField("Month", T.IntegerType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Customer_Age", T.IntegerType()),
        T.StructField("Age_Group", T.StringType()),
        T.StructField("Customer_Gender", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("State", T.StringType()),
        T.StructField("Product_Category", T.StringType()),
        T.StructField("Sub_Category", T.StringType()),
        T.StructField("Product", T.StringType()),
        T.StructField("Order_Quantity", T.LongType()),
        T.StructField("Unit_Cost", MONEY),
        T.StructField("Unit_Price", MONEY),
        T.StructField("Purchase_Day", T.DateType()),
        T.StructField("Total_Cost", WHOLE_MONEY),
        T.StructField("Total_Revenue", WHOLE_MONEY),
        T.StructField("Total_Profit", WHOLE_MONEY),
        T.StructField("Unit_Profit_Percentuage", PERCENT),
        T.StructField("Unit_Profit", T.IntegerType()),
    ]
)
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

# Fields every analysis depends on; a NULL in any of them fails the audit.
AUDITED_COLUMNS = [
    "Country",
    "Customer_Gender",
    "State",
    "Product_Category",
    "Sub_Category",
    "Product",
    "Order_Quantity",
    "Unit_Cost",
    "Unit_Price",
]

# Category-like text columns whose spellings are profiled.
LABEL_COLUMNS = [
    "Customer_Gender",
    "Age_Group",
    "Country",
    "State",
    "Product_Category",
    "Sub_Category",
    "Product",
    "Month",
]

# The four customer age-group labels used in the sales data.
YOUTH = "Youth (<25)"
YOUNG_ADULTS = "Young Adults (25-34)"
ADULTS = "Adults (35-64)"
SENIORS = "Seniors (64+)"

AGE_BANDS_SCHEMA = T.StructType(
    [
        T.StructField("band_id", T.IntegerType()),
        T.StructField("Age_Group", T.StringType()),
        T.StructField("min_age", T.IntegerType()),
        T.StructField("max_age", T.IntegerType()),
        T.StructField("report_suffix", T.StringType()),
    ]
)

EXTRACT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)
