WITH t AS (
    SELECT
        *,
        {purchase_day} AS pd,
        CAST(round(Order_Quantity * Unit_Cost, 0) AS DECIMAL(18,0)) AS tc,
        CAST(round(Order_Quantity * Unit_Price, 0) AS DECIMAL(18,0)) AS tr
    FROM sale_records
),
flagged AS (
    SELECT
        *,
        list_filter([
            CASE WHEN Country IS NULL OR Customer_Gender IS NULL OR State IS NULL
                   OR Product_Category IS NULL OR Sub_Category IS NULL OR Product IS NULL
                   OR Order_Quantity IS NULL OR Unit_Cost IS NULL OR Unit_Price IS NULL
                 THEN 'null_field' END,
            CASE WHEN pd IS NULL THEN 'bad_date' END,
            CASE WHEN Cost IS DISTINCT FROM tc OR Revenue IS DISTINCT FROM tr
                   OR Profit IS DISTINCT FROM CAST(tr - tc AS DECIMAL(18,0))
                 THEN 'totals_mismatch' END
        ], lambda x: x IS NOT NULL) AS issues
    FROM t
)
SELECT Date, Day, Month, Year, Customer_Age, Age_Group, Customer_Gender, Country, State, Product_Category, Sub_Category, Product, Order_Quantity, Unit_Cost, Unit_Price, Profit, Cost, Revenue, issues
FROM flagged
WHERE len(issues) > 0
