WITH clean AS ({clean_sales}),
cells AS (
    SELECT
        Customer_Gender,
        Age_Group,
        Year,
        CAST(sum(Order_Quantity) AS BIGINT) AS Units,
        CAST(sum(Total_Profit) AS DECIMAL(28,0)) AS Profit
    FROM clean
    WHERE Customer_Gender IN ('F', 'M') AND Year IS NOT NULL
      AND Age_Group IN (SELECT Age_Group FROM age_bands)
    GROUP BY Customer_Gender, Age_Group, Year
),
lagged AS (
    SELECT
        *,
        lag(Units) OVER (PARTITION BY Customer_Gender, Age_Group ORDER BY Year) AS prev_units,
        lag(Profit) OVER (PARTITION BY Customer_Gender, Age_Group ORDER BY Year) AS prev_profit
    FROM cells
)
SELECT
    Customer_Gender,
    Age_Group,
    Year,
    Units,
    CHANGE(Units, prev_units) AS Units_Variation,
    Profit,
    CHANGE(Profit, prev_profit) AS Profit_Variation
FROM lagged
