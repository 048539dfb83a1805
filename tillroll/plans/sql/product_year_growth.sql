WITH clean AS ({clean_sales}),
g AS (
    SELECT Product, Year, CAST(sum(Order_Quantity) AS BIGINT) AS Units
    FROM clean WHERE Year IS NOT NULL GROUP BY Product, Year
),
l AS (
    SELECT *, lag(Units) OVER (PARTITION BY Product ORDER BY Year) AS prev
    FROM g
)
SELECT Product, Year, Units, CHANGE(Units, prev) AS Units_Variation
FROM l
ORDER BY Product NULLS FIRST, Year
