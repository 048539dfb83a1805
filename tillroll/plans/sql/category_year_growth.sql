WITH clean AS ({clean_sales}),
g AS (
    SELECT Product_Category, Year, CAST(sum(Order_Quantity) AS BIGINT) AS Units, CAST(sum(Total_Revenue) AS DECIMAL(28,0)) AS Revenue
    FROM clean WHERE Year IS NOT NULL GROUP BY Product_Category, Year
),
l AS (
    SELECT *, lag(Revenue) OVER (PARTITION BY Product_Category ORDER BY Year) AS prev
    FROM g
)
SELECT Product_Category, Year, Units, Revenue, CHANGE(Revenue, prev) AS Revenue_Variation
FROM l
ORDER BY Product_Category NULLS FIRST, Year
