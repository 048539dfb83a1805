WITH clean AS ({clean_sales}),
g AS (
    SELECT
        Product_Category,
        Sub_Category,
        CAST(sum(Order_Quantity) AS BIGINT) AS Units,
        CAST(sum(Total_Revenue) AS DECIMAL(28,0)) AS Revenue,
        CAST(sum(Total_Profit) AS DECIMAL(28,0)) AS Profit
    FROM clean
    GROUP BY Product_Category, Sub_Category
)
SELECT *, PCT(Profit, Revenue) AS Margin
FROM g
ORDER BY Margin DESC NULLS LAST
