WITH clean AS ({clean_sales}),
g AS (
    SELECT
        Country,
        Year,
        CAST(sum(Order_Quantity) AS BIGINT) AS Units,
        CAST(sum(Total_Profit) AS DECIMAL(28,0)) AS Profit,
        CAST(sum(Total_Revenue) AS DECIMAL(28,0)) AS Revenue
    FROM clean
    GROUP BY Country, Year
)
SELECT *, CAST(PCT(Profit, Revenue) AS VARCHAR) || '%' AS Profit_Percentuage
FROM g
ORDER BY Year NULLS FIRST, Profit DESC NULLS LAST
