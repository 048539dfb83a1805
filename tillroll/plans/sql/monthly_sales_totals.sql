WITH clean AS ({clean_sales})
SELECT
    Year,
    Month,
    CAST(sum(Order_Quantity) AS BIGINT) AS Units,
    CAST(sum(Total_Revenue) AS DECIMAL(28,0)) AS Revenue,
    CAST(sum(Total_Profit) AS DECIMAL(28,0)) AS Profit
FROM clean
GROUP BY Year, Month
ORDER BY Year NULLS FIRST, Month NULLS FIRST
