WITH clean AS ({clean_sales})
SELECT
    Year,
    CAST(sum(Total_Profit) AS DECIMAL(28,0)) AS Annual_Profit,
    CAST(sum(Order_Quantity) AS BIGINT) AS Annual_Items_Sold
FROM clean
GROUP BY Year
ORDER BY Year NULLS FIRST
