WITH clean AS ({clean_sales})
SELECT
    Year,
    CAST(sum(Order_Quantity) AS BIGINT) AS Annual_Items_Sold,
    CAST(sum(Total_Profit) AS DECIMAL(28,0)) AS Annual_Profit
FROM clean
WHERE Customer_Gender = 'F' AND Age_Group = 'Adults (35-64)'
GROUP BY Year
ORDER BY Year NULLS FIRST
