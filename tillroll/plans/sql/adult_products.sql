WITH clean AS ({clean_sales})
SELECT
    Product,
    CAST(sum(Order_Quantity) AS BIGINT) AS Total_Quantity,
    CAST(sum(Total_Profit) AS DECIMAL(28,0)) AS Total_Profit_Age_Groups
FROM clean
WHERE Age_Group = 'Adults (35-64)'
GROUP BY Product
ORDER BY Total_Quantity DESC NULLS LAST
