WITH clean AS ({clean_sales})
SELECT
    Product,
    Age_Group,
    CAST(sum(Order_Quantity) AS BIGINT) AS Total_Quantity,
    CAST(sum(Total_Profit) AS DECIMAL(28,0)) AS Total_Profit_Age_Groups
FROM clean
GROUP BY Product, Age_Group
ORDER BY Age_Group NULLS FIRST, Total_Profit_Age_Groups DESC NULLS LAST
