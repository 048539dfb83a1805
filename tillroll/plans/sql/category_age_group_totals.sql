WITH clean AS ({clean_sales})
SELECT
    Product_Category,
    Age_Group,
    CAST(sum(Order_Quantity) AS BIGINT) AS Units,
    CAST(sum(Total_Revenue) AS DECIMAL(28,0)) AS Revenue,
    CAST(sum(Total_Profit) AS DECIMAL(28,0)) AS Profit
FROM clean
GROUP BY Product_Category, Age_Group
ORDER BY Age_Group NULLS FIRST, Profit DESC NULLS LAST
