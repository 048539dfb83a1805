WITH clean AS ({clean_sales})
SELECT
    Age_Group,
    CAST(sum(Order_Quantity) AS BIGINT) AS Total_Quantity,
    CAST(sum(Total_Profit) AS DECIMAL(28,0)) AS Total_Profit_Age_Groups,
    CAST(sum(Total_Revenue) AS DECIMAL(28,0)) AS Total_Revenue_Age_Groups
FROM clean
GROUP BY Age_Group
ORDER BY Total_Profit_Age_Groups DESC NULLS LAST
