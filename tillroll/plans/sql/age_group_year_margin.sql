WITH clean AS ({clean_sales}),
g AS (
    SELECT
        Age_Group,
        Year,
        CAST(sum(Order_Quantity) AS BIGINT) AS Total_Quantity,
        CAST(sum(Total_Profit) AS DECIMAL(28,0)) AS Total_Profit_Age_Groups,
        CAST(sum(Total_Revenue) AS DECIMAL(28,0)) AS Total_Revenue_Age_Groups
    FROM clean
    GROUP BY Age_Group, Year
)
SELECT *, CAST(PCT(Total_Profit_Age_Groups, Total_Revenue_Age_Groups) AS VARCHAR) || '%' AS Total_Profit_Percentuage
FROM g
ORDER BY Year NULLS FIRST, Total_Profit_Age_Groups DESC NULLS LAST
