WITH clean AS ({clean_sales})
SELECT
    Customer_Gender,
    Age_Group,
    Year,
    CAST(sum(Order_Quantity) AS BIGINT) AS Annual_Items_Sold,
    CAST(sum(Total_Profit) AS DECIMAL(28,0)) AS Annual_Profit
FROM clean
GROUP BY Customer_Gender, Age_Group, Year
ORDER BY Customer_Gender NULLS FIRST, Age_Group NULLS FIRST, Year NULLS FIRST
