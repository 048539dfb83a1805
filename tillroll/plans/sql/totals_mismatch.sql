WITH t AS (
    SELECT
        *,
        CAST(round(Order_Quantity * Unit_Cost, 0) AS DECIMAL(18,0)) AS Total_Cost,
        CAST(round(Order_Quantity * Unit_Price, 0) AS DECIMAL(18,0)) AS Total_Revenue
    FROM sale_records
)
SELECT Date, Day, Month, Year, Customer_Age, Age_Group, Customer_Gender, Country, State, Product_Category, Sub_Category, Product, Order_Quantity, Unit_Cost, Unit_Price, Profit, Cost, Revenue, Total_Cost, Total_Revenue, Total_Profit
FROM (SELECT *, CAST(Total_Revenue - Total_Cost AS DECIMAL(18,0)) AS Total_Profit FROM t)
WHERE Cost IS DISTINCT FROM Total_Cost
   OR Revenue IS DISTINCT FROM Total_Revenue
   OR Profit IS DISTINCT FROM Total_Profit
