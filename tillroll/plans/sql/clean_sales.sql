-- The clean table: one row per raw row.
SELECT
    Day,
    CAST(month(pd) AS INTEGER) AS Month,
    Year,
    Customer_Age,
    Age_Group,
    Customer_Gender,
    Country,
    State,
    Product_Category,
    Sub_Category,
    Product,
    Order_Quantity,
    Unit_Cost,
    Unit_Price,
    pd AS Purchase_Day,
    tc AS Total_Cost,
    tr AS Total_Revenue,
    CAST(tr - tc AS DECIMAL(18,0)) AS Total_Profit,
    PCT(Unit_Price - Unit_Cost, Unit_Price) AS Unit_Profit_Percentuage,
    CAST(trunc(Unit_Price - Unit_Cost) AS INTEGER) AS Unit_Profit
FROM (
    SELECT
        *,
        {purchase_day} AS pd,
        CAST(round(Order_Quantity * Unit_Cost, 0) AS DECIMAL(18,0)) AS tc,
        CAST(round(Order_Quantity * Unit_Price, 0) AS DECIMAL(18,0)) AS tr
    FROM sale_records
)
