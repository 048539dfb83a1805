SELECT Order_Quantity, Unit_Cost, Unit_Price, tc AS Total_Cost, tr AS Total_Revenue, CAST(tr - tc AS DECIMAL(18,0)) AS Total_Profit
FROM (
    SELECT
        *,
        CAST(round(Order_Quantity * Unit_Cost, 0) AS DECIMAL(18,0)) AS tc,
        CAST(round(Order_Quantity * Unit_Price, 0) AS DECIMAL(18,0)) AS tr
    FROM sale_records
)
