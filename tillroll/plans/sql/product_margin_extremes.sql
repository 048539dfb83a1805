WITH clean AS ({clean_sales})
SELECT
    Product,
    min(Unit_Price) AS Min_Unit_Price,
    max(Unit_Price) AS Max_Unit_Price,
    min(Unit_Cost) AS Min_Unit_Cost,
    max(Unit_Cost) AS Max_Unit_Cost,
    min(Unit_Profit_Percentuage) AS Min_Unit_Profit_Percentuage,
    max(Unit_Profit_Percentuage) AS Max_Unit_Profit_Percentuage
FROM clean
GROUP BY Product
