WITH clean AS ({clean_sales})
SELECT
    Product,
    Unit_Cost,
    Unit_Price,
    concat(coalesce(CAST(Unit_Profit_Percentuage AS VARCHAR), ''), ' %') AS Unit_Profit_Percentuage_Label
FROM clean
