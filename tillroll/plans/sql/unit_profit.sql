SELECT Product, Unit_Cost, Unit_Price, CAST(trunc(Unit_Price - Unit_Cost) AS INTEGER) AS Unit_Profit
FROM sale_records
