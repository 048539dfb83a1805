SELECT Product, Unit_Cost, Unit_Price, PCT(Unit_Price - Unit_Cost, Unit_Price) AS Unit_Profit_Percentuage
FROM sale_records
