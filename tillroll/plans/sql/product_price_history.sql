SELECT Product, Year, Unit_Cost, Unit_Price, count(*) AS Lines
FROM sale_records
GROUP BY Product, Year, Unit_Cost, Unit_Price
ORDER BY Product NULLS FIRST, Year NULLS FIRST, Unit_Price NULLS FIRST
