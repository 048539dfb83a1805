SELECT s.Date, s.Day, s.Month, s.Year, s.Customer_Age, s.Age_Group, s.Customer_Gender, s.Country, s.State, s.Product_Category, s.Sub_Category, s.Product, s.Order_Quantity, s.Unit_Cost, s.Unit_Price, s.Profit, s.Cost, s.Revenue, b.Age_Group AS Expected_Age_Group
FROM sale_records s
LEFT JOIN age_bands b ON s.Customer_Age BETWEEN b.min_age AND b.max_age
WHERE s.Customer_Age IS NOT NULL AND s.Age_Group IS NOT NULL
  AND s.Age_Group IS DISTINCT FROM b.Age_Group
