SELECT Date, Day, Month, Year, Customer_Age, Age_Group, Customer_Gender, Country, State, Product_Category, Sub_Category, Product, Order_Quantity, Unit_Cost, Unit_Price, Profit, Cost, Revenue, Purchase_Day
FROM (SELECT *, {purchase_day} AS Purchase_Day FROM sale_records)
WHERE Date IS NOT NULL AND Purchase_Day IS NOT NULL AND CAST(Date AS DATE) <> Purchase_Day
