SELECT Date, Day, Month, Year, Customer_Age, Age_Group, Customer_Gender, Country, State, Product_Category, Sub_Category, Product, Order_Quantity, Unit_Cost, Unit_Price, Profit, Cost, Revenue
FROM sale_records
WHERE Country IS NULL OR Customer_Gender IS NULL OR State IS NULL
   OR Product_Category IS NULL OR Sub_Category IS NULL OR Product IS NULL
   OR Order_Quantity IS NULL OR Unit_Cost IS NULL OR Unit_Price IS NULL
