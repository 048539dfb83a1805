-- The streaming loader ends with the same rows as the batch one.
WITH first_delivery AS (
    SELECT file_name, min(received_at) AS received_at FROM extract_lines GROUP BY file_name
),
parsed AS ({parsed_lines})
SELECT Date, Day, Month, Year, Customer_Age, Age_Group, Customer_Gender, Country, State, Product_Category, Sub_Category, Product, Order_Quantity, Unit_Cost, Unit_Price, Profit, Cost, Revenue, p.file_name, p.line_no
FROM parsed p
JOIN first_delivery f ON f.file_name = p.file_name AND f.received_at = p.received_at
WHERE p.readable
