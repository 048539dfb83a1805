SELECT DISTINCT Customer_Gender
FROM sale_records
