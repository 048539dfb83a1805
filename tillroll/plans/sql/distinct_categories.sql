SELECT DISTINCT Product_Category
FROM sale_records
