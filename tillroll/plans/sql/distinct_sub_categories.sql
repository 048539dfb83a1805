SELECT DISTINCT Sub_Category
FROM sale_records
