SELECT DISTINCT Age_Group
FROM sale_records
