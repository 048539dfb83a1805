SELECT DISTINCT Product
FROM sale_records
ORDER BY Product NULLS FIRST
