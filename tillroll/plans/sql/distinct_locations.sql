SELECT DISTINCT Country, State
FROM sale_records
ORDER BY Country NULLS FIRST
