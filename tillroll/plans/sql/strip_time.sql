SELECT Date, CAST(Date AS DATE) AS Purchase_Date
FROM sale_records
