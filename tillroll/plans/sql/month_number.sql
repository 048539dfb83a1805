SELECT Day, CAST(month(pd) AS INTEGER) AS Month, Year, pd AS Purchase_Day
FROM (SELECT *, {purchase_day} AS pd FROM sale_records)
