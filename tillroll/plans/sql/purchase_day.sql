SELECT Day, Month, Year, {purchase_day} AS Purchase_Day
FROM sale_records
