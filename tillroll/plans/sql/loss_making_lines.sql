WITH clean AS ({clean_sales})
SELECT *
FROM clean
WHERE Total_Profit < 0
