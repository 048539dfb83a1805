WITH clean AS ({clean_sales})
SELECT *
FROM clean
WHERE Product = 'Canyon Bottle 750 ml'
