WITH clean AS ({clean_sales})
SELECT
    Product,
    CAST(sum(Order_Quantity) AS BIGINT) AS Total_Quantity
FROM clean
WHERE Age_Group = 'Youth (<25)'
GROUP BY Product
ORDER BY Total_Quantity DESC NULLS LAST
