WITH clean AS ({clean_sales})
SELECT
    Product,
    CAST(sum(Order_Quantity) AS BIGINT) AS Total_Purchase
FROM clean
WHERE Age_Group = 'Seniors (64+)'
GROUP BY Product
ORDER BY Total_Purchase DESC NULLS LAST
