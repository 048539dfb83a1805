WITH clean AS ({clean_sales})
SELECT
    Product,
    CAST(sum(Order_Quantity) AS BIGINT) AS Total_Quantity_Sold_F,
    CAST(sum(Total_Profit) AS DECIMAL(28,0)) AS Total_Profit_Gained_F
FROM clean
WHERE Customer_Gender = 'F'
GROUP BY Product
ORDER BY Total_Quantity_Sold_F DESC NULLS LAST
