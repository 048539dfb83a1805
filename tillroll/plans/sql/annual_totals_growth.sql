WITH clean AS ({clean_sales}),
y AS (
    SELECT Year, CAST(sum(Total_Profit) AS DECIMAL(28,0)) AS Annual_Profit, CAST(sum(Order_Quantity) AS BIGINT) AS Annual_Items_Sold
    FROM clean WHERE Year IS NOT NULL GROUP BY Year
),
l AS (
    SELECT *, lag(Annual_Profit) OVER (ORDER BY Year) AS pp, lag(Annual_Items_Sold) OVER (ORDER BY Year) AS pi
    FROM y
)
SELECT Year, Annual_Profit, CHANGE(Annual_Profit, pp) AS Profit_Variation, Annual_Items_Sold, CHANGE(Annual_Items_Sold, pi) AS Items_Variation
FROM l
ORDER BY Year
