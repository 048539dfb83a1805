WITH clean AS ({clean_sales})
SELECT
    Country,
    State,
    CAST(sum(Order_Quantity) AS BIGINT) AS Units,
    CAST(sum(Total_Revenue) AS DECIMAL(28,0)) AS Revenue,
    CAST(sum(Total_Profit) AS DECIMAL(28,0)) AS Profit
FROM clean
GROUP BY Country, State
ORDER BY Country NULLS FIRST, Profit DESC NULLS LAST
