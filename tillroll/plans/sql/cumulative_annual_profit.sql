WITH clean AS ({clean_sales}),
y AS (
    SELECT Year, CAST(sum(Total_Profit) AS DECIMAL(28,0)) AS Annual_Profit
    FROM clean WHERE Year IS NOT NULL GROUP BY Year
)
SELECT
    Year,
    Annual_Profit,
    CAST(sum(Annual_Profit) OVER (ORDER BY Year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,0)) AS Cumulative_Profit
FROM y
ORDER BY Year
