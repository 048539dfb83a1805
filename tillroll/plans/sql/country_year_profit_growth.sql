WITH clean AS ({clean_sales}),
g AS (
    SELECT Country, Year, CAST(sum(Total_Profit) AS DECIMAL(28,0)) AS Profit
    FROM clean WHERE Year IS NOT NULL GROUP BY Country, Year
),
l AS (
    SELECT *, lag(Profit) OVER (PARTITION BY Country ORDER BY Year) AS prev
    FROM g
)
SELECT Country, Year, Profit, CHANGE(Profit, prev) AS Profit_Variation
FROM l
ORDER BY Country NULLS FIRST, Year
