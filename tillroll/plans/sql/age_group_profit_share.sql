WITH clean AS ({clean_sales}),
g AS (
    SELECT Year, Age_Group, CAST(sum(Total_Profit) AS DECIMAL(28,0)) AS Profit
    FROM clean
    WHERE Year IS NOT NULL
    GROUP BY Year, Age_Group
),
y AS (
    SELECT Year, CAST(sum(Total_Profit) AS DECIMAL(28,0)) AS Year_Profit
    FROM clean
    WHERE Year IS NOT NULL
    GROUP BY Year
)
SELECT g.Year, g.Age_Group, g.Profit, y.Year_Profit, PCT(g.Profit, y.Year_Profit) AS Profit_Share
FROM g JOIN y ON g.Year = y.Year
