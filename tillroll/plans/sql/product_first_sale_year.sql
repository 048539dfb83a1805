WITH clean AS ({clean_sales}),
y AS (
    SELECT Product, Year, CAST(sum(Order_Quantity) AS BIGINT) AS Units
    FROM clean WHERE Year IS NOT NULL GROUP BY Product, Year
),
span AS (
    SELECT Product, min(Year) AS First_Year, max(Year) AS Last_Year FROM y GROUP BY Product
)
SELECT s.Product, s.First_Year, s.Last_Year, f.Units AS First_Year_Units, l.Units AS Last_Year_Units
FROM span s
JOIN y f ON f.Product IS NOT DISTINCT FROM s.Product AND f.Year = s.First_Year
JOIN y l ON l.Product IS NOT DISTINCT FROM s.Product AND l.Year = s.Last_Year
