WITH clean AS ({clean_sales}),
kept AS (
    SELECT * FROM clean
    WHERE Customer_Gender = 'M' AND Year IS NOT NULL
      AND Age_Group IN (SELECT Age_Group FROM age_bands)
),
years AS (SELECT DISTINCT Year FROM kept),
c_A AS (
    SELECT Year, total, lag(total) OVER (ORDER BY Year) AS prev
    FROM (
        SELECT Year, CAST(sum(Total_Profit) AS DECIMAL(28,0)) AS total
        FROM kept
        WHERE Age_Group = 'Adults (35-64)'
        GROUP BY Year
    )
),
c_Y AS (
    SELECT Year, total, lag(total) OVER (ORDER BY Year) AS prev
    FROM (
        SELECT Year, CAST(sum(Total_Profit) AS DECIMAL(28,0)) AS total
        FROM kept
        WHERE Age_Group = 'Youth (<25)'
        GROUP BY Year
    )
),
c_YA AS (
    SELECT Year, total, lag(total) OVER (ORDER BY Year) AS prev
    FROM (
        SELECT Year, CAST(sum(Total_Profit) AS DECIMAL(28,0)) AS total
        FROM kept
        WHERE Age_Group = 'Young Adults (25-34)'
        GROUP BY Year
    )
),
c_Seniors AS (
    SELECT Year, total, lag(total) OVER (ORDER BY Year) AS prev
    FROM (
        SELECT Year, CAST(sum(Total_Profit) AS DECIMAL(28,0)) AS total
        FROM kept
        WHERE Age_Group = 'Seniors (64+)'
        GROUP BY Year
    )
)
SELECT
    y.Year,
    c_A.total AS Annual_Profit_A,
    CHANGE(c_A.total, c_A.prev) AS Profit_Variation_Adults,
    c_Y.total AS Annual_Profit_Y,
    CHANGE(c_Y.total, c_Y.prev) AS Profit_Variation_Youth,
    c_YA.total AS Annual_Profit_YA,
    CHANGE(c_YA.total, c_YA.prev) AS Profit_Variation_YoungAdults,
    c_Seniors.total AS Annual_Profit_Seniors,
    CHANGE(c_Seniors.total, c_Seniors.prev) AS Profit_Variation_Seniors
FROM years y
LEFT JOIN c_A ON c_A.Year = y.Year
LEFT JOIN c_Y ON c_Y.Year = y.Year
LEFT JOIN c_YA ON c_YA.Year = y.Year
LEFT JOIN c_Seniors ON c_Seniors.Year = y.Year
ORDER BY y.Year
