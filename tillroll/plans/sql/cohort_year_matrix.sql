WITH clean AS ({clean_sales}),
kept AS (
    SELECT * FROM clean
    WHERE Customer_Gender = 'M' AND Year IS NOT NULL
      AND Age_Group IN (SELECT Age_Group FROM age_bands)
)
SELECT
    Year,
    CAST(sum(Order_Quantity) FILTER (WHERE Age_Group = 'Adults (35-64)') AS BIGINT) AS Annual_Items_Sold_A,
    CAST(sum(Order_Quantity) FILTER (WHERE Age_Group = 'Youth (<25)') AS BIGINT) AS Annual_Items_Sold_Y,
    CAST(sum(Order_Quantity) FILTER (WHERE Age_Group = 'Young Adults (25-34)') AS BIGINT) AS Annual_Items_Sold_YA,
    CAST(sum(Order_Quantity) FILTER (WHERE Age_Group = 'Seniors (64+)') AS BIGINT) AS Annual_Items_Sold_Seniors
FROM kept
GROUP BY Year
ORDER BY Year
