WITH clean AS ({clean_sales}),
kept AS (SELECT * FROM clean WHERE Year IS NOT NULL),
segments AS (
    SELECT Year, 'Age_Group' AS Segment_By, Age_Group, NULL AS Country, NULL AS Customer_Gender, Order_Quantity, Total_Revenue, Total_Profit FROM kept
    UNION ALL SELECT Year, 'Country', NULL, Country, NULL, Order_Quantity, Total_Revenue, Total_Profit FROM kept
    UNION ALL SELECT Year, 'Customer_Gender', NULL, NULL, Customer_Gender, Order_Quantity, Total_Revenue, Total_Profit FROM kept
    UNION ALL SELECT Year, 'Age_Group,Country', Age_Group, Country, NULL, Order_Quantity, Total_Revenue, Total_Profit FROM kept
    UNION ALL SELECT Year, 'Age_Group,Customer_Gender', Age_Group, NULL, Customer_Gender, Order_Quantity, Total_Revenue, Total_Profit FROM kept
    UNION ALL SELECT Year, 'Country,Customer_Gender', NULL, Country, Customer_Gender, Order_Quantity, Total_Revenue, Total_Profit FROM kept
    UNION ALL SELECT Year, 'Age_Group,Country,Customer_Gender', Age_Group, Country, Customer_Gender, Order_Quantity, Total_Revenue, Total_Profit FROM kept
),
totals AS (
    SELECT Year, Segment_By, Age_Group, Country, Customer_Gender,
        CAST(sum(Order_Quantity) AS BIGINT) AS Units,
        CAST(sum(Total_Revenue) AS DECIMAL(28,0)) AS Revenue,
        CAST(sum(Total_Profit) AS DECIMAL(28,0)) AS Profit
    FROM segments
    GROUP BY ALL
)
SELECT *,
    CAST(1 + (
        SELECT count(*) FROM totals o
        WHERE o.Year = t.Year AND o.Segment_By = t.Segment_By
          AND (o.Profit > t.Profit OR o.Profit IS NOT NULL AND t.Profit IS NULL)
    ) AS INTEGER) AS Profit_Rank
FROM totals t
