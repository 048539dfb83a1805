WITH clean AS ({clean_sales}),
f AS (
    SELECT Age_Group, CAST(sum(Order_Quantity) AS BIGINT) AS q, CAST(sum(Total_Profit) AS DECIMAL(28,0)) AS p
    FROM clean WHERE Customer_Gender = 'F' GROUP BY Age_Group
),
m AS (
    SELECT Age_Group, CAST(sum(Order_Quantity) AS BIGINT) AS q, CAST(sum(Total_Profit) AS DECIMAL(28,0)) AS p
    FROM clean WHERE Customer_Gender = 'M' GROUP BY Age_Group
)
SELECT
    coalesce(f.Age_Group, m.Age_Group) AS Age_Group,
    f.q AS Units_F,
    f.p AS Profit_F,
    m.q AS Units_M,
    m.p AS Profit_M
FROM f FULL OUTER JOIN m ON f.Age_Group IS NOT DISTINCT FROM m.Age_Group
