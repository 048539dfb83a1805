WITH clean AS ({clean_sales}),
t AS (
    SELECT Age_Group, Product, CAST(sum(Order_Quantity) AS BIGINT) AS Total_Quantity
    FROM clean
    WHERE Age_Group IN (SELECT Age_Group FROM age_bands)
    GROUP BY Age_Group, Product
),
ranked AS (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY Age_Group ORDER BY Total_Quantity DESC NULLS LAST, Product ASC NULLS FIRST
    ) AS INTEGER) AS rank
    FROM t
)
SELECT Age_Group, rank, Product, Total_Quantity FROM ranked WHERE rank <= 3
