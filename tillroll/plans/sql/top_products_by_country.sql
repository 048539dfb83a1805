WITH clean AS ({clean_sales}),
t AS (
    SELECT Country, Product, CAST(sum(Order_Quantity) AS BIGINT) AS Total_Quantity
    FROM clean
    WHERE Country IS NOT NULL
    GROUP BY Country, Product
),
ranked AS (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY Country ORDER BY Total_Quantity DESC NULLS LAST, Product ASC NULLS FIRST
    ) AS INTEGER) AS rank
    FROM t
)
SELECT Country, rank, Product, Total_Quantity FROM ranked WHERE rank <= 3
