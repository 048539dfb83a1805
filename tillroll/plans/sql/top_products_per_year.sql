WITH clean AS ({clean_sales}),
t AS (
    SELECT Year, Product, CAST(sum(Total_Profit) AS DECIMAL(28,0)) AS Total_Profit
    FROM clean
    WHERE Year IS NOT NULL
    GROUP BY Year, Product
),
ranked AS (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY Year ORDER BY Total_Profit DESC NULLS LAST, Product ASC NULLS FIRST
    ) AS INTEGER) AS rank
    FROM t
)
SELECT Year, rank, Product, Total_Profit FROM ranked WHERE rank <= 5
