WITH dated AS (
    SELECT row_number() OVER () AS id, *, {purchase_day} AS built FROM sale_records
),
rows AS (
    SELECT *,
        CASE WHEN built IS NULL AND Date IS NOT NULL THEN day(Date)::INTEGER ELSE Day END AS d,
        CASE WHEN built IS NULL AND Date IS NOT NULL THEN monthname(Date) ELSE Month END AS m,
        CASE WHEN built IS NULL AND Date IS NOT NULL THEN year(Date)::INTEGER ELSE Year END AS y,
        coalesce(built, CAST(Date AS DATE)) AS pd
    FROM dated
),
costs AS (
    SELECT Product, pd, arg_min(v, {'n': -n, 'v': v}) AS v
    FROM (SELECT Product, pd, Unit_Cost AS v, count(*) AS n FROM rows WHERE pd IS NOT NULL AND Product IS NOT NULL AND Unit_Cost <> 0 GROUP BY ALL)
    GROUP BY Product, pd
),
prices AS (
    SELECT Product, pd, arg_min(v, {'n': -n, 'v': v}) AS v
    FROM (SELECT Product, pd, Unit_Price AS v, count(*) AS n FROM rows WHERE pd IS NOT NULL AND Product IS NOT NULL AND Unit_Price <> 0 GROUP BY ALL)
    GROUP BY Product, pd
),
cost_gaps AS (
    SELECT id, coalesce(arg_max(v, k.pd) FILTER (k.pd <= r.pd), arg_min(v, k.pd) FILTER (k.pd > r.pd)) AS v
    FROM rows r JOIN costs k USING (Product) WHERE Unit_Cost IS NULL AND r.pd IS NOT NULL GROUP BY id
),
price_gaps AS (
    SELECT id, coalesce(arg_max(v, k.pd) FILTER (k.pd <= r.pd), arg_min(v, k.pd) FILTER (k.pd > r.pd)) AS v
    FROM rows r JOIN prices k USING (Product) WHERE Unit_Price IS NULL AND r.pd IS NOT NULL GROUP BY id
)
SELECT Date, d AS Day, m AS Month, y AS Year, Customer_Age, Age_Group, Customer_Gender, Country, State, Product_Category,
    Sub_Category, Product, Order_Quantity, coalesce(Unit_Cost, c.v) AS Unit_Cost, coalesce(Unit_Price, p.v) AS Unit_Price,
    Profit, Cost, Revenue,
    list_filter([
        CASE WHEN d IS DISTINCT FROM Day THEN 'Day' END,
        CASE WHEN m IS DISTINCT FROM Month THEN 'Month' END,
        CASE WHEN y IS DISTINCT FROM Year THEN 'Year' END,
        CASE WHEN Unit_Cost IS NULL AND c.v IS NOT NULL THEN 'Unit_Cost' END,
        CASE WHEN Unit_Price IS NULL AND p.v IS NOT NULL THEN 'Unit_Price' END
    ], lambda x: x IS NOT NULL) AS Filled
FROM rows LEFT JOIN cost_gaps c USING (id) LEFT JOIN price_gaps p USING (id)
