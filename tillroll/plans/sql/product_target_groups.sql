WITH clean AS ({clean_sales}),
cells AS (
    SELECT Product, Age_Group, CAST(coalesce(sum(Order_Quantity), 0) AS BIGINT) AS Units
    FROM clean
    WHERE Product IS NOT NULL AND Age_Group IN (SELECT Age_Group FROM age_bands)
    GROUP BY Product, Age_Group
),
totals AS (
    SELECT c.Product, c.Age_Group, c.Units,
        CAST(c.Units AS HUGEINT) * (SELECT sum(Units) FROM cells) AS num,
        CAST((SELECT sum(Units) FROM cells p WHERE p.Product = c.Product) AS HUGEINT)
            * (SELECT sum(Units) FROM cells g WHERE g.Age_Group = c.Age_Group) AS den
    FROM cells c
),
shown AS (
    SELECT Product, Age_Group, Units,
        CASE WHEN den <> 0 THEN CAST(CAST((num * 20000 + den) // (2 * den) AS DECIMAL(26,0)) * 0.01::DECIMAL(2,2) AS DECIMAL(28,2)) END AS Affinity
    FROM totals
)
SELECT *, Affinity IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM shown o
    WHERE o.Product = s.Product
      AND (o.Affinity > s.Affinity OR o.Affinity = s.Affinity AND (o.Units > s.Units OR o.Units = s.Units AND o.Age_Group < s.Age_Group))
) AS Is_Target
FROM shown s
