WITH labels AS (
    SELECT unnest([
        {'c': 'Age_Group', 'v': Age_Group}, {'c': 'Customer_Gender', 'v': Customer_Gender}, {'c': 'Country', 'v': Country},
        {'c': 'State', 'v': State}, {'c': 'Product_Category', 'v': Product_Category}, {'c': 'Sub_Category', 'v': Sub_Category},
        {'c': 'Product', 'v': Product}
    ]) AS l
    FROM sale_records
),
counted AS (
    SELECT l.c AS c, l.v AS v, lower(trim(nfc_normalize(l.v))) AS form, count(*) AS n
    FROM labels
    WHERE l.v IS NOT NULL
    GROUP BY ALL
),
usual AS (SELECT c, form, arg_min(v, {'n': -n, 'v': v}) AS spelling FROM counted GROUP BY c, form),
spelled AS (
    SELECT counted.c, counted.v, coalesce(b.Age_Group, usual.spelling) AS spelling
    FROM counted JOIN usual USING (c, form)
    LEFT JOIN age_bands b ON counted.c = 'Age_Group' AND lower(trim(nfc_normalize(b.Age_Group))) = form
),
rows AS (
    SELECT s.*, ag.spelling AS a, g.spelling AS g, c.spelling AS c, st.spelling AS s, pc.spelling AS pc, sc.spelling AS sc, p.spelling AS p
    FROM sale_records s
    LEFT JOIN spelled ag ON ag.c = 'Age_Group' AND ag.v = s.Age_Group
    LEFT JOIN spelled g ON g.c = 'Customer_Gender' AND g.v = s.Customer_Gender
    LEFT JOIN spelled c ON c.c = 'Country' AND c.v = s.Country
    LEFT JOIN spelled st ON st.c = 'State' AND st.v = s.State
    LEFT JOIN spelled pc ON pc.c = 'Product_Category' AND pc.v = s.Product_Category
    LEFT JOIN spelled sc ON sc.c = 'Sub_Category' AND sc.v = s.Sub_Category
    LEFT JOIN spelled p ON p.c = 'Product' AND p.v = s.Product
),
countries AS (SELECT s, min(c) AS c FROM rows WHERE s IS NOT NULL GROUP BY s HAVING count(DISTINCT c) = 1),
categories AS (SELECT p, min(pc) AS pc FROM rows WHERE p IS NOT NULL GROUP BY p HAVING count(DISTINCT pc) = 1),
kinds AS (SELECT p, min(sc) AS sc FROM rows WHERE p IS NOT NULL GROUP BY p HAVING count(DISTINCT sc) = 1),
filled AS (
    SELECT rows.* EXCLUDE (a, c, pc, sc), coalesce(a, b.Age_Group) AS a, coalesce(rows.c, countries.c) AS c,
        coalesce(rows.pc, categories.pc) AS pc, coalesce(rows.sc, kinds.sc) AS sc
    FROM rows
    LEFT JOIN age_bands b ON Customer_Age BETWEEN b.min_age AND b.max_age
    LEFT JOIN countries ON countries.s = rows.s
    LEFT JOIN categories ON categories.p = rows.p
    LEFT JOIN kinds ON kinds.p = rows.p
)
SELECT Date, Day, Month, Year, Customer_Age, a AS Age_Group, g AS Customer_Gender, c AS Country, s AS State,
    pc AS Product_Category, sc AS Sub_Category, p AS Product, Order_Quantity, Unit_Cost, Unit_Price, Profit, Cost, Revenue,
    list_filter([
        CASE WHEN a IS DISTINCT FROM Age_Group THEN 'Age_Group' END,
        CASE WHEN g IS DISTINCT FROM Customer_Gender THEN 'Customer_Gender' END,
        CASE WHEN c IS DISTINCT FROM Country THEN 'Country' END,
        CASE WHEN s IS DISTINCT FROM State THEN 'State' END,
        CASE WHEN pc IS DISTINCT FROM Product_Category THEN 'Product_Category' END,
        CASE WHEN sc IS DISTINCT FROM Sub_Category THEN 'Sub_Category' END,
        CASE WHEN p IS DISTINCT FROM Product THEN 'Product' END
    ], lambda x: x IS NOT NULL) AS Repaired
FROM filled
