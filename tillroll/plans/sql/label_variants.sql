WITH pairs AS (
    SELECT 'Customer_Gender' AS "Column", Customer_Gender AS Value FROM sale_records
    UNION ALL
    SELECT 'Age_Group' AS "Column", Age_Group AS Value FROM sale_records
    UNION ALL
    SELECT 'Country' AS "Column", Country AS Value FROM sale_records
    UNION ALL
    SELECT 'State' AS "Column", State AS Value FROM sale_records
    UNION ALL
    SELECT 'Product_Category' AS "Column", Product_Category AS Value FROM sale_records
    UNION ALL
    SELECT 'Sub_Category' AS "Column", Sub_Category AS Value FROM sale_records
    UNION ALL
    SELECT 'Product' AS "Column", Product AS Value FROM sale_records
    UNION ALL
    SELECT 'Month' AS "Column", Month AS Value FROM sale_records
),
counted AS (
    SELECT "Column", Value, count(*) AS Lines
    FROM pairs
    WHERE Value IS NOT NULL
    GROUP BY "Column", Value
),
spelled AS (
    SELECT *, lower(trim(nfc_normalize(Value), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS Canonical
    FROM counted
)
SELECT "Column", Value, Canonical, Lines
FROM spelled
QUALIFY count(*) OVER (PARTITION BY "Column", Canonical) > 1
