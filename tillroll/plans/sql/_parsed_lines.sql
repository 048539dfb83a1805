-- Data lines of extract_lines, each landed row once, with the field count n, the
-- 19th field last_part, the non-empty field texts v0-v17, typed fields and a readable flag.
SELECT
    file_name,
    line_no,
    received_at,
    line,
    n,
    last_part,
    v0, v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17,
    Date, Day, Month, Year, Customer_Age, Age_Group, Customer_Gender, Country, State, Product_Category, Sub_Category, Product, Order_Quantity, Unit_Cost, Unit_Price, Profit, Cost, Revenue,
    coalesce((n = 18 OR (n = 19 AND last_part = ''))
        AND (v0 IS NULL OR Date IS NOT NULL)
        AND (v1 IS NULL OR Day IS NOT NULL)
        AND (v2 IS NULL OR Month IS NOT NULL)
        AND (v3 IS NULL OR Year IS NOT NULL)
        AND (v4 IS NULL OR Customer_Age IS NOT NULL)
        AND (v5 IS NULL OR Age_Group IS NOT NULL)
        AND (v6 IS NULL OR Customer_Gender IS NOT NULL)
        AND (v7 IS NULL OR Country IS NOT NULL)
        AND (v8 IS NULL OR State IS NOT NULL)
        AND (v9 IS NULL OR Product_Category IS NOT NULL)
        AND (v10 IS NULL OR Sub_Category IS NOT NULL)
        AND (v11 IS NULL OR Product IS NOT NULL)
        AND (v12 IS NULL OR Order_Quantity IS NOT NULL)
        AND (v13 IS NULL OR Unit_Cost IS NOT NULL)
        AND (v14 IS NULL OR Unit_Price IS NOT NULL)
        AND (v15 IS NULL OR Profit IS NOT NULL)
        AND (v16 IS NULL OR Cost IS NOT NULL)
        AND (v17 IS NULL OR Revenue IS NOT NULL), false) AS readable
FROM (
    SELECT
        file_name,
        line_no,
        received_at,
        line,
        n,
        last_part,
        v0, v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17,
        CASE WHEN regexp_full_match(v0, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-5][0-9]\.[0-9]{3})?') THEN try_strptime(v0, ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%d']) END AS Date,
        CASE WHEN regexp_full_match(v1, '[0-9]+') THEN TRY_CAST(v1 AS INTEGER) END AS Day,
        v2 AS Month,
        CASE WHEN regexp_full_match(v3, '[0-9]+') THEN TRY_CAST(v3 AS INTEGER) END AS Year,
        CASE WHEN regexp_full_match(v4, '[0-9]+') THEN TRY_CAST(v4 AS INTEGER) END AS Customer_Age,
        v5 AS Age_Group,
        v6 AS Customer_Gender,
        v7 AS Country,
        v8 AS State,
        v9 AS Product_Category,
        v10 AS Sub_Category,
        v11 AS Product,
        CASE WHEN regexp_full_match(v12, '[0-9]+') THEN TRY_CAST(v12 AS BIGINT) END AS Order_Quantity,
        CASE WHEN regexp_full_match(v13, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(v13 AS DECIMAL(18,2)) END AS Unit_Cost,
        CASE WHEN regexp_full_match(v14, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(v14 AS DECIMAL(18,2)) END AS Unit_Price,
        CASE WHEN regexp_full_match(v15, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(v15 AS DECIMAL(18,2)) END AS Profit,
        CASE WHEN regexp_full_match(v16, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(v16 AS DECIMAL(18,2)) END AS Cost,
        CASE WHEN regexp_full_match(v17, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(v17 AS DECIMAL(18,2)) END AS Revenue
    FROM (
        SELECT
            *,
            len(parts) AS n,
            parts[19] AS last_part,
            CASE WHEN parts[1] <> '' THEN parts[1] END AS v0,
        CASE WHEN parts[2] <> '' THEN parts[2] END AS v1,
        CASE WHEN parts[3] <> '' THEN parts[3] END AS v2,
        CASE WHEN parts[4] <> '' THEN parts[4] END AS v3,
        CASE WHEN parts[5] <> '' THEN parts[5] END AS v4,
        CASE WHEN parts[6] <> '' THEN parts[6] END AS v5,
        CASE WHEN parts[7] <> '' THEN parts[7] END AS v6,
        CASE WHEN parts[8] <> '' THEN parts[8] END AS v7,
        CASE WHEN parts[9] <> '' THEN parts[9] END AS v8,
        CASE WHEN parts[10] <> '' THEN parts[10] END AS v9,
        CASE WHEN parts[11] <> '' THEN parts[11] END AS v10,
        CASE WHEN parts[12] <> '' THEN parts[12] END AS v11,
        CASE WHEN parts[13] <> '' THEN parts[13] END AS v12,
        CASE WHEN parts[14] <> '' THEN parts[14] END AS v13,
        CASE WHEN parts[15] <> '' THEN parts[15] END AS v14,
        CASE WHEN parts[16] <> '' THEN parts[16] END AS v15,
        CASE WHEN parts[17] <> '' THEN parts[17] END AS v16,
        CASE WHEN parts[18] <> '' THEN parts[18] END AS v17
        FROM (
            SELECT *, string_split(regexp_replace(line, '\r$', ''), ';') AS parts
            FROM (SELECT DISTINCT file_name, line_no, received_at, line FROM extract_lines)
            WHERE line_no > 1
        )
    )
)
