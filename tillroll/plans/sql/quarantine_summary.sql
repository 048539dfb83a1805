WITH first_delivery AS (
    SELECT file_name, min(received_at) AS received_at FROM extract_lines GROUP BY file_name
),
parsed AS ({parsed_lines}),
rejected AS (
    SELECT
        p.file_name,
        p.received_at,
        CASE
            WHEN n <= 1 THEN 'blank'
            WHEN NOT coalesce(n = 18 OR (n = 19 AND last_part = ''), false) THEN 'field_count'
            WHEN v0 IS NOT NULL AND Date IS NULL THEN 'bad_date'
            WHEN v1 IS NOT NULL AND Day IS NULL THEN 'bad_whole_number'
            WHEN v3 IS NOT NULL AND Year IS NULL THEN 'bad_whole_number'
            WHEN v4 IS NOT NULL AND Customer_Age IS NULL THEN 'bad_whole_number'
            WHEN v12 IS NOT NULL AND Order_Quantity IS NULL THEN 'bad_whole_number'
            WHEN v13 IS NOT NULL AND Unit_Cost IS NULL THEN 'bad_amount'
            WHEN v14 IS NOT NULL AND Unit_Price IS NULL THEN 'bad_amount'
            WHEN v15 IS NOT NULL AND Profit IS NULL THEN 'bad_amount'
            WHEN v16 IS NOT NULL AND Cost IS NULL THEN 'bad_amount'
            WHEN v17 IS NOT NULL AND Revenue IS NULL THEN 'bad_amount'
        END AS Reason
    FROM parsed p
    JOIN first_delivery f ON f.file_name = p.file_name AND f.received_at = p.received_at
    WHERE NOT p.readable
)
SELECT file_name, timezone('UTC', received_at) AS received_at, Reason, count(*) AS Lines
FROM rejected
GROUP BY file_name, received_at, Reason
ORDER BY file_name, Reason
