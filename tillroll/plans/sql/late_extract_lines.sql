WITH first_delivery AS (
    SELECT file_name, min(received_at) AS received_at FROM extract_lines GROUP BY file_name
),
parsed AS ({parsed_lines}),
kept AS (
    SELECT p.*, {purchase_day} AS pd
    FROM parsed p
    JOIN first_delivery f ON f.file_name = p.file_name AND f.received_at = p.received_at
),
files AS (
    SELECT
        file_name,
        try(make_date(
            TRY_CAST(regexp_extract(file_name, 'sales_([0-9]{4})_([0-9]{2})\.csv$', 1) AS INTEGER),
            TRY_CAST(regexp_extract(file_name, 'sales_([0-9]{4})_([0-9]{2})\.csv$', 2) AS INTEGER),
            1
        )) AS Covered_Month
    FROM first_delivery
)
SELECT
    f.file_name,
    f.Covered_Month,
    count(k.file_name) FILTER (WHERE k.readable) AS Read_Lines,
    count(k.file_name) FILTER (WHERE k.readable AND date_trunc('month', k.pd) < f.Covered_Month) AS Late_Lines
FROM files f
LEFT JOIN kept k ON k.file_name = f.file_name
GROUP BY f.file_name, f.Covered_Month
