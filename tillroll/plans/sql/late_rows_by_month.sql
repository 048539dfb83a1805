WITH first_delivery AS (
    SELECT file_name, min(received_at) AS received_at FROM extract_lines GROUP BY file_name
),
parsed AS ({parsed_lines}),
kept AS (
    SELECT
        p.Order_Quantity,
        date_trunc('month', {purchase_day}) AS sale_month,
        try(make_date(
            TRY_CAST(regexp_extract(p.file_name, 'sales_([0-9]{4})_([0-9]{2})\.csv$', 1) AS INTEGER),
            TRY_CAST(regexp_extract(p.file_name, 'sales_([0-9]{4})_([0-9]{2})\.csv$', 2) AS INTEGER),
            1
        )) AS covered
    FROM parsed p
    JOIN first_delivery f ON f.file_name = p.file_name AND f.received_at = p.received_at
    WHERE p.readable
)
SELECT
    CAST(sale_month AS DATE) AS Sale_Month,
    count(*) AS Lines,
    coalesce(sum(Order_Quantity), 0) AS Units,
    count(*) FILTER (WHERE sale_month < covered) AS Late_Lines,
    coalesce(sum(Order_Quantity) FILTER (WHERE sale_month < covered), 0) AS Late_Units,
    coalesce(max(date_diff('month', sale_month, covered)) FILTER (WHERE sale_month < covered), 0) AS Max_Months_Late
FROM kept
GROUP BY sale_month
ORDER BY Sale_Month
