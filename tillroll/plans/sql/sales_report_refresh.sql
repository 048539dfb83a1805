-- The readable lines of first deliveries stand in for the raw sales table.
WITH parsed AS ({parsed_lines}),
sale_records AS (
    SELECT * FROM parsed
    WHERE readable AND received_at = (SELECT min(received_at) FROM extract_lines e WHERE e.file_name = parsed.file_name)
)
SELECT s.*, p.* EXCLUDE (Year)
FROM ({annual_sales_report}) s JOIN ({annual_profit_report}) p ON p.Year = s.Year
