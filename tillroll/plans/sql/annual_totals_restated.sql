WITH parsed AS ({parsed_lines}),
known AS (
    SELECT Year, CAST(date_trunc('month', received_at) AS DATE) AS Known_Month, Order_Quantity AS units,
        round(Order_Quantity * Unit_Price, 0) - round(Order_Quantity * Unit_Cost, 0) AS profit
    FROM parsed
    WHERE readable AND Year IS NOT NULL
      AND received_at = (SELECT min(received_at) FROM extract_lines e WHERE e.file_name = parsed.file_name)
),
months AS (SELECT DISTINCT Year, Known_Month FROM known)
SELECT m.Year, m.Known_Month,
    CAST(coalesce(sum(k.units) FILTER (k.Known_Month <= m.Known_Month), 0) AS BIGINT) AS Units,
    CAST(coalesce(sum(k.profit) FILTER (k.Known_Month <= m.Known_Month), 0) AS DECIMAL(28,0)) AS Profit,
    CAST(coalesce(sum(k.units) FILTER (k.Known_Month > m.Known_Month), 0) AS BIGINT) AS Later_Units,
    CAST(coalesce(sum(k.profit) FILTER (k.Known_Month > m.Known_Month), 0) AS DECIMAL(28,0)) AS Later_Profit
FROM months m JOIN known k ON k.Year = m.Year
GROUP BY m.Year, m.Known_Month
