WITH st AS (
  SELECT InvoiceNo, StockCode, regexp_replace(coalesce(Description, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS Description, coalesce(Quantity, 0) AS Quantity,
    InvoiceDate, UnitPrice, CustomerID, regexp_replace(coalesce(Country, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS Country, coalesce(line_total, 0) AS line_total
  FROM staged_lines WHERE InvoiceDate IS NOT NULL
)
SELECT * FROM st WHERE CAST(InvoiceDate AS DATE) BETWEEN DATE '2022-06-01' AND DATE '2023-11-30' AND line_total >= 10 AND Country IN ('United Kingdom', 'Germany') AND regexp_matches(lower(Description), 'mug')
