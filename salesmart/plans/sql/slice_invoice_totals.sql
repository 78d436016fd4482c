WITH st AS (
  SELECT InvoiceNo, StockCode, regexp_replace(coalesce(Description, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS Description, coalesce(Quantity, 0) AS Quantity,
    InvoiceDate, UnitPrice, CustomerID, regexp_replace(coalesce(Country, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS Country, coalesce(line_total, 0) AS line_total
  FROM staged_lines WHERE InvoiceDate IS NOT NULL
),
sl AS (SELECT * FROM st WHERE CAST(InvoiceDate AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-12-31')
SELECT InvoiceNo, sum(line_total) AS invoice_revenue FROM sl WHERE InvoiceNo IS NOT NULL GROUP BY 1
