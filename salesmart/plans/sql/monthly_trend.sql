WITH st AS (
  SELECT InvoiceNo, StockCode, regexp_replace(coalesce(Description, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS Description, coalesce(Quantity, 0) AS Quantity,
    InvoiceDate, UnitPrice, CustomerID, regexp_replace(coalesce(Country, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS Country, coalesce(line_total, 0) AS line_total
  FROM staged_lines WHERE InvoiceDate IS NOT NULL
),
m AS (SELECT strftime(InvoiceDate, '%Y-%m') AS year_month, sum(line_total) AS revenue FROM st GROUP BY 1)
SELECT year_month, revenue, avg(revenue) OVER (ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)::DOUBLE AS trend FROM m
