WITH st AS (
  SELECT InvoiceNo, StockCode, regexp_replace(coalesce(Description, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS Description, coalesce(Quantity, 0) AS Quantity,
    InvoiceDate, UnitPrice, CustomerID, regexp_replace(coalesce(Country, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS Country, coalesce(line_total, 0) AS line_total
  FROM staged_lines WHERE InvoiceDate IS NOT NULL
)
SELECT CAST(min(InvoiceDate) AS DATE) AS min_date, CAST(max(InvoiceDate) AS DATE) AS max_date, list_sort(list_distinct(list(Country) FILTER (WHERE Country <> ''))) AS countries, greatest(coalesce(quantile_cont(line_total::DOUBLE, 0.99), 1), 1)::DOUBLE AS max_line_total FROM st
