WITH st AS (
  SELECT InvoiceNo, StockCode, regexp_replace(coalesce(Description, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS Description, coalesce(Quantity, 0) AS Quantity,
    InvoiceDate, UnitPrice, CustomerID, regexp_replace(coalesce(Country, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS Country, coalesce(line_total, 0) AS line_total
  FROM staged_lines WHERE InvoiceDate IS NOT NULL
),
sl AS (SELECT * FROM st WHERE CAST(InvoiceDate AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'),
k AS (SELECT count(*) AS row_count, sum(line_total) AS revenue, CAST(sum(Quantity) AS BIGINT) AS units, count(DISTINCT InvoiceNo) AS invoices,
  count(DISTINCT CustomerID) AS customers, count(DISTINCT StockCode) AS products,
  coalesce(sum(CASE WHEN Country = 'United Kingdom' THEN line_total END), 0) AS home FROM sl),
iv AS (SELECT coalesce(avg(r), 0)::DOUBLE AS avg_invoice_value FROM (SELECT sum(line_total) AS r FROM sl WHERE InvoiceNo IS NOT NULL GROUP BY InvoiceNo) x)
SELECT row_count, revenue, units, invoices, customers, products, avg_invoice_value,
  (row_count / greatest(invoices, 1))::DOUBLE AS avg_lines_per_invoice,
  (coalesce(revenue, 0) / greatest(customers, 1))::DOUBLE AS avg_spend_per_customer,
  (home / greatest(coalesce(revenue, 0), 1))::DOUBLE AS uk_revenue_share
FROM k, iv
