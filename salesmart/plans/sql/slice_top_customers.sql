WITH st AS (
  SELECT InvoiceNo, CustomerID, coalesce(Quantity, 0) AS Quantity, InvoiceDate, coalesce(line_total, 0) AS line_total
  FROM staged_lines WHERE InvoiceDate IS NOT NULL
)
SELECT CustomerID, sum(line_total) AS revenue, CAST(sum(Quantity) AS BIGINT) AS units, count(DISTINCT InvoiceNo) AS invoices
FROM st WHERE CAST(InvoiceDate AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
GROUP BY 1 ORDER BY revenue DESC, CustomerID NULLS FIRST LIMIT 10
