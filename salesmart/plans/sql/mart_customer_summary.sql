SELECT CustomerID, sum(line_total) AS revenue, CAST(sum(Quantity) AS BIGINT) AS units, count(DISTINCT InvoiceNo) AS invoices FROM staged_lines GROUP BY 1
