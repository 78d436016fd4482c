SELECT StockCode, Description, sum(line_total) AS revenue, CAST(sum(Quantity) AS BIGINT) AS units, count(DISTINCT InvoiceNo) AS invoices FROM staged_lines GROUP BY 1, 2 ORDER BY revenue DESC, StockCode NULLS FIRST, Description NULLS FIRST LIMIT 10
