SELECT InvoiceNo, sum(line_total) AS invoice_revenue, CAST(sum(Quantity) AS BIGINT) AS units, count(DISTINCT StockCode) AS distinct_products FROM staged_lines GROUP BY 1
