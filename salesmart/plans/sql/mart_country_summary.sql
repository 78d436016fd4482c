SELECT Country, sum(line_total) AS revenue, CAST(sum(Quantity) AS BIGINT) AS units, count(DISTINCT InvoiceNo) AS invoices, count(DISTINCT CustomerID) AS customers FROM staged_lines GROUP BY 1
