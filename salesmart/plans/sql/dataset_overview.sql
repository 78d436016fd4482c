SELECT count(*) AS rows_count, count(DISTINCT CustomerID) AS customers, count(DISTINCT Country) AS countries, min(InvoiceDate) AS min_date, max(InvoiceDate) AS max_date FROM staged_lines
