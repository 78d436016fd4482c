WITH sdedup AS (SELECT * EXCLUDE (rid) FROM (SELECT *, row_number() OVER () AS rid FROM staged_lines) QUALIFY row_number() OVER (PARTITION BY InvoiceNo, StockCode, CustomerID, InvoiceDate ORDER BY rid) = 1)
SELECT * FROM sdedup
