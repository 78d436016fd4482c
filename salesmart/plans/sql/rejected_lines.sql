WITH r AS (SELECT *, row_number() OVER (PARTITION BY src_file, src_line) AS copy FROM ({{read_raw_sales}})),
v AS (SELECT DISTINCT src_file, src_line, Quantity AS q, UnitPrice AS p, CustomerID AS c FROM ({{coerce_numbers}})),
d AS (SELECT DISTINCT src_file, src_line, InvoiceDate AS t FROM ({{parse_invoice_dates}})),
kept AS (SELECT src_file, src_line, 1 AS copy, TRUE AS kept FROM ({{dedupe_lines}}))
SELECT r.* EXCLUDE (copy),
  CASE WHEN c IS NULL THEN 'customer' WHEN q < 1 THEN 'quantity' WHEN p IS NULL OR p <= 0 THEN 'price' WHEN t IS NULL THEN 'date' ELSE 'duplicate' END AS reason
FROM r JOIN v USING (src_file, src_line) JOIN d USING (src_file, src_line) LEFT JOIN kept USING (src_file, src_line, copy)
WHERE kept IS NULL
