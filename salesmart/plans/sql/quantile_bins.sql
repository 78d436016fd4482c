WITH st AS (
  SELECT InvoiceNo, StockCode, regexp_replace(coalesce(Description, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS Description, coalesce(Quantity, 0) AS Quantity,
    InvoiceDate, UnitPrice, CustomerID, regexp_replace(coalesce(Country, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS Country, coalesce(line_total, 0) AS line_total
  FROM staged_lines WHERE InvoiceDate IS NOT NULL
),
src AS (SELECT * FROM st WHERE CustomerID IS NOT NULL ),
m AS (SELECT CustomerID, max(InvoiceDate) AS last_invoice, count(DISTINCT InvoiceNo) AS frequency, sum(line_total) AS monetary FROM src GROUP BY 1),
r AS (SELECT m.*, date_diff('second', last_invoice, (SELECT max(InvoiceDate) FROM src)) / 86400.0 AS recency_days FROM m),
e AS (SELECT list_sort(list_distinct(quantile_cont(recency_days::DOUBLE, [0, 0.2, 0.4, 0.6, 0.8, 1]))) AS re,
             list_sort(list_distinct(quantile_cont(frequency::DOUBLE, [0, 0.2, 0.4, 0.6, 0.8, 1]))) AS fe,
             list_sort(list_distinct(quantile_cont(monetary::DOUBLE, [0, 0.2, 0.4, 0.6, 0.8, 1]))) AS me FROM r),
s AS (SELECT r.*,
  CAST(greatest(greatest(len(re) - 1, 1) - greatest(len(list_filter(re, lambda x: x < r.recency_days::DOUBLE)) - 1, 0), 1) AS INTEGER) AS r_score,
  CAST(greatest(len(list_filter(fe, lambda x: x < r.frequency::DOUBLE)) - 1, 0) + 1 AS INTEGER) AS f_score,
  CAST(greatest(len(list_filter(me, lambda x: x < r.monetary::DOUBLE)) - 1, 0) + 1 AS INTEGER) AS m_score
  FROM r, e),
seg AS (SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_segment FROM s)
SELECT CustomerID, monetary::DOUBLE AS value, CAST(greatest(len(list_filter(me, lambda x: x < r.monetary::DOUBLE)) - 1, 0) AS INTEGER) AS code, CAST(greatest(len(me) - 1, 1) AS INTEGER) AS n_bins FROM r, e
