WITH inv AS (SELECT InvoiceNo, sum(line_total)::DOUBLE AS v FROM staged_lines WHERE InvoiceNo IS NOT NULL GROUP BY 1),
q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, count(*) AS n FROM inv),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT q1, median, q3, iqr, lower_fence, upper_fence,
  (SELECT min(v) FROM inv WHERE v >= lower_fence) AS lower_whisker,
  (SELECT max(v) FROM inv WHERE v <= upper_fence) AS upper_whisker,
  (SELECT count(*) FROM inv WHERE v < lower_fence OR v > upper_fence) AS outliers,
  n AS invoices
FROM f
