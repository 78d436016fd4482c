WITH inv AS (SELECT InvoiceNo, sum(line_total)::DOUBLE AS v FROM staged_lines WHERE InvoiceNo IS NOT NULL GROUP BY 1)
SELECT quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.9) AS p90, quantile_cont(v, 0.95) AS p95, count(*) AS invoices FROM inv
