WITH inv AS (SELECT InvoiceNo, sum(line_total) AS v FROM staged_lines WHERE InvoiceNo IS NOT NULL GROUP BY 1),
b AS (SELECT min(v) AS lo, max(v) AS hi FROM inv)
SELECT CAST(bin AS INTEGER) AS bin, (lo + (bin - 1) * (hi - lo) / 40)::DOUBLE AS bin_start, (lo + bin * (hi - lo) / 40)::DOUBLE AS bin_end, count(*) AS invoices
FROM (SELECT CASE WHEN hi = lo THEN 1 ELSE least(40, 1 + CAST(floor(40 * (v - lo) / (hi - lo)) AS BIGINT)) END AS bin, lo::DOUBLE AS lo, hi::DOUBLE AS hi FROM inv, b) x
GROUP BY bin, lo, hi
