WITH st AS (SELECT * FROM ({{read_staging}}) WHERE CustomerID IS NOT NULL),
d AS (SELECT CustomerID, CAST(InvoiceDate AS DATE) AS day, sum(line_total) AS spent FROM st GROUP BY 1, 2),
g AS (SELECT *, day - lag(day) OVER (PARTITION BY CustomerID ORDER BY day) AS gap FROM d),
c AS (
  SELECT CustomerID, count(*) AS purchase_days, max(day) AS last_purchase, median(gap)::DOUBLE AS median_gap, sum(spent)::DOUBLE AS spent
  FROM g GROUP BY 1 HAVING count(*) > 1
),
e AS (SELECT *, last_purchase + CAST(floor(median_gap + 0.5) AS INTEGER) AS due_date FROM c)
SELECT CustomerID, purchase_days, last_purchase, median_gap, due_date,
  (SELECT CAST(max(InvoiceDate) AS DATE) FROM st) - due_date AS days_overdue, spent / purchase_days AS revenue_per_day
FROM e
