WITH st AS ({{read_staging}}),
k AS (SELECT *, date_trunc('month', InvoiceDate) AS m, date_trunc('month', min(InvoiceDate) OVER (PARTITION BY CustomerID)) AS c FROM st WHERE CustomerID IS NOT NULL),
sizes AS (SELECT c, count(DISTINCT CustomerID) AS cohort_size FROM k GROUP BY 1),
grid AS (SELECT *, unnest(range(0, date_diff('month', c, (SELECT max(m) FROM k)) + 1)) AS num FROM sizes),
cells AS (SELECT c, date_diff('month', c, m) AS num, count(DISTINCT CustomerID) AS active, sum(line_total) AS revenue FROM k GROUP BY 1, 2)
SELECT strftime(c, '%Y-%m') AS cohort, num::INTEGER AS month_number, cohort_size, coalesce(active, 0) AS active_customers,
  coalesce(active, 0) / cohort_size AS retention, coalesce(revenue, 0) AS revenue
FROM grid LEFT JOIN cells USING (c, num)
