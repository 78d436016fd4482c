WITH st AS ({{read_staging}}),
p AS (
  SELECT *, InvoiceDate > (SELECT max(InvoiceDate) - INTERVAL 365 DAY FROM st) AS recent FROM st
  WHERE InvoiceDate > (SELECT max(InvoiceDate) - INTERVAL 730 DAY FROM st)
),
s AS (
  SELECT StockCode, CASE WHEN bool_and(recent) THEN 'new' WHEN bool_or(recent) THEN 'kept' ELSE 'lost' END AS kind,
    coalesce(sum(Quantity) FILTER (NOT recent), 0)::BIGINT AS units_before, coalesce(sum(Quantity) FILTER (recent), 0)::BIGINT AS units_now,
    coalesce(sum(line_total) FILTER (NOT recent), 0)::DECIMAL(28,4) AS revenue_before,
    coalesce(sum(line_total) FILTER (recent), 0)::DECIMAL(28,4) AS revenue_now
  FROM p GROUP BY 1
),
w AS (SELECT *, (units_now - units_before)::HUGEINT * (revenue_before * 10000)::HUGEINT AS worth FROM s),
v AS (
  SELECT *, CASE WHEN kind <> 'kept' THEN NULL WHEN units_before = 0 THEN 0
    ELSE (sign(worth) * ((2 * abs(worth) + units_before) // (2 * units_before)))::DECIMAL(28,0) / 10000 END AS volume_effect
  FROM w
)
SELECT StockCode, kind, units_before, units_now, revenue_before, revenue_now, revenue_now - revenue_before AS change,
  volume_effect, revenue_now - revenue_before - volume_effect AS price_effect
FROM v
