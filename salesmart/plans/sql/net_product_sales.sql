WITH sales AS (SELECT * FROM ({{clean_sales}})),
returned AS (
  WITH invoice_lines_raw AS (
    SELECT * REPLACE (CASE WHEN regexp_matches(Quantity, '^\s*-') THEN replace(Quantity, '-', '') ELSE '-' || Quantity END AS Quantity)
    FROM main.invoice_lines_raw
  )
  SELECT * FROM ({{clean_sales}})
),
u AS (
  SELECT StockCode, Quantity AS su, line_total AS sr, 0 AS ru, 0 AS rr FROM sales
  UNION ALL SELECT StockCode, 0, 0, Quantity, line_total FROM returned
),
s AS (SELECT StockCode, sum(su)::BIGINT AS sold_units, sum(sr) AS sold_revenue, sum(ru)::BIGINT AS returned_units, sum(rr) AS refunds FROM u GROUP BY 1)
SELECT *, sold_revenue - refunds AS net_revenue, returned_units / nullif(sold_units, 0) AS return_rate FROM s
