WITH st AS ({{read_staging}}),
p AS (SELECT StockCode, CAST(sum(line_total) AS DECIMAL(28,4)) AS revenue FROM st GROUP BY 1),
w AS (
  SELECT *, row_number() OVER o AS position, count(*) OVER () AS n, sum(revenue) OVER () AS total,
    sum(revenue) OVER (ORDER BY revenue DESC, StockCode NULLS FIRST ROWS UNBOUNDED PRECEDING) AS cum
  FROM p WINDOW o AS (ORDER BY revenue DESC, StockCode NULLS FIRST)
)
SELECT StockCode, revenue, position, cum AS cumulative_revenue,
  CASE WHEN total > 0 THEN cum::DOUBLE / total::DOUBLE END AS cumulative_share,
  position / n AS product_share, total > 0 AND (cum - revenue) * 10 < total * 8 AS core
FROM w
