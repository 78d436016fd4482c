WITH items AS (SELECT DISTINCT InvoiceNo, StockCode FROM ({{read_staging}}) WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL),
n AS (SELECT count(DISTINCT InvoiceNo) AS n FROM items),
c AS (SELECT StockCode, count(*) AS k FROM items GROUP BY 1),
pairs AS (
  SELECT a.StockCode AS product_a, b.StockCode AS product_b, count(*) AS baskets
  FROM items a JOIN items b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode GROUP BY 1, 2
)
SELECT product_a, product_b, baskets, x.k AS baskets_a, y.k AS baskets_b, baskets / x.k AS confidence_ab, baskets / y.k AS confidence_ba,
  baskets * n / (x.k * y.k) AS lift
FROM pairs JOIN c x ON x.StockCode = product_a JOIN c y ON y.StockCode = product_b, n
WHERE baskets >= 2 AND baskets * 1000 >= n
