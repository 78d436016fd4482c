WITH st AS (SELECT * FROM ({{read_staging}})),
s AS (
  SELECT InvoiceNo, StockCode, CustomerID, InvoiceDate, count(*) AS n, any_value({d: Description, q: Quantity, p: UnitPrice, c: Country, l: line_total}) AS v, sum(line_total) AS total
  FROM st GROUP BY ALL
),
l AS (SELECT * FROM ({{clean_sales}}) WHERE InvoiceDate <= (SELECT max(InvoiceDate) FROM st)),
j AS (
  SELECT coalesce(s.InvoiceNo, l.InvoiceNo) AS InvoiceNo, coalesce(s.StockCode, l.StockCode) AS StockCode, coalesce(s.CustomerID, l.CustomerID) AS CustomerID,
    coalesce(s.InvoiceDate, l.InvoiceDate) AS InvoiceDate, coalesce(n, 0) AS staged_rows, CASE WHEN l.InvoiceDate IS NULL THEN 0 ELSE 1 END AS landed_rows,
    list_filter([
      CASE WHEN v.d IS DISTINCT FROM l.Description THEN 'Description' END, CASE WHEN v.q IS DISTINCT FROM l.Quantity THEN 'Quantity' END,
      CASE WHEN v.p IS DISTINCT FROM l.UnitPrice THEN 'UnitPrice' END, CASE WHEN v.c IS DISTINCT FROM l.Country THEN 'Country' END,
      CASE WHEN v.l IS DISTINCT FROM l.line_total THEN 'line_total' END], lambda x: x IS NOT NULL) AS diff,
    coalesce(l.line_total, 0) - coalesce(total, 0) AS amount
  FROM s FULL JOIN l ON s.InvoiceDate = l.InvoiceDate AND s.InvoiceNo IS NOT DISTINCT FROM l.InvoiceNo
    AND s.StockCode IS NOT DISTINCT FROM l.StockCode AND s.CustomerID IS NOT DISTINCT FROM l.CustomerID
),
k AS (
  SELECT *, CASE WHEN staged_rows = 0 THEN 'missing' WHEN landed_rows = 0 THEN 'extra' WHEN staged_rows > 1 THEN 'repeated' WHEN len(diff) > 0 THEN 'different' END AS status
  FROM j
)
SELECT InvoiceNo, StockCode, CustomerID, InvoiceDate, status, staged_rows, landed_rows, CASE WHEN status = 'different' THEN diff END AS differences, amount
FROM k WHERE status IS NOT NULL
