WITH k AS (
  SELECT sum(line_total) AS revenue, CAST(sum(Quantity) AS BIGINT) AS units, count(DISTINCT InvoiceNo) AS invoices,
    count(DISTINCT CustomerID) AS customers, count(DISTINCT StockCode) AS products, count(*) AS line_items,
    count(DISTINCT Country) AS countries, min(InvoiceDate) AS min_date, max(InvoiceDate) AS max_date,
    coalesce(sum(CASE WHEN Country = 'United Kingdom' THEN line_total END), 0) AS uk_revenue
  FROM staged_lines
)
SELECT *, coalesce(revenue / nullif(invoices, 0), 0)::DOUBLE AS avg_invoice_value,
  coalesce(line_items / nullif(invoices, 0), 0)::DOUBLE AS avg_lines_per_invoice,
  coalesce(revenue / nullif(customers, 0), 0)::DOUBLE AS avg_spend_per_customer,
  coalesce(uk_revenue / nullif(revenue, 0), 0)::DOUBLE AS uk_revenue_share
FROM k
