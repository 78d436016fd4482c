SELECT 'mart_sales_monthly' AS mart, count(*) AS rows, sum(revenue)::DECIMAL(28,4) AS revenue FROM (SELECT strftime(InvoiceDate, '%Y-%m') AS m, sum(line_total) AS revenue FROM staged_lines GROUP BY 1)
UNION ALL SELECT 'mart_product_summary', count(*), sum(revenue)::DECIMAL(28,4) FROM (SELECT StockCode, Description, sum(line_total) AS revenue FROM staged_lines GROUP BY 1, 2)
UNION ALL SELECT 'mart_country_summary', count(*), sum(revenue)::DECIMAL(28,4) FROM (SELECT Country, sum(line_total) AS revenue FROM staged_lines GROUP BY 1)
UNION ALL SELECT 'mart_customer_summary', count(*), sum(revenue)::DECIMAL(28,4) FROM (SELECT CustomerID, sum(line_total) AS revenue FROM staged_lines GROUP BY 1)
