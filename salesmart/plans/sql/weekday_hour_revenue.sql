WITH whr AS (SELECT dayofweek(InvoiceDate)::INTEGER AS weekday_num, any_value(['Sun','Mon','Tue','Wed','Thu','Fri','Sat'][dayofweek(InvoiceDate) + 1]) AS weekday, coalesce(sum(CASE WHEN hour(InvoiceDate) = 0 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h00, coalesce(sum(CASE WHEN hour(InvoiceDate) = 1 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h01, coalesce(sum(CASE WHEN hour(InvoiceDate) = 2 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h02, coalesce(sum(CASE WHEN hour(InvoiceDate) = 3 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h03, coalesce(sum(CASE WHEN hour(InvoiceDate) = 4 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h04, coalesce(sum(CASE WHEN hour(InvoiceDate) = 5 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h05, coalesce(sum(CASE WHEN hour(InvoiceDate) = 6 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h06, coalesce(sum(CASE WHEN hour(InvoiceDate) = 7 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h07, coalesce(sum(CASE WHEN hour(InvoiceDate) = 8 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h08, coalesce(sum(CASE WHEN hour(InvoiceDate) = 9 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h09, coalesce(sum(CASE WHEN hour(InvoiceDate) = 10 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h10, coalesce(sum(CASE WHEN hour(InvoiceDate) = 11 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h11, coalesce(sum(CASE WHEN hour(InvoiceDate) = 12 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h12, coalesce(sum(CASE WHEN hour(InvoiceDate) = 13 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h13, coalesce(sum(CASE WHEN hour(InvoiceDate) = 14 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h14, coalesce(sum(CASE WHEN hour(InvoiceDate) = 15 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h15, coalesce(sum(CASE WHEN hour(InvoiceDate) = 16 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h16, coalesce(sum(CASE WHEN hour(InvoiceDate) = 17 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h17, coalesce(sum(CASE WHEN hour(InvoiceDate) = 18 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h18, coalesce(sum(CASE WHEN hour(InvoiceDate) = 19 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h19, coalesce(sum(CASE WHEN hour(InvoiceDate) = 20 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h20, coalesce(sum(CASE WHEN hour(InvoiceDate) = 21 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h21, coalesce(sum(CASE WHEN hour(InvoiceDate) = 22 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h22, coalesce(sum(CASE WHEN hour(InvoiceDate) = 23 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h23 FROM staged_lines WHERE InvoiceDate IS NOT NULL GROUP BY 1)
SELECT * FROM whr
