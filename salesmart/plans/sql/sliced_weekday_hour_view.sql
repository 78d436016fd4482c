WITH st AS (
  SELECT InvoiceNo, StockCode, regexp_replace(coalesce(Description, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS Description, coalesce(Quantity, 0) AS Quantity,
    InvoiceDate, UnitPrice, CustomerID, regexp_replace(coalesce(Country, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS Country, coalesce(line_total, 0) AS line_total
  FROM staged_lines WHERE InvoiceDate IS NOT NULL
),
sl AS (SELECT * FROM st WHERE Country IN ('Germany', 'France', 'Netherlands')),
whr AS (SELECT dayofweek(InvoiceDate)::INTEGER AS weekday_num, any_value(['Sun','Mon','Tue','Wed','Thu','Fri','Sat'][dayofweek(InvoiceDate) + 1]) AS weekday, coalesce(sum(CASE WHEN hour(InvoiceDate) = 0 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h00, coalesce(sum(CASE WHEN hour(InvoiceDate) = 1 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h01, coalesce(sum(CASE WHEN hour(InvoiceDate) = 2 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h02, coalesce(sum(CASE WHEN hour(InvoiceDate) = 3 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h03, coalesce(sum(CASE WHEN hour(InvoiceDate) = 4 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h04, coalesce(sum(CASE WHEN hour(InvoiceDate) = 5 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h05, coalesce(sum(CASE WHEN hour(InvoiceDate) = 6 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h06, coalesce(sum(CASE WHEN hour(InvoiceDate) = 7 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h07, coalesce(sum(CASE WHEN hour(InvoiceDate) = 8 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h08, coalesce(sum(CASE WHEN hour(InvoiceDate) = 9 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h09, coalesce(sum(CASE WHEN hour(InvoiceDate) = 10 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h10, coalesce(sum(CASE WHEN hour(InvoiceDate) = 11 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h11, coalesce(sum(CASE WHEN hour(InvoiceDate) = 12 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h12, coalesce(sum(CASE WHEN hour(InvoiceDate) = 13 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h13, coalesce(sum(CASE WHEN hour(InvoiceDate) = 14 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h14, coalesce(sum(CASE WHEN hour(InvoiceDate) = 15 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h15, coalesce(sum(CASE WHEN hour(InvoiceDate) = 16 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h16, coalesce(sum(CASE WHEN hour(InvoiceDate) = 17 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h17, coalesce(sum(CASE WHEN hour(InvoiceDate) = 18 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h18, coalesce(sum(CASE WHEN hour(InvoiceDate) = 19 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h19, coalesce(sum(CASE WHEN hour(InvoiceDate) = 20 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h20, coalesce(sum(CASE WHEN hour(InvoiceDate) = 21 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h21, coalesce(sum(CASE WHEN hour(InvoiceDate) = 22 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h22, coalesce(sum(CASE WHEN hour(InvoiceDate) = 23 THEN coalesce(line_total, 0) END), 0)::DECIMAL(28,4) AS h23 FROM sl WHERE InvoiceDate IS NOT NULL GROUP BY 1),
sh AS (SELECT weekday_num, weekday, CASE WHEN (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23) = 0 THEN 0.0 ELSE h00::DOUBLE * 100.0 / (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23)::DOUBLE END AS h00, CASE WHEN (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23) = 0 THEN 0.0 ELSE h01::DOUBLE * 100.0 / (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23)::DOUBLE END AS h01, CASE WHEN (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23) = 0 THEN 0.0 ELSE h02::DOUBLE * 100.0 / (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23)::DOUBLE END AS h02, CASE WHEN (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23) = 0 THEN 0.0 ELSE h03::DOUBLE * 100.0 / (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23)::DOUBLE END AS h03, CASE WHEN (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23) = 0 THEN 0.0 ELSE h04::DOUBLE * 100.0 / (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23)::DOUBLE END AS h04, CASE WHEN (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23) = 0 THEN 0.0 ELSE h05::DOUBLE * 100.0 / (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23)::DOUBLE END AS h05, CASE WHEN (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23) = 0 THEN 0.0 ELSE h06::DOUBLE * 100.0 / (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23)::DOUBLE END AS h06, CASE WHEN (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23) = 0 THEN 0.0 ELSE h07::DOUBLE * 100.0 / (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23)::DOUBLE END AS h07, CASE WHEN (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23) = 0 THEN 0.0 ELSE h08::DOUBLE * 100.0 / (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23)::DOUBLE END AS h08, CASE WHEN (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23) = 0 THEN 0.0 ELSE h09::DOUBLE * 100.0 / (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23)::DOUBLE END AS h09, CASE WHEN (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23) = 0 THEN 0.0 ELSE h10::DOUBLE * 100.0 / (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23)::DOUBLE END AS h10, CASE WHEN (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23) = 0 THEN 0.0 ELSE h11::DOUBLE * 100.0 / (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23)::DOUBLE END AS h11, CASE WHEN (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23) = 0 THEN 0.0 ELSE h12::DOUBLE * 100.0 / (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23)::DOUBLE END AS h12, CASE WHEN (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23) = 0 THEN 0.0 ELSE h13::DOUBLE * 100.0 / (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23)::DOUBLE END AS h13, CASE WHEN (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23) = 0 THEN 0.0 ELSE h14::DOUBLE * 100.0 / (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23)::DOUBLE END AS h14, CASE WHEN (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23) = 0 THEN 0.0 ELSE h15::DOUBLE * 100.0 / (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23)::DOUBLE END AS h15, CASE WHEN (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23) = 0 THEN 0.0 ELSE h16::DOUBLE * 100.0 / (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23)::DOUBLE END AS h16, CASE WHEN (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23) = 0 THEN 0.0 ELSE h17::DOUBLE * 100.0 / (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23)::DOUBLE END AS h17, CASE WHEN (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23) = 0 THEN 0.0 ELSE h18::DOUBLE * 100.0 / (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23)::DOUBLE END AS h18, CASE WHEN (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23) = 0 THEN 0.0 ELSE h19::DOUBLE * 100.0 / (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23)::DOUBLE END AS h19, CASE WHEN (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23) = 0 THEN 0.0 ELSE h20::DOUBLE * 100.0 / (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23)::DOUBLE END AS h20, CASE WHEN (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23) = 0 THEN 0.0 ELSE h21::DOUBLE * 100.0 / (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23)::DOUBLE END AS h21, CASE WHEN (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23) = 0 THEN 0.0 ELSE h22::DOUBLE * 100.0 / (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23)::DOUBLE END AS h22, CASE WHEN (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23) = 0 THEN 0.0 ELSE h23::DOUBLE * 100.0 / (h00 + h01 + h02 + h03 + h04 + h05 + h06 + h07 + h08 + h09 + h10 + h11 + h12 + h13 + h14 + h15 + h16 + h17 + h18 + h19 + h20 + h21 + h22 + h23)::DOUBLE END AS h23 FROM whr)
SELECT weekday_num, weekday, h08, h09, h10, h11, h12, h13, h14, h15, h16, h17, h18 FROM sh
