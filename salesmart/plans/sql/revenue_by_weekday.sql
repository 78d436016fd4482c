SELECT dayofweek(InvoiceDate)::INTEGER AS weekday_num, any_value(['Sun','Mon','Tue','Wed','Thu','Fri','Sat'][dayofweek(InvoiceDate) + 1]) AS weekday, sum(line_total) AS revenue, count(DISTINCT InvoiceNo) AS invoices FROM staged_lines GROUP BY 1
