WITH cut AS (SELECT max(InvoiceDate) - INTERVAL 90 DAY AS t FROM staged_lines WHERE CustomerID IS NOT NULL),
later AS (SELECT * FROM ({{rfm_segments}})),
earlier AS (
  WITH staged_lines AS (SELECT * FROM main.staged_lines WHERE InvoiceDate <= (SELECT t FROM cut))
  SELECT * FROM ({{rfm_segments}})
),
spent AS (SELECT CustomerID, sum(line_total) AS s FROM staged_lines WHERE InvoiceDate > (SELECT t FROM cut) GROUP BY 1)
SELECT earlier.rfm_segment AS segment_before, later.rfm_segment AS segment_now, count(*) AS customers, coalesce(sum(s), 0) AS revenue_between
FROM later LEFT JOIN earlier USING (CustomerID) LEFT JOIN spent USING (CustomerID) GROUP BY 1, 2
