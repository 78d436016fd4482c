WITH log AS (SELECT DISTINCT * FROM run_log),
s AS (SELECT * FROM log WHERE event = 'start' QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY seq) = 1),
f AS (SELECT * FROM log WHERE event = 'finish' QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY seq DESC) = 1),
h AS (SELECT s.run_id, s.source_id, s.mode, f."at" AS finished_at, f.status, f.rows_written, f.high_water FROM s JOIN f USING (run_id))
SELECT source_id, run_id, mode, finished_at, rows_written, high_water FROM h WHERE status = 'success'
QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY run_id DESC) = 1
