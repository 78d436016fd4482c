WITH log AS (SELECT DISTINCT * FROM run_log),
s AS (SELECT * FROM log WHERE event = 'start' QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY seq) = 1),
f AS (SELECT * FROM log WHERE event = 'finish' QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY seq DESC) = 1)
SELECT s.run_id, s.source_id, s.mode, s."at" AS started_at, f."at" AS finished_at, coalesce(f.status, 'running') AS status,
  f.rows_written, f.error, f.output_path, f.high_water
FROM s LEFT JOIN f USING (run_id)
