WITH runs AS ({{run_history}}),
ok AS ({{last_successful_run}}),
since AS (
  SELECT runs.source_id, count(*) FILTER (status = 'failed') AS failed, count(*) FILTER (status = 'running') AS unfinished
  FROM runs LEFT JOIN ok USING (source_id) WHERE ok.run_id IS NULL OR runs.run_id > ok.run_id GROUP BY 1
),
loads AS (SELECT source_id, arg_max(finished_at, run_id) AS last_load FROM runs WHERE status = 'success' AND mode IN ('full', 'incremental') GROUP BY 1),
alerts AS (SELECT source_id, count(*) AS n FROM ({{active_alerts}}) GROUP BY 1)
SELECT d.source_id, f.status AS file_status, c."at" AS last_check, ok.finished_at AS last_refresh, ok.mode AS last_mode, last_load,
  coalesce(failed, 0) AS failed_since, coalesce(unfinished, 0) AS unfinished_since, coalesce(n, 0) AS active_alerts
FROM data_sources d LEFT JOIN ({{detect_changes}}) f ON f.path = d.landing_path LEFT JOIN ({{latest_source_state}}) c ON c.source_id = d.source_id
LEFT JOIN ok ON ok.source_id = d.source_id LEFT JOIN loads ON loads.source_id = d.source_id
LEFT JOIN since ON since.source_id = d.source_id LEFT JOIN alerts ON alerts.source_id = d.source_id
