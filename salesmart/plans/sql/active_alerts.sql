WITH log AS (SELECT DISTINCT * FROM alert_log)
SELECT r.source_id, r.seq, r."at", r.kind, r.message, r.created_at
FROM log r
WHERE r.event = 'raise' AND NOT EXISTS (
  SELECT 1 FROM log c WHERE c.event = 'clear' AND c.source_id = r.source_id AND c.seq > r.seq
    AND (c.kind = r.kind OR c.kind IS NULL))
