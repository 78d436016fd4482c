SELECT DISTINCT source_id, seq, "at", columns, dtypes_json FROM schema_log
QUALIFY seq = max(seq) OVER (PARTITION BY source_id)
