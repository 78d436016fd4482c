SELECT DISTINCT source_id, seq, "at", path, size_bytes, sha256 FROM source_log
QUALIFY seq = max(seq) OVER (PARTITION BY source_id)
