WITH stored AS (
  SELECT DISTINCT source_id, path, size_bytes, sha256 FROM source_log
  QUALIFY seq = max(seq) OVER (PARTITION BY source_id, path)
),
cur AS (SELECT path, source_id, CAST(octet_length(content) AS BIGINT) AS size_bytes, sha256(content) AS sha256 FROM landed_files)
SELECT cur.path, cur.source_id,
  CASE WHEN stored.sha256 IS NULL THEN 'new'
       WHEN cur.size_bytes <> stored.size_bytes OR cur.sha256 <> stored.sha256 THEN 'changed'
       ELSE 'unchanged' END AS status,
  cur.size_bytes, cur.sha256, stored.size_bytes AS stored_size_bytes, stored.sha256 AS stored_sha256
FROM cur LEFT JOIN stored USING (source_id, path)
