WITH stored AS (
  SELECT DISTINCT source_id, size_bytes, sha256 FROM source_log
  QUALIFY seq = max(seq) OVER (PARTITION BY source_id)
),
ok AS (SELECT DISTINCT source_id, TRUE AS has_success FROM run_log WHERE event = 'finish' AND status = 'success'),
f AS (
  SELECT path, CAST(octet_length(content) AS BIGINT) AS sz, sha256(content) AS sh,
    string_split(replace(rtrim(split_part(decode(content), chr(10), 1), chr(13)), '"', ''), ',') AS hdr
  FROM landed_files
),
f2 AS (SELECT *, CASE WHEN hdr[1] = 'index' THEN hdr[2:] ELSE hdr END AS h FROM f),
p AS (
  SELECT d.source_id, d.allow_incremental, ok.has_success,
    CASE WHEN f2.sz = stored.size_bytes AND f2.sh = stored.sha256 THEN 'noop'
         WHEN h <> ['InvoiceNo', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'UnitPrice', 'CustomerID', 'Country'] THEN 'schema_alert'
         WHEN stored.sha256 IS NULL THEN 'full_refresh'
         ELSE 'refresh' END AS action
  FROM data_sources d JOIN f2 ON f2.path = d.landing_path
  LEFT JOIN stored ON stored.source_id = d.source_id
  LEFT JOIN ok ON ok.source_id = d.source_id
)
SELECT source_id, action,
  CASE WHEN action = 'noop' THEN 'noop'
       WHEN action = 'schema_alert' THEN NULL
       WHEN action = 'full_refresh' THEN 'full'
       WHEN allow_incremental AND coalesce(has_success, FALSE) THEN 'incremental'
       ELSE 'full' END AS mode,
  action <> 'noop' AS changed
FROM p
