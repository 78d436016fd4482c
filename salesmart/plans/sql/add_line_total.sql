WITH tok(t) AS (VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'), ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null')),
raw AS (
  SELECT src_file, src_line,

    CASE WHEN InvoiceNo IN (SELECT t FROM tok) THEN NULL ELSE InvoiceNo END AS InvoiceNo,
    CASE WHEN StockCode IN (SELECT t FROM tok) THEN NULL ELSE StockCode END AS StockCode,
    CASE WHEN Description IN (SELECT t FROM tok) THEN NULL ELSE Description END AS Description,
    CASE WHEN Quantity IN (SELECT t FROM tok) THEN NULL ELSE Quantity END AS Quantity,
    CASE WHEN InvoiceDate IN (SELECT t FROM tok) THEN NULL ELSE InvoiceDate END AS InvoiceDate,
    CASE WHEN UnitPrice IN (SELECT t FROM tok) THEN NULL ELSE UnitPrice END AS UnitPrice,
    CASE WHEN CustomerID IN (SELECT t FROM tok) THEN NULL ELSE CustomerID END AS CustomerID,
    CASE WHEN Country IN (SELECT t FROM tok) THEN NULL ELSE Country END AS Country
  FROM invoice_lines_raw
),
parts AS (
  SELECT *, string_split_regex(InvoiceDate, '[/ :]') AS dp, string_split_regex(InvoiceDate, '[-T :]') AS ip,
    TRY_CAST(regexp_replace(Quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)) AS q_d,
    TRY_CAST(regexp_replace(CustomerID, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)) AS c_d
  FROM raw
),
typed AS (
  SELECT src_file, src_line, InvoiceNo, StockCode,
    regexp_replace(coalesce(Description, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS Description,
    coalesce(CASE WHEN regexp_full_match(Quantity, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trunc(q_d) AS BIGINT) END, 0)::BIGINT AS Quantity,
    CASE
      WHEN regexp_full_match(InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
        AND coalesce(TRY_CAST(dp[4] AS INTEGER), 0) < 24 AND coalesce(TRY_CAST(dp[5] AS INTEGER), 0) < 60 AND coalesce(TRY_CAST(dp[6] AS INTEGER), 0) < 60 AND TRY_CAST(dp[3] AS INTEGER) >= 1
      THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', TRY_CAST(dp[3] AS INTEGER), TRY_CAST(dp[2] AS INTEGER), TRY_CAST(dp[1] AS INTEGER), coalesce(TRY_CAST(dp[4] AS INTEGER), 0), coalesce(TRY_CAST(dp[5] AS INTEGER), 0), coalesce(TRY_CAST(dp[6] AS INTEGER), 0)) AS TIMESTAMP)
      WHEN regexp_full_match(InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
        AND TRY_CAST(ip[4] AS INTEGER) < 24 AND TRY_CAST(ip[5] AS INTEGER) < 60 AND TRY_CAST(ip[6] AS INTEGER) < 60 AND TRY_CAST(ip[1] AS INTEGER) >= 1
      THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', TRY_CAST(ip[1] AS INTEGER), TRY_CAST(ip[2] AS INTEGER), TRY_CAST(ip[3] AS INTEGER), TRY_CAST(ip[4] AS INTEGER), TRY_CAST(ip[5] AS INTEGER), TRY_CAST(ip[6] AS INTEGER)) AS TIMESTAMP)
    END AS InvoiceDate,
    CASE WHEN regexp_full_match(UnitPrice, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(regexp_replace(UnitPrice, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END AS UnitPrice,
    CASE WHEN regexp_full_match(CustomerID, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND c_d = trunc(c_d) THEN TRY_CAST(trunc(c_d) AS BIGINT) END AS CustomerID,
    regexp_replace(coalesce(Country, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS Country
  FROM parts
),
valid AS (
  SELECT *, CAST(Quantity * UnitPrice AS DECIMAL(18,4)) AS line_total FROM typed
  WHERE CustomerID IS NOT NULL AND Quantity >= 1 AND UnitPrice > 0 AND InvoiceDate IS NOT NULL
)
SELECT src_file, src_line, InvoiceNo, Quantity, UnitPrice, line_total FROM valid
