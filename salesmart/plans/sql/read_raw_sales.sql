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
)
SELECT * FROM raw
