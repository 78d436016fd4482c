WITH a AS (
  SELECT seq, created_at,
    regexp_extract(trim(created_at),
      '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:[.,]([0-9]+))?)?(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$',
      ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'off']) AS g
  FROM alert_log
),
b AS (
  SELECT seq, created_at, g,
    TRY_CAST(printf('%s-%s-%s %s:%s:%s', g.y, g.mo, g.d,
      CASE WHEN g.h = '' THEN '00' ELSE g.h END,
      CASE WHEN g.mi = '' THEN '00' ELSE g.mi END,
      CASE WHEN g.s = '' THEN '00' ELSE g.s END) AS TIMESTAMP) AS wall,
    CASE WHEN g.off IN ('', 'Z') THEN 0
         ELSE (CASE WHEN g.off LIKE '-%' THEN -1 ELSE 1 END)
              * (TRY_CAST(substr(replace(g.off, ':', ''), 2, 2) AS INTEGER) * 60
                 + coalesce(TRY_CAST(nullif(substr(replace(g.off, ':', ''), 4, 2), '') AS INTEGER), 0))
    END AS off_min
  FROM a
),
c AS (
  SELECT seq, created_at,
    CASE WHEN g.y <> '' THEN wall - to_minutes(off_min) END AS utc
  FROM b
),
d AS (
  SELECT seq, created_at, utc,
    CAST(timezone('Asia/Jerusalem', timezone('UTC', utc)) AS TIMESTAMP) AS loc
  FROM c
)
SELECT seq, created_at,
  coalesce(strftime(loc, '%d/%m/%Y %H:%M') || ' ' ||
    CASE date_diff('minute', utc, loc) WHEN 120 THEN 'IST' WHEN 180 THEN 'IDT'
      ELSE printf('%s%02d:%02d', CASE WHEN date_diff('minute', utc, loc) < 0 THEN '-' ELSE '+' END,
                  abs(date_diff('minute', utc, loc)) // 60, abs(date_diff('minute', utc, loc)) % 60) END, '—') AS local_long,
  coalesce(strftime(loc, '%Y-%m-%d %H:%M'), '—') AS local_compact
FROM d
