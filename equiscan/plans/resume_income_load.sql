-- Master stocks with no finished ('ok' or 'empty') statements fetch, with their
-- attempt count and the status of their latest started attempt.
WITH log AS (
    SELECT upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker, attempt, status, started_at
    FROM fetch_log WHERE feed = 'statements'
),
last AS (
    SELECT ticker, status,
           row_number() OVER (PARTITION BY ticker ORDER BY started_at DESC, attempt DESC) AS rn
    FROM log
)
SELECT m.stock_id, m.ticker,
       CAST((SELECT count(*) FROM log l WHERE l.ticker = m.ticker) AS INTEGER) AS attempts,
       (SELECT status FROM last WHERE last.ticker = m.ticker AND rn = 1) AS last_status
FROM stock_master m
WHERE m.ticker NOT IN (SELECT ticker FROM log WHERE status IN ('ok', 'empty'))
