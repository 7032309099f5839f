-- uses: landed_bars, statement_items
-- The fetch log with open attempts settled by what landed, and unlogged deliveries.
WITH landed AS (
    SELECT 'prices' AS feed, batch_id, ticker, min(fetched_at) AS landed_at,
           CASE WHEN count(price_close) + count(price_high) + count(price_low) > 0 THEN 'ok' ELSE 'empty' END AS found
    FROM landed_bars GROUP BY batch_id, ticker
    UNION ALL
    SELECT 'statements', batch_id, ticker, min(fetched_at),
           CASE WHEN count(value) > 0 THEN 'ok' ELSE 'empty' END
    FROM statement_items GROUP BY batch_id, ticker
),
log AS (SELECT *, upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS name FROM fetch_log)
SELECT g.feed, g.batch_id, g.ticker, g.attempt, coalesce(g.status, d.found, 'failed') AS status,
       g.error_message, g.started_at, g.finished_at,
       CASE WHEN g.status IS NULL THEN 'recovered' ELSE 'logged' END AS source
FROM log g LEFT JOIN landed d ON d.feed = g.feed AND d.batch_id = g.batch_id AND d.ticker = g.name
UNION ALL
SELECT feed, batch_id, ticker, row_number() OVER (PARTITION BY feed, ticker ORDER BY landed_at, batch_id), found,
       NULL, landed_at, NULL, 'added'
FROM landed d
WHERE ticker IS NOT NULL AND NOT EXISTS (SELECT 1 FROM log g WHERE g.feed = d.feed AND g.name = d.ticker)
