-- uses: screen_candidates, stock_data, incomplete_stocks
-- Per bar date over the purged bars: candidates, candidates that were also
-- candidates on the stock's previous bar (stayed), the others (new), and
-- stocks that were candidates on their previous bar but are not now (dropped).
WITH bars AS (
    SELECT b.stock_id, m.ticker, b.price_date
    FROM stock_data b
    JOIN stock_master m ON m.stock_id = b.stock_id
    WHERE b.stock_id NOT IN (SELECT stock_id FROM incomplete_stocks)
), flagged AS (
    SELECT b.stock_id, b.price_date, c.ticker IS NOT NULL AS now
    FROM bars b
    LEFT JOIN (SELECT DISTINCT ticker, price_date FROM screen_candidates) c
           ON c.ticker = b.ticker AND c.price_date = b.price_date
), marked AS (
    SELECT price_date, now,
           coalesce(lag(now) OVER (PARTITION BY stock_id ORDER BY price_date), false) AS before
    FROM flagged
)
SELECT price_date,
       sum(CASE WHEN now THEN 1 ELSE 0 END)::BIGINT AS candidates,
       sum(CASE WHEN now AND before THEN 1 ELSE 0 END)::BIGINT AS stayed,
       sum(CASE WHEN now AND NOT before THEN 1 ELSE 0 END)::BIGINT AS new,
       sum(CASE WHEN NOT now AND before THEN 1 ELSE 0 END)::BIGINT AS dropped
FROM marked
GROUP BY price_date
