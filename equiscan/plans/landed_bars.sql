-- Every landed price bar with its ticker trimmed and upper-cased (raw text
-- kept as raw_ticker) and NaN prices as NULL.
SELECT batch_id, fetched_at, ticker AS raw_ticker,
       upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker,
       price_date,
       CASE WHEN lower(CAST(price_open AS VARCHAR)) NOT LIKE '%nan' THEN price_open END AS price_open,
       CASE WHEN lower(CAST(price_high AS VARCHAR)) NOT LIKE '%nan' THEN price_high END AS price_high,
       CASE WHEN lower(CAST(price_low AS VARCHAR)) NOT LIKE '%nan' THEN price_low END AS price_low,
       CASE WHEN lower(CAST(price_close AS VARCHAR)) NOT LIKE '%nan' THEN price_close END AS price_close,
       volume
FROM price_bars
