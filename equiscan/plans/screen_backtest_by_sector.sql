-- uses: stock_data, stock_income_data, incomplete_stocks, sectors
-- Per filled sector, calendar month of the pick and horizon: screen
-- candidates with a known forward return, their mean return and the share
-- with a positive return.
WITH fwd AS (
    SELECT stock_id, price_date, price_close, week_52_high,
           lead(price_close, 5) OVER w AS close_5,
           lead(price_close, 20) OVER w AS close_20,
           lead(price_close, 60) OVER w AS close_60
    FROM stock_data
    WINDOW w AS (PARTITION BY stock_id ORDER BY price_date)
), picks AS (
    SELECT m.ticker_sector, date_trunc('month', b.price_date)::DATE AS pick_month,
           CASE WHEN b.price_close <> 0 THEN 100.0 * CAST(b.close_5 - b.price_close AS DOUBLE)
                / CAST(b.price_close AS DOUBLE) END AS r5,
           CASE WHEN b.price_close <> 0 THEN 100.0 * CAST(b.close_20 - b.price_close AS DOUBLE)
                / CAST(b.price_close AS DOUBLE) END AS r20,
           CASE WHEN b.price_close <> 0 THEN 100.0 * CAST(b.close_60 - b.price_close AS DOUBLE)
                / CAST(b.price_close AS DOUBLE) END AS r60,
           CASE WHEN i.revenue <> 0
                THEN 100.0 * CAST(i.net_income AS DOUBLE) / CAST(i.revenue AS DOUBLE) END AS margin
    FROM fwd b
    JOIN stock_income_data i ON i.stock_id = b.stock_id
    JOIN sectors m ON m.stock_id = b.stock_id
    WHERE b.price_close > 5
      AND i.period_type = 'annual' AND i.period_end = DATE '2025-12-31'
      AND (i.revenue IS NULL OR i.revenue <> 0)
      AND b.stock_id NOT IN (SELECT stock_id FROM incomplete_stocks)
), kept AS (
    SELECT * FROM picks WHERE margin IS NULL OR margin >= 0
), long AS (
    SELECT ticker_sector, pick_month, 5 AS horizon_days, r5 AS ret FROM kept
    UNION ALL
    SELECT ticker_sector, pick_month, 20, r20 FROM kept
    UNION ALL
    SELECT ticker_sector, pick_month, 60, r60 FROM kept
)
SELECT ticker_sector, pick_month, horizon_days, count(*) AS candidates, avg(ret) AS avg_return,
       avg(CASE WHEN ret > 0 THEN 1.0 ELSE 0.0 END) AS hit_rate
FROM long
WHERE ret IS NOT NULL
GROUP BY ticker_sector, pick_month, horizon_days
