-- uses: stock_data, stock_income_data, incomplete_stocks, sectors
-- Screen candidates of every bar date with the lowest close of the next 20
-- and 60 stored rows (NULL when fewer rows follow) and the percent fall from
-- the pick's close to it (0 when no later close is lower, NULL without a
-- lowest close).
WITH ahead AS (
    SELECT stock_id, price_date, price_close, week_52_high, rsi,
           CASE WHEN lead(price_date, 20) OVER w IS NOT NULL
                THEN min(price_close) OVER (PARTITION BY stock_id ORDER BY price_date
                                            ROWS BETWEEN 1 FOLLOWING AND 20 FOLLOWING) END
               AS min_close_20d,
           CASE WHEN lead(price_date, 60) OVER w IS NOT NULL
                THEN min(price_close) OVER (PARTITION BY stock_id ORDER BY price_date
                                            ROWS BETWEEN 1 FOLLOWING AND 60 FOLLOWING) END
               AS min_close_60d
    FROM stock_data
    WINDOW w AS (PARTITION BY stock_id ORDER BY price_date)
), joined AS (
    SELECT m.ticker, b.price_date, b.price_close, b.rsi, b.min_close_20d, b.min_close_60d,
           CASE WHEN i.revenue <> 0
                THEN 100.0 * CAST(i.net_income AS DOUBLE) / CAST(i.revenue AS DOUBLE) END AS margin
    FROM ahead b
    JOIN stock_income_data i ON i.stock_id = b.stock_id
    JOIN sectors m ON m.stock_id = b.stock_id
    WHERE b.price_close > 5
      AND i.period_type = 'annual' AND i.period_end = DATE '2025-12-31'
      AND (i.revenue IS NULL OR i.revenue <> 0)
      AND b.stock_id NOT IN (SELECT stock_id FROM incomplete_stocks)
), labelled AS (
    SELECT *,
           CASE WHEN margin IS NULL THEN '%'
                WHEN round(margin, 2) = 0 THEN '0.00%'
                ELSE printf('%.2f', round(margin, 2)) || '%' END AS net_margin
    FROM joined
    WHERE margin IS NULL OR margin >= 0
)
SELECT price_date, ticker,
       CAST(row_number() OVER (PARTITION BY price_date
                               ORDER BY rsi ASC NULLS FIRST, net_margin, ticker) AS INTEGER)
           AS screen_rank,
       CASE WHEN rsi BETWEEN 0 AND 20 THEN 'Extremely Oversold'
            WHEN rsi BETWEEN 20 AND 30 THEN 'Oversold'
            WHEN rsi BETWEEN 30 AND 70 THEN 'Neutral'
            WHEN rsi BETWEEN 70 AND 80 THEN 'Overbrought'
            WHEN rsi BETWEEN 80 AND 100 THEN 'Extremely Overbrought'
            ELSE 'Unknown' END AS rsi_level,
       price_close, min_close_20d, min_close_60d,
       CASE WHEN min_close_20d IS NOT NULL AND price_close <> 0
            THEN 100.0 * CAST(least(min_close_20d, price_close) - price_close AS DOUBLE)
                 / CAST(price_close AS DOUBLE) END AS drawdown_20d,
       CASE WHEN min_close_60d IS NOT NULL AND price_close <> 0
            THEN 100.0 * CAST(least(min_close_60d, price_close) - price_close AS DOUBLE)
                 / CAST(price_close AS DOUBLE) END AS drawdown_60d
FROM labelled
