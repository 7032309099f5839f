-- uses: stock_data, stock_income_data, incomplete_stocks, sectors
-- Screen candidates of every bar date with the percent change of the stock's
-- close 5, 20 and 60 stored rows later (NULL past the end of the series or
-- for a missing or zero close).
WITH fwd AS (
    SELECT stock_id, price_date, price_close, week_52_high, rsi,
           lead(price_close, 5) OVER w AS close_5,
           lead(price_close, 20) OVER w AS close_20,
           lead(price_close, 60) OVER w AS close_60
    FROM stock_data
    WINDOW w AS (PARTITION BY stock_id ORDER BY price_date)
), joined AS (
    SELECT m.ticker, b.price_date, b.price_close, b.week_52_high, b.rsi,
           b.close_5, b.close_20, b.close_60, i.net_income, i.revenue,
           CASE WHEN i.revenue <> 0
                THEN 100.0 * CAST(i.net_income AS DOUBLE) / CAST(i.revenue AS DOUBLE) END AS margin
    FROM fwd b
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
       rsi,
       CASE WHEN rsi BETWEEN 0 AND 20 THEN 'Extremely Oversold'
            WHEN rsi BETWEEN 20 AND 30 THEN 'Oversold'
            WHEN rsi BETWEEN 30 AND 70 THEN 'Neutral'
            WHEN rsi BETWEEN 70 AND 80 THEN 'Overbrought'
            WHEN rsi BETWEEN 80 AND 100 THEN 'Extremely Overbrought'
            ELSE 'Unknown' END AS rsi_level,
       CASE WHEN week_52_high <> 0
            THEN 100.0 * CAST(price_close - week_52_high AS DOUBLE) / CAST(week_52_high AS DOUBLE)
       END AS dip_pct,
       price_close,
       CASE WHEN price_close <> 0
            THEN 100.0 * CAST(close_5 - price_close AS DOUBLE) / CAST(price_close AS DOUBLE)
       END AS return_5d,
       CASE WHEN price_close <> 0
            THEN 100.0 * CAST(close_20 - price_close AS DOUBLE) / CAST(price_close AS DOUBLE)
       END AS return_20d,
       CASE WHEN price_close <> 0
            THEN 100.0 * CAST(close_60 - price_close AS DOUBLE) / CAST(price_close AS DOUBLE)
       END AS return_60d
FROM labelled
