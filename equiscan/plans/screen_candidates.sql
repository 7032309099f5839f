-- uses: stock_data, stock_income_data, incomplete_stocks, sectors
-- Screen rows for every bar date after the purge: bars above five dollars
-- joined to the annual 2025-12-31 statement (non-zero revenue) and the master,
-- with labels; profitable rows only.
WITH joined AS (
    SELECT m.ticker, s.ticker_name, m.ticker_sector, b.price_date, b.price_close,
           b.week_52_high, b.rsi, i.period_type, i.period_end, i.revenue, i.net_income,
           CASE WHEN i.revenue <> 0
                THEN 100.0 * CAST(i.net_income AS DOUBLE) / CAST(i.revenue AS DOUBLE) END AS margin
    FROM stock_data b
    JOIN stock_income_data i ON i.stock_id = b.stock_id
    JOIN sectors m ON m.stock_id = b.stock_id
    JOIN stock_master s ON s.stock_id = b.stock_id
    WHERE b.price_close > 5
      AND i.period_type = 'annual' AND i.period_end = DATE '2025-12-31'
      AND (i.revenue IS NULL OR i.revenue <> 0)
      AND b.stock_id NOT IN (SELECT stock_id FROM incomplete_stocks)
)
SELECT ticker, ticker_name, ticker_sector, price_date, price_close, week_52_high, rsi,
       CASE WHEN rsi BETWEEN 0 AND 20 THEN 'Extremely Oversold'
            WHEN rsi BETWEEN 20 AND 30 THEN 'Oversold'
            WHEN rsi BETWEEN 30 AND 70 THEN 'Neutral'
            WHEN rsi BETWEEN 70 AND 80 THEN 'Overbrought'
            WHEN rsi BETWEEN 80 AND 100 THEN 'Extremely Overbrought'
            ELSE 'Unknown' END AS rsi_level,
       period_type, period_end, revenue, net_income,
       CAST(revenue AS DOUBLE) / 1e9 AS revenue_billions,
       CAST(net_income AS DOUBLE) / 1e9 AS net_income_billions,
       CASE WHEN margin IS NULL THEN '%'
            WHEN round(margin, 2) = 0 THEN '0.00%'
            ELSE printf('%.2f', round(margin, 2)) || '%' END AS net_margin,
       'Profitable' AS profitability,
       price_close - week_52_high AS dip,
       CASE WHEN week_52_high <> 0
            THEN 100.0 * CAST(price_close - week_52_high AS DOUBLE) / CAST(week_52_high AS DOUBLE)
       END AS dip_pct
FROM joined
WHERE margin IS NULL OR margin >= 0
