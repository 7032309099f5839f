-- uses: stock_data, stock_income_data, incomplete_stocks
-- The screen with each stock's latest annual row on or before 2026-04-20.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY stock_id ORDER BY period_end DESC) AS rn
        FROM stock_income_data
        WHERE period_type = 'annual' AND period_end <= DATE '2026-04-20')
    WHERE rn = 1
),
joined AS (
    SELECT m.ticker, i.period_end, i.revenue, i.net_income, b.rsi,
           CASE WHEN i.revenue <> 0
                THEN 100.0 * CAST(i.net_income AS DOUBLE) / CAST(i.revenue AS DOUBLE) END AS margin,
           CASE WHEN b.week_52_high <> 0
                THEN 100.0 * CAST(b.price_close - b.week_52_high AS DOUBLE)
                     / CAST(b.week_52_high AS DOUBLE) END AS dip_pct
    FROM stock_data b
    JOIN latest i ON i.stock_id = b.stock_id
    JOIN stock_master m ON m.stock_id = b.stock_id
    WHERE b.price_date = DATE '2026-04-20' AND b.price_close > 5
      AND (i.revenue IS NULL OR i.revenue <> 0)
      AND b.stock_id NOT IN (SELECT stock_id FROM incomplete_stocks)
),
labelled AS (
    SELECT *, CASE WHEN margin IS NULL THEN '%'
                   WHEN round(margin, 2) = 0 THEN '0.00%'
                   ELSE printf('%.2f', round(margin, 2)) || '%' END AS net_margin
    FROM joined WHERE margin IS NULL OR margin >= 0
)
SELECT ticker, period_end, revenue, net_income, net_margin, 'Profitable' AS profitability,
       rsi, dip_pct,
       CAST(row_number() OVER (ORDER BY rsi ASC NULLS FIRST, net_margin, ticker) AS INTEGER) AS rank
FROM labelled
