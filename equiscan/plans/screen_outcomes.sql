-- uses: stock_data, stock_income_data
-- For every stock, the first rule that keeps it off the screen.
SELECT m.stock_id, m.ticker,
       CASE WHEN b.stock_id IS NOT NULL AND b.week_52_high IS NULL THEN 'missing_high'
            WHEN EXISTS (SELECT 1 FROM stock_income_data i
                         WHERE i.stock_id = m.stock_id AND i.period_end = DATE '2025-12-31'
                           AND i.period_type IN ('annual', 'quarterly')
                           AND (coalesce(i.revenue, 0) = 0 OR coalesce(i.net_income, 0) = 0))
                THEN 'missing_income'
            WHEN b.stock_id IS NULL THEN 'no_bar'
            WHEN coalesce(b.price_close, 0) <= 5 THEN 'low_price'
            WHEN a.stock_id IS NULL THEN 'no_statement'
            WHEN a.net_income * a.revenue < 0 THEN 'not_profitable'
            ELSE 'listed' END AS outcome,
       b.price_close, b.rsi, a.revenue, a.net_income
FROM stock_master m
LEFT JOIN stock_data b ON b.stock_id = m.stock_id AND b.price_date = DATE '2026-04-20'
LEFT JOIN (SELECT stock_id, CAST(revenue AS DOUBLE) AS revenue, CAST(net_income AS DOUBLE) AS net_income
           FROM stock_income_data
           WHERE period_type = 'annual' AND period_end = DATE '2025-12-31') a ON a.stock_id = m.stock_id
