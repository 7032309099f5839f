-- uses: pullback, stock_data, stock_income_data, rsi_level
SELECT m.ticker, b.price_date, b.price_close, b.week_52_high, b.rsi, l.rsi_level, p.dip,
       p.dip_pct, p.pullback_category, i.revenue, i.net_income
FROM stock_data b
JOIN stock_master m ON m.stock_id = b.stock_id
JOIN pullback p ON p.stock_id = b.stock_id AND p.price_date = b.price_date
JOIN rsi_level l ON l.stock_id = b.stock_id AND l.price_date = b.price_date
LEFT JOIN stock_income_data i ON i.stock_id = b.stock_id AND i.period_type = 'annual'
                              AND i.period_end = DATE '2025-12-31'
