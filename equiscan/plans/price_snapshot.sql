-- uses: stock_data
SELECT stock_id, price_date, price_close, rsi, week_52_high
FROM stock_data WHERE price_date = DATE '2026-04-20'
