-- uses: stock_data
SELECT stock_id, price_close
FROM stock_data WHERE price_date = DATE '2026-04-20' AND price_close > 5
