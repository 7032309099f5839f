-- uses: stock_data
SELECT DISTINCT stock_id
FROM stock_data WHERE price_date = DATE '2026-04-20' AND week_52_high IS NULL
