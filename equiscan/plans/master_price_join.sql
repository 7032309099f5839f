-- uses: stock_data, sectors
-- Stored bars with ticker, name and filled sector of their master row.
SELECT b.stock_id, m.ticker, s.ticker_name, m.ticker_sector, b.price_date, b.price_close,
       b.rsi, b.week_52_high
FROM stock_data b
JOIN sectors m ON m.stock_id = b.stock_id
JOIN stock_master s ON s.stock_id = b.stock_id
