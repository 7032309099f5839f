-- uses: landed_bars
SELECT m.stock_id, b.ticker, b.price_date, b.batch_id, b.fetched_at, b.price_open,
       b.price_high, b.price_low, b.price_close, b.volume
FROM landed_bars b JOIN stock_master m ON b.ticker = m.ticker
WHERE b.price_date >= DATE '2023-01-01'
