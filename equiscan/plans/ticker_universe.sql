SELECT stock_id, ticker, CAST(row_number() OVER (ORDER BY ticker) AS INTEGER) AS position
FROM stock_master WHERE ticker IS NOT NULL
