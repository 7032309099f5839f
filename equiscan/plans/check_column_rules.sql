-- uses: landed_bars
SELECT 'stock_id_null' AS rule, count(*) FILTER (WHERE stock_id IS NULL) AS violations FROM stock_master
UNION ALL SELECT 'ticker_null', count(*) FILTER (WHERE ticker IS NULL) FROM stock_master
UNION ALL SELECT 'sp500_flag_null', count(*) FILTER (WHERE sp500_flag IS NULL) FROM stock_master
UNION ALL SELECT 'ticker_too_long', count(*) FILTER (WHERE length(ticker) > 16) FROM stock_master
UNION ALL SELECT 'ticker_name_too_long', count(*) FILTER (WHERE length(ticker_name) > 255) FROM stock_master
UNION ALL SELECT 'ticker_sector_too_long', count(*) FILTER (WHERE length(ticker_sector) > 128) FROM stock_master
UNION ALL SELECT 'price_overflow', count(*) FILTER (
    WHERE abs(price_open) >= 1e14 OR abs(price_high) >= 1e14 OR abs(price_low) >= 1e14
       OR abs(price_close) >= 1e14) FROM landed_bars
