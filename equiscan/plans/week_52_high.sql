-- uses: rsi_components
SELECT stock_id, price_date, high_252 AS week_52_high FROM rsi_components
