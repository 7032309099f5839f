-- uses: rsi_components
SELECT stock_id, price_date, delta FROM rsi_components
