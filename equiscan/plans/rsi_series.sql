-- uses: rsi_components
SELECT stock_id, price_date, rsi FROM rsi_components
