-- uses: rsi_components
-- Stored daily prices with RSI (period 14) and 52-week high, rounded to the
-- stored types.
SELECT stock_id, price_date,
       CAST(round(price_close, 4) AS DECIMAL(18, 4)) AS price_close,
       CAST(round(price_high, 4) AS DECIMAL(18, 4)) AS price_high,
       CAST(round(price_low, 4) AS DECIMAL(18, 4)) AS price_low,
       CAST(round(rsi, 2) AS DECIMAL(6, 2)) AS rsi,
       CAST(round(high_252, 4) AS DECIMAL(18, 4)) AS week_52_high
FROM rsi_components
