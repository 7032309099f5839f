-- uses: rsi_components
-- RSI state after each stock's last bar.
SELECT stock_id, price_date AS last_date, price_close AS last_close, gain_sum, abs_sum,
       deltas, rsi
FROM (SELECT *, row_number() OVER (PARTITION BY stock_id ORDER BY price_date DESC) AS rn
      FROM rsi_components)
WHERE rn = 1
