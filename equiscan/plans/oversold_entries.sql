-- uses: stock_data
SELECT stock_id, price_date, rsi, prev_rsi
FROM (SELECT *, lag(rsi) OVER (PARTITION BY stock_id ORDER BY price_date) AS prev_rsi
      FROM stock_data)
WHERE rsi IS NOT NULL AND rsi <= 30 AND prev_rsi IS NOT NULL AND prev_rsi > 30
