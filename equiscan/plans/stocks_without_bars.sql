-- uses: price_series
SELECT m.stock_id, m.ticker, count(s.price_date) AS bars, max(s.price_date) AS last_date
FROM stock_master m LEFT JOIN price_series s ON s.stock_id = m.stock_id
GROUP BY m.stock_id, m.ticker
HAVING NOT coalesce(bool_or(s.price_date = DATE '2026-04-20'), false)
