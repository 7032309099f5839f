-- uses: stock_data, stock_income_data
-- Trades as pairs of acting signals: of equal signals in a row only the first acts, at the next bar.
WITH bars AS (SELECT *, row_number() OVER (PARTITION BY stock_id ORDER BY price_date) AS i
              FROM stock_data WHERE price_close IS NOT NULL),
signals AS (
    SELECT b.stock_id, b.i, CASE WHEN b.rsi > 70 THEN 'sell' ELSE 'buy' END AS signal
    FROM bars b
    WHERE b.rsi > 70 OR (b.rsi <= 30 AND b.price_close > 5 AND b.week_52_high <> 0
        AND 100.0 * CAST(b.price_close - b.week_52_high AS DOUBLE) / CAST(b.week_52_high AS DOUBLE) <= -20
        AND (SELECT arg_max(coalesce(sign(s.revenue) * sign(s.net_income), 0), s.period_end) FROM stock_income_data s
             WHERE s.stock_id = b.stock_id AND s.period_type = 'annual' AND s.period_end + 90 <= b.price_date) > 0)),
acting AS (SELECT * FROM (SELECT *, lag(signal) OVER (PARTITION BY stock_id ORDER BY i) AS previous FROM signals)
           WHERE signal IS DISTINCT FROM previous),
pairs AS (SELECT * FROM (SELECT stock_id, signal, i + 1 AS first_bar,
                                lead(i) OVER (PARTITION BY stock_id ORDER BY i) + 1 AS exit_bar FROM acting)
          WHERE signal = 'buy')
SELECT p.stock_id, min(b.price_date) AS entry_date, arg_min(b.price_close, b.i) AS entry_price,
       max(b.price_date) FILTER (WHERE b.i = p.exit_bar) AS exit_date,
       max(b.price_close) FILTER (WHERE b.i = p.exit_bar) AS exit_price,
       CAST(count(*) - 1 AS INTEGER) AS bars_held,
       100 * (CAST(arg_max(b.price_close, b.i) AS DOUBLE) / nullif(CAST(arg_min(b.price_close, b.i) AS DOUBLE), 0) - 1) AS return_pct,
       100 * (CAST(min(b.price_close) AS DOUBLE) / nullif(CAST(arg_min(b.price_close, b.i) AS DOUBLE), 0) - 1) AS worst_pct
FROM pairs p JOIN bars b ON b.stock_id = p.stock_id AND b.i >= p.first_bar AND b.i <= coalesce(p.exit_bar, b.i)
GROUP BY p.stock_id, p.first_bar
