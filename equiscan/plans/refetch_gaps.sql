-- uses: price_series
-- Runs of trading days without a complete bar, from every stock and day.
WITH bars AS (SELECT * FROM price_series WHERE price_date <= DATE '2026-04-20'),
spans AS (SELECT stock_id, min(price_date) AS first_bar, max(price_date) AS last_bar FROM bars GROUP BY stock_id),
counts AS (SELECT d.price_date, any_value(d.n) AS n, count(*) AS spanning
           FROM (SELECT price_date, count(*) AS n FROM bars GROUP BY price_date) d
           JOIN spans s ON d.price_date BETWEEN s.first_bar AND s.last_bar GROUP BY d.price_date),
days AS (SELECT price_date, row_number() OVER (ORDER BY price_date) AS day_no FROM counts WHERE 2 * n >= spanning),
missing AS (SELECT s.stock_id, d.price_date, d.day_no, b.stock_id IS NULL AS absent,
                   d.day_no - row_number() OVER (PARTITION BY s.stock_id ORDER BY d.day_no) AS run
            FROM spans s JOIN days d ON d.price_date >= s.first_bar
            LEFT JOIN bars b ON b.stock_id = s.stock_id AND b.price_date = d.price_date
            WHERE b.price_close IS NULL OR b.price_high IS NULL OR b.price_low IS NULL)
SELECT stock_id, min(price_date) AS from_date, max(price_date) AS to_date, CAST(count(*) AS INTEGER) AS days,
       CAST(count(*) FILTER (WHERE absent) AS INTEGER) AS absent_days,
       max(day_no) = (SELECT max(day_no) FROM days) AS open_ended
FROM missing GROUP BY stock_id, run
