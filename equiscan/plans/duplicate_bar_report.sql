-- Bars landed more than once in one batch; copies equal in every column
-- (NULL equal to NULL, NaN equal to NaN) count as identical.
SELECT batch_id, ticker, price_date, count(*) AS copies,
       count(DISTINCT (fetched_at, price_open, price_high, price_low, price_close, volume,
                       price_open IS NULL, price_high IS NULL, price_low IS NULL,
                       price_close IS NULL, volume IS NULL)) = 1 AS identical
FROM price_bars
GROUP BY batch_id, ticker, price_date
HAVING count(*) > 1
