-- uses: landed_bars
-- One bar per (ticker, day) from 2023-01-01: latest fetch, then largest batch,
-- then a present close, then the largest close, high and low.
SELECT ticker, price_date, batch_id, fetched_at, price_close, price_high, price_low
FROM (
    SELECT *, row_number() OVER (
               PARTITION BY ticker, price_date
               ORDER BY fetched_at DESC, batch_id DESC, (price_close IS NULL),
                        price_close DESC NULLS LAST, price_high DESC NULLS LAST,
                        price_low DESC NULLS LAST) AS rn
    FROM landed_bars
    WHERE price_date >= DATE '2023-01-01'
) WHERE rn = 1
