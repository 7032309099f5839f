-- uses: price_series
WITH runs AS (
    SELECT stock_id, i - row_number() OVER (PARTITION BY stock_id ORDER BY price_date) AS run
    FROM price_series WHERE price_close IS NULL
),
longest AS (
    SELECT stock_id, max(n) AS longest_gap
    FROM (SELECT stock_id, run, count(*) AS n FROM runs GROUP BY stock_id, run)
    GROUP BY stock_id
)
SELECT s.stock_id, min(price_date) AS first_date, max(price_date) AS last_date,
       count(*) AS bars, count(*) FILTER (WHERE price_close IS NULL) AS missing_close,
       CAST(coalesce(max(l.longest_gap), 0) AS INTEGER) AS longest_gap,
       bool_or(price_date = DATE '2026-04-20') AS has_as_of
FROM price_series s LEFT JOIN longest l ON l.stock_id = s.stock_id
GROUP BY s.stock_id
