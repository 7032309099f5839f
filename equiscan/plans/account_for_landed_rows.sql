-- uses: landed_bars, statement_items, stock_income_data
-- Every landed row of both feeds, numbered within what competes for its place.
WITH bars AS (
    SELECT b.*, m.stock_id,
           CASE WHEN m.ticker IS NULL THEN 'unknown_ticker'
                WHEN price_date < DATE '2023-01-01' THEN 'before_start'
                WHEN greatest(abs(price_close), abs(price_high), abs(price_low)) >= 1e14 THEN 'too_large' END AS reason
    FROM landed_bars b LEFT JOIN stock_master m ON m.ticker = b.ticker
),
items AS (
    SELECT s.*, i.id AS kept,
           CASE WHEN m.ticker IS NULL THEN 'unknown_ticker'
                WHEN period_date IS NULL THEN 'bad_period_end'
                WHEN line_item IS NULL OR line_item NOT IN ('Total Revenue', 'Net Income') THEN 'unused_item'
                WHEN abs(value) >= 1e18 THEN 'too_large' END AS reason
    FROM statement_items s LEFT JOIN stock_master m ON m.ticker = s.ticker
    LEFT JOIN stock_income_data i ON i.id = s.source_seq
),
placed AS (
    SELECT 'prices' AS feed, batch_id, reason, TRUE AS kept,
           row_number() OVER (PARTITION BY reason, stock_id, price_date
                              ORDER BY fetched_at DESC, batch_id DESC, price_close DESC NULLS LAST,
                                       price_high DESC NULLS LAST, price_low DESC NULLS LAST) AS place
    FROM bars
    UNION ALL
    SELECT 'statements', batch_id, reason, kept IS NOT NULL,
           row_number() OVER (PARTITION BY reason, source_seq, line_item
                              ORDER BY value DESC NULLS LAST, batch_id)
    FROM items
)
SELECT feed, batch_id,
       coalesce(reason, CASE WHEN kept AND place = 1 THEN 'stored' ELSE 'superseded' END) AS outcome,
       count(*) AS rows
FROM placed GROUP BY ALL
