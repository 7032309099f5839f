-- uses: stock_income_data
-- The latest quarter's row joined to its third predecessor's window totals, and
-- the latest annual row.
WITH known AS (SELECT * FROM stock_income_data WHERE period_end <= DATE '2026-04-20'),
totals AS (
    SELECT stock_id, period_end, period_end - lag(period_end, 3) OVER w AS days,
           revenue + lag(revenue, 1) OVER w + lag(revenue, 2) OVER w + lag(revenue, 3) OVER w AS revenue,
           net_income + lag(net_income, 1) OVER w + lag(net_income, 2) OVER w + lag(net_income, 3) OVER w
               AS net_income,
           lead(period_end) OVER w AS later
    FROM known WHERE period_type = 'quarterly'
    WINDOW w AS (PARTITION BY stock_id ORDER BY period_end)
),
latest AS (
    SELECT stock_id, period_end, CASE WHEN days BETWEEN 260 AND 290 THEN revenue END AS revenue,
           CASE WHEN days BETWEEN 260 AND 290 THEN net_income END AS net_income
    FROM totals WHERE later IS NULL
),
years AS (
    SELECT * FROM known a WHERE period_type = 'annual' AND NOT EXISTS (
        SELECT 1 FROM known b WHERE b.stock_id = a.stock_id AND b.period_type = 'annual'
                                AND b.period_end > a.period_end)
)
SELECT l.stock_id, l.period_end, l.revenue, l.net_income,
       CASE WHEN l.revenue <> 0 THEN 100 * CAST(l.net_income AS DOUBLE) / CAST(l.revenue AS DOUBLE) END AS margin,
       y.period_end AS annual_period_end, y.revenue AS annual_revenue, y.net_income AS annual_net_income,
       CASE WHEN y.revenue <> 0 THEN 100 * CAST(y.net_income AS DOUBLE) / CAST(y.revenue AS DOUBLE) END
           AS annual_margin
FROM latest l LEFT JOIN years y ON y.stock_id = l.stock_id
