-- uses: stock_income_data
-- Annual statements with the stock's previous annual statement and the
-- percent change of revenue and net income relative to the previous amount's
-- absolute value (NULL without a previous amount or when it is zero).
WITH prev AS (
    SELECT stock_id, period_type, period_end, revenue, net_income,
           lag(period_end) OVER w AS previous_period_end,
           lag(revenue) OVER w AS previous_revenue,
           lag(net_income) OVER w AS previous_net_income
    FROM stock_income_data
    WHERE period_type = 'annual'
    WINDOW w AS (PARTITION BY stock_id ORDER BY period_end)
)
SELECT stock_id, period_type, period_end, revenue, net_income,
       previous_period_end, previous_revenue, previous_net_income,
       CASE WHEN previous_revenue <> 0
            THEN 100.0 * CAST(revenue - previous_revenue AS DOUBLE)
                 / abs(CAST(previous_revenue AS DOUBLE)) END AS revenue_growth_pct,
       CASE WHEN previous_net_income <> 0
            THEN 100.0 * CAST(net_income - previous_net_income AS DOUBLE)
                 / abs(CAST(previous_net_income AS DOUBLE)) END AS net_income_growth_pct
FROM prev
