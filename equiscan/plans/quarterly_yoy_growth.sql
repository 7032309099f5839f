-- uses: stock_income_data
-- Each quarterly row beside the row of the same stock that ended 350 to 380
-- days earlier, the one nearest to 365 days and then the later one.
WITH quarters AS (SELECT * FROM stock_income_data WHERE period_type = 'quarterly'),
pairs AS (
    SELECT q.stock_id, q.period_end, q.revenue, q.net_income, p.period_end AS prior_period_end,
           p.revenue AS prior_revenue, p.net_income AS prior_net_income,
           row_number() OVER (PARTITION BY q.stock_id, q.period_end
                              ORDER BY abs(q.period_end - p.period_end - 365), p.period_end DESC) AS place
    FROM quarters q LEFT JOIN quarters p
        ON p.stock_id = q.stock_id AND q.period_end - p.period_end BETWEEN 350 AND 380
)
SELECT stock_id, period_end, revenue, net_income, prior_period_end, prior_revenue, prior_net_income,
       CASE WHEN prior_revenue <> 0
            THEN 100 * CAST(revenue - prior_revenue AS DOUBLE) / abs(CAST(prior_revenue AS DOUBLE)) END
           AS revenue_growth_pct,
       CASE WHEN prior_net_income <> 0
            THEN 100 * CAST(net_income - prior_net_income AS DOUBLE) / abs(CAST(prior_net_income AS DOUBLE)) END
           AS net_income_growth_pct
FROM pairs WHERE place = 1
