-- uses: stock_income_data
WITH m AS (
    SELECT *, CASE WHEN revenue <> 0
                   THEN 100.0 * CAST(net_income AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin
    FROM stock_income_data
)
SELECT stock_id, period_type, period_end,
       CAST(revenue AS DOUBLE) / 1e9 AS revenue_billions,
       CAST(net_income AS DOUBLE) / 1e9 AS net_income_billions,
       margin,
       CASE WHEN margin IS NULL THEN '%'
            WHEN round(margin, 2) = 0 THEN '0.00%'
            ELSE printf('%.2f', round(margin, 2)) || '%' END AS net_margin,
       CASE WHEN margin < 0 THEN 'Not Profitable' ELSE 'Profitable' END AS profitability
FROM m
