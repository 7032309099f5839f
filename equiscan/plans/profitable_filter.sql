-- uses: stock_income_data
-- Stored income rows with a net margin that is not negative (NULL passes).
WITH m AS (
    SELECT *, CASE WHEN revenue <> 0
                   THEN 100.0 * CAST(net_income AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin
    FROM stock_income_data
)
SELECT stock_id, period_type, period_end, revenue, net_income,
       CASE WHEN margin IS NULL THEN '%'
            WHEN round(margin, 2) = 0 THEN '0.00%'
            ELSE printf('%.2f', round(margin, 2)) || '%' END AS net_margin
FROM m
WHERE margin IS NULL OR margin >= 0
