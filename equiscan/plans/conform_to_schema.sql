-- uses: statement_columns
SELECT CAST(NULL AS BIGINT) AS id, stock_id, period_type, period_end,
       CAST(round(revenue, 2) AS DECIMAL(20, 2)) AS revenue,
       CAST(round(net_income, 2) AS DECIMAL(20, 2)) AS net_income
FROM statement_columns
