-- uses: stock_income_data
SELECT stock_id, period_type, period_end, revenue, net_income
FROM stock_income_data
WHERE period_type = 'annual' AND period_end = DATE '2025-12-31'
