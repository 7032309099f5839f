-- uses: stock_income_data
SELECT stock_id, period_type, period_end, revenue, net_income
FROM stock_income_data
WHERE period_end = DATE '2025-12-31' AND period_type IN ('annual', 'quarterly')
  AND (revenue IS NULL OR revenue = 0 OR net_income IS NULL OR net_income = 0)
