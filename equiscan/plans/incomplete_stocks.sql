-- uses: stock_data, stock_income_data
-- Stocks to exclude: no 52-week high on the as-of bar, or zero or missing
-- revenue or net income at the period end (annual or quarterly).
SELECT stock_id FROM stock_data
WHERE price_date = DATE '2026-04-20' AND week_52_high IS NULL
UNION
SELECT stock_id FROM stock_income_data
WHERE period_end = DATE '2025-12-31' AND period_type IN ('annual', 'quarterly')
  AND (revenue IS NULL OR revenue = 0 OR net_income IS NULL OR net_income = 0)
