-- uses: stock_data, stock_income_data, incomplete_stocks
SELECT 'stock_income_data' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE stock_id IN (SELECT stock_id FROM incomplete_stocks)) AS rows_removed,
       count(*) FILTER (WHERE stock_id NOT IN (SELECT stock_id FROM incomplete_stocks)) AS rows_after
FROM stock_income_data
UNION ALL
SELECT 'stock_data', count(*),
       count(*) FILTER (WHERE stock_id IN (SELECT stock_id FROM incomplete_stocks)),
       count(*) FILTER (WHERE stock_id NOT IN (SELECT stock_id FROM incomplete_stocks))
FROM stock_data
UNION ALL
SELECT 'stock_master', count(*),
       count(*) FILTER (WHERE stock_id IN (SELECT stock_id FROM incomplete_stocks)),
       count(*) FILTER (WHERE stock_id NOT IN (SELECT stock_id FROM incomplete_stocks))
FROM stock_master
