-- uses: read_price_bars, read_income_statements
SELECT 'stock_master' AS table_name, 'stock_id' AS key_name, CAST(stock_id AS VARCHAR) AS key_value,
       count(*) AS occurrences
FROM stock_master GROUP BY stock_id HAVING count(*) > 1
UNION ALL
SELECT 'stock_master', 'ticker', ticker, count(*) FROM stock_master GROUP BY ticker HAVING count(*) > 1
UNION ALL
SELECT 'stock_data', 'stock_id,price_date', CAST(stock_id AS VARCHAR) || '|' || strftime(price_date, '%Y-%m-%d'),
       count(*)
FROM read_price_bars GROUP BY stock_id, price_date HAVING count(*) > 1
UNION ALL
SELECT 'stock_income_data', 'stock_id,period_type,period_end',
       CAST(stock_id AS VARCHAR) || '|' || period_type || '|' || strftime(period_end, '%Y-%m-%d'),
       count(DISTINCT source_seq)
FROM read_income_statements GROUP BY stock_id, period_type, period_end
HAVING count(DISTINCT source_seq) > 1
