-- uses: landed_bars, statement_items
SELECT 'price_bars' AS table_name, ticker, count(*) AS rows
FROM landed_bars WHERE ticker NOT IN (SELECT ticker FROM stock_master)
GROUP BY ticker
UNION ALL
SELECT 'income_statements' AS table_name, ticker, count(*) AS rows
FROM statement_items WHERE ticker NOT IN (SELECT ticker FROM stock_master)
GROUP BY ticker
