-- uses: exclude_special_symbols
SELECT symbol AS ticker,
       (SELECT max(stock_id) FROM stock_master) + row_number() OVER (ORDER BY symbol) AS stock_id
FROM exclude_special_symbols
WHERE symbol NOT IN (SELECT ticker FROM stock_master)
