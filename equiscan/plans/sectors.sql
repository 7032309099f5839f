-- Master sectors with missing or blank ones as 'Uncategorized'.
SELECT stock_id, ticker,
       CASE WHEN ticker_sector IS NULL OR rtrim(ticker_sector) = '' THEN 'Uncategorized'
            ELSE ticker_sector END AS ticker_sector
FROM stock_master
