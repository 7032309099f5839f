-- uses: exclude_special_symbols
SELECT coalesce(m.ticker, s.symbol) AS ticker,
       CASE WHEN m.ticker IS NULL THEN 'new' WHEN s.symbol IS NULL THEN 'gone' ELSE 'kept' END
           AS change,
       m.stock_id
FROM stock_master m FULL OUTER JOIN exclude_special_symbols s ON s.symbol = m.ticker
