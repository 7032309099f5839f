-- uses: landed_bars
SELECT b.raw_ticker, m.stock_id, b.bars
FROM (SELECT raw_ticker, any_value(ticker) AS ticker, count(*) AS bars
      FROM landed_bars GROUP BY raw_ticker) b
LEFT JOIN stock_master m ON b.ticker = m.ticker
