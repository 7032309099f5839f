-- uses: rsi_level, sectors
SELECT price_date, ticker_sector, rsi_level, count(*) AS stocks,
       count(*) / sum(count(*)) OVER (PARTITION BY price_date, ticker_sector) AS share
FROM rsi_level JOIN sectors USING (stock_id)
GROUP BY price_date, ticker_sector, rsi_level
